import pytest
from pyspark.sql import functions as F

from riskloom.functions import scores
from riskloom.operators.ranking import with_rank_scores
from tests.support import table, to_sorted_tuples

CASES = [
    (
        scores.risk_category,
        [800, 799, 740, 739, 670, 669, 580, 579],
        [
            "Excellent",
            "Very Good",
            "Very Good",
            "Good",
            "Good",
            "Fair",
            "Fair",
            "High Risk",
        ],
    ),
    (scores.fraud_label, [0.49, 0.5], ["Safe", "Fraud"]),
    (scores.prediction, [0.49, 0.5], [0, 1]),
    (
        scores.log_odds_score,
        [0, 0.5, 0.51, 0.79, 0.8, 0.99, 0.9999, 1],
        [850, 850, 847, 783, 780, 620, 389, 300],
    ),
    (scores.status, [0.39, 0.4, 0.79, 0.8], ["Safe", "Review", "Review", "Blocked"]),
    (scores.risk_level, [0.39, 0.4, 0.8], ["Low Risk", "Medium Risk", "High Risk"]),
    (scores.recommendation, [0.1, 0.4], ["No action needed", "Manual review required"]),
    (scores.fraud_percent, [0.00125, 0.00375, 0.123456, 1], [0.12, 0.38, 12.35, 100.0]),
    (
        lambda probability: scores.probability_bin(probability, 50),
        [0, 0.5, 1],
        [0, 25, 49],
    ),
]


@pytest.mark.parametrize("function, inputs, expected", CASES)
def test_score_functions_handle_boundary_values_and_nulls(
    spark, function, inputs, expected
):
    df = table(spark, list(enumerate([*inputs, None])), "place int, value double")
    results = to_sorted_tuples(
        df.select("place", function(F.col("value")).alias("result"))
    )
    assert [result for _, result in results] == [*expected, None]


def test_rank_scores_break_ties_by_id_and_restart_per_batch(spark):
    rows = [(0, 1, 0.9), (1, 1, 0.1), (2, 1, 0.5), (3, 1, 0.1), (4, 2, 0.99)]
    ranked_df = with_rank_scores(
        table(spark, rows, "id int, batch int, p double"), "p", "id", ["batch"]
    )
    assert to_sorted_tuples(ranked_df, "id", "rank_score") == [
        (0, 437),
        (1, 850),
        (2, 575),
        (3, 712),
        (4, 850),
    ]


def test_rank_score_divides_before_multiplying(spark):
    assert (
        spark.range(1).select(scores.rank_score(F.lit(73), F.lit(110))).first()[0]
        == 484
    )


@pytest.mark.parametrize("floor", [*scores.CATEGORY_THRESHOLDS, 485])
def test_count_rows_with_min_score_matches_brute_force_count(spark, floor):
    batch_size = F.col("id")
    counts_df = (
        spark.range(1, 1_200)
        .withColumn("position", F.explode(F.sequence(F.lit(0), batch_size - 1)))
        .groupBy("id")
        .agg(
            F.count_if(scores.rank_score(F.col("position"), batch_size) >= floor).alias(
                "reached"
            )
        )
    )
    assert counts_df.filter(
        F.col("reached") != scores.count_rows_with_min_score(batch_size, floor)
    ).isEmpty()


def test_log_loss_stays_finite_for_confident_misclassifications(spark):
    losses_df = spark.range(2).select(
        scores.log_loss(F.lit(800.0), F.col("id")).alias("loss")
    )
    assert to_sorted_tuples(losses_df) == [(0.0,), (800.0,)]
