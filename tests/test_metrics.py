import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import approximate, metrics
from riskloom.operators.drift import compute_baseline_drift
from riskloom.queries.evaluation_sql import (
    BEST_OPERATING_POINT,
    OVERALL_METRICS,
    TUNED_LABELS,
)
from tests.support import INF, assert_same_rows, table, to_sorted_tuples

SCHEMA = "name string, id int, p double, is_fraud int"
HAND_COMPUTED_CASES = {
    "two_maxima": (
        [(0.1, 0), (0.3, 1), (0.6, 0), (0.8, 1)],
        (0.75, 19 / 24, 0.5, 0.8, 0.5),
    ),
    "ties": (
        [(0.1, 0), (0.4, 0), (0.4, 1), (0.6, 0), (0.9, 0), (0.9, 1)],
        (0.625, 67 / 120, 0.25, 0.9, 0.5),
    ),
    "constant": ([(0.5, 0), (0.5, 0), (0.5, 1), (0.5, 1)], (0.5, 0.75, 0.0, INF, 1.0)),
    "inverted": (
        [(0.1, 1), (0.2, 1), (0.8, 0), (0.9, 0)],
        (0.0, 7 / 24, 1.0, INF, 1.0),
    ),
    "frauds_only": ([(0.1, 1), (0.7, 1)], (None, None, None, INF, None)),
    "one_row": ([(0.7, 0)], (None, None, None, INF, None)),
}


@pytest.fixture(params=["large_data_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def test_metrics_match_hand_computed_values(spark):
    rows = [
        (name, row_id, *pair)
        for name, (pairs, _) in HAND_COMPUTED_CASES.items()
        for row_id, pair in enumerate(pairs)
    ]
    scores_df = table(spark, rows, SCHEMA)
    expected = [
        (name, *metric_values)
        for name, (_, metric_values) in HAND_COMPUTED_CASES.items()
    ]
    columns = ["name", "roc_auc", "pr_auc", "ks_grouped", "threshold"]

    metrics_df = metrics.evaluate(scores_df, "p", ["id"], ["name"])
    assert_same_rows(to_sorted_tuples(metrics_df, *columns, "ks"), expected)
    curve_metrics_df = metrics.curve_metrics(scores_df, "p", ["name"])
    assert_same_rows(
        to_sorted_tuples(curve_metrics_df, *columns), [row[:-1] for row in expected]
    )


def test_empty_input_returns_zero_counts_and_only_initial_curve_point(spark):
    scores_df = table(spark, [], SCHEMA)
    metrics_df = metrics.evaluate(scores_df, "p", ["id"])
    assert to_sorted_tuples(metrics_df, "row_count", "roc_auc", "ks", "tn") == [
        (0, None, None, 0)
    ]
    assert to_sorted_tuples(metrics.roc_points(scores_df, "p")) == [
        (INF, 0, 0, None, None)
    ]
    assert to_sorted_tuples(metrics.precision_recall_points(scores_df, "p")) == [
        (INF, 0, 0, 1.0, 0.0)
    ]
    assert to_sorted_tuples(metrics.best_operating_point(scores_df, "p")) == [
        (INF, 0, 0, 0.0, 0.0, 0.0)
    ]


def test_ks_gap_includes_cdf_left_limits_and_is_null_for_empty_baseline(spark):
    scored_df = table(
        spark, [(1, 0.9), (2, 0.1), (2, 0.9)], "batch int, fraud_probability double"
    )
    baseline_df = table(
        spark, [(0.1,), (0.1,), (0.1,), (0.9,)], "fraud_probability double"
    )
    drift_rows = to_sorted_tuples(
        compute_baseline_drift(scored_df, baseline_df, "batch")
    )
    assert drift_rows == [(1, 1, 0.9, 0.75), (2, 2, 0.5, 0.25)]
    assert (
        to_sorted_tuples(
            compute_baseline_drift(scored_df, baseline_df.limit(0), "batch"), "ks_gap"
        )
        == [(None,)] * 2
    )


def test_approx_metrics_match_exact_for_narrow_score_range(spark):
    is_fraud = (F.col("id") % 3 == 0).cast("int")
    probability = 0.5 + 1e-12 * (F.rand(1) + is_fraud * F.rand(2))
    scores_df = spark.range(60_000).select(
        is_fraud.alias("is_fraud"), probability.alias("probability")
    )
    exact_metrics = metrics.curve_metrics(scores_df, "probability").first()
    approx_metrics = approximate.approx_curve_metrics(scores_df).first()
    assert tuple(approx_metrics) == pytest.approx(tuple(exact_metrics), abs=0.001)
