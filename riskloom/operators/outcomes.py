"""Backtests of thresholds, decision bands and risk categories against labelled scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.scores import status
from riskloom.functions.values import is_finite, is_labelled, is_probability, sum_finite
from riskloom.operators.metrics import (
    CONFUSION_CELLS,
    best_threshold,
    class_counts,
    confusion_counts,
)
from riskloom.operators.ranking import with_risk_category
from riskloom.operators.splits import with_split
from riskloom.operators.summaries import with_share

SECONDS_PER_DAY = 86_400
LATEST_PLAUSIBLE_TIME = 1e10


def with_day(scores: DataFrame) -> DataFrame:
    """Filter to rows with a plausible time and add the 0-based day index as ``day_no``."""
    time = F.col("time_s")
    return scores.filter((time >= 0) & (time < LATEST_PLAUSIBLE_TIME)).withColumn(
        "day_no", F.floor(time / SECONDS_PER_DAY).cast("int")
    )


def _threshold_bin_index(probability: Column, num_steps: int) -> Column:
    """Return the largest k with k / num_steps <= probability; flooring the product can be off by one."""
    nearest = F.rint(probability * num_steps)
    return (
        F.when(nearest / num_steps <= probability, nearest)
        .otherwise(nearest - 1)
        .cast("int")
    )


def threshold_sweep(scores: DataFrame, num_steps: int = 100) -> DataFrame:
    """Compute the confusion matrix and detected fraud amount at evenly spaced thresholds.

    The scores are aggregated into one bin per step in a single scan; only the bins are exploded
    across thresholds.
    """
    bins = scores.groupBy(
        _threshold_bin_index(F.col("probability"), num_steps).alias("reached")
    ).agg(*class_counts(), sum_finite("amount", F.col("is_fraud") == 1).alias("amount"))
    empty_bin = scores.sparkSession.range(1).selectExpr("0", "0L", "0L", "0D")
    return (
        bins.union(empty_bin)
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(num_steps))))
        .groupBy("step")
        .agg(
            (F.col("step") / num_steps).alias("threshold"),
            F.expr("sum(IF(reached < step, others, 0)) AS tn"),
            F.expr("sum(IF(reached >= step, others, 0)) AS fp"),
            F.expr("sum(IF(reached < step, frauds, 0)) AS fn"),
            F.expr("sum(IF(reached >= step, frauds, 0)) AS tp"),
            F.expr("sum(IF(reached >= step, amount, 0D)) AS caught_amount"),
        )
    )


def validate_threshold_out_of_time(scores: DataFrame) -> DataFrame:
    """Tune the threshold on the earliest 80% of rows and evaluate it on the earlier and later periods."""
    split_df = with_split(scores.filter(is_finite("time_s")), id_column="score_id")
    is_train = F.col("split") == "train"
    threshold = best_threshold(split_df.filter(is_train), "probability")
    return (
        split_df.groupBy(F.when(is_train, "earlier").otherwise("later").alias("period"))
        .agg(
            F.lit(threshold).alias("threshold"),
            *confusion_counts(F.col("probability") >= threshold),
        )
        .withColumn(
            "youden_j", F.expr("try_divide(tp, tp + fn) - try_divide(fp, fp + tn)")
        )
    )


def daily_outcomes(scores: DataFrame) -> DataFrame:
    """Aggregate row counts and fraud count, rate and amount by day and status (blocked, review, safe)."""
    is_fraud = F.col("is_fraud") == 1
    labelled_count = F.count_if(is_labelled())
    return (
        with_day(scores.filter(is_probability()))
        .groupBy("day_no", status(F.col("probability")).alias("status"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_fraud).alias("frauds"),
            (F.count("*") - labelled_count).alias("unlabelled"),
            F.try_divide(F.count_if(is_fraud), labelled_count).alias("fraud_rate"),
            sum_finite("amount", is_fraud).alias("fraud_amount"),
        )
    )


def category_outcomes(scores: DataFrame) -> DataFrame:
    """Rank all scores as one batch and compute the distribution of fraud across risk categories."""
    category_stats = (
        with_risk_category(scores, "probability", "score_id")
        .groupBy("risk_category")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("is_fraud").alias("frauds"),
            F.avg("is_fraud").alias("fraud_rate"),
            F.min("probability").alias("min_probability"),
            F.max("probability").alias("max_probability"),
        )
    )
    return with_share(category_stats, "frauds", "fraud_share").select(
        "risk_category",
        "row_count",
        "frauds",
        "fraud_rate",
        "fraud_share",
        "min_probability",
        "max_probability",
    )


def sliding_confusion(daily_counts: DataFrame, window_days: int = 7) -> DataFrame:
    """Sum daily confusion matrices over sliding windows of ``window_days``, adding precision and recall."""
    end_days = F.sequence(F.col("day_no"), F.col("day_no") + (window_days - 1))
    return (
        daily_counts.withColumn("end_day", F.explode(end_days))
        .groupBy("end_day")
        .agg(*(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS))
        .selectExpr(
            "*",
            "try_divide(tp, tp + fp) AS precision",
            "try_divide(tp, tp + fn) AS recall",
        )
    )
