"""Low-cost, bounded-error approximations of the queries that require an exact sort."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import approximate
from riskloom.queries.inputs import read_history, read_labelled_scores, read_scores

TRAIN_PERCENTS = (50, 60, 70, 80, 90)


def approx_rank_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each probability's rank score (within two points) and risk category."""
    scores = read_scores(spark, data_dir).select("score_id", "probability")
    return approximate.with_approx_rank_scores(scores)


def approx_evaluate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC-AUC, PR-AUC, KS and a near-optimal threshold."""
    return approximate.approx_curve_metrics(read_labelled_scores(spark, data_dir))


def approx_temporal_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time cutoffs that split the history at train fractions from 50% to 90%."""
    return approximate.approx_time_cutoffs(
        read_history(spark, data_dir), TRAIN_PERCENTS
    )


def approx_category_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the rank-based categories to probability cutoffs that can be applied to a single row."""
    return approximate.category_cutoffs(read_scores(spark, data_dir), ["fold_model"])
