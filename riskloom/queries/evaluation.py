"""Exact evaluation of an external system's holdout predictions in ``labelled_scores``.

Rows with a probability outside [0, 1] are excluded. Queries that need labels also exclude rows whose
label is not 0 or 1.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.scores import fraud_label, prediction
from riskloom.models.sigmoids import sigmoid_report
from riskloom.operators import metrics, outcomes
from riskloom.operators.ranking import with_rank_scores
from riskloom.queries.inputs import read_labelled_scores, read_scores


def evaluate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC-AUC, PR-AUC, both KS statistics and the confusion matrix at threshold 0.5."""
    results = metrics.evaluate(
        read_labelled_scores(spark, data_dir), "probability", ["score_id"]
    )
    return results.select(
        "row_count",
        "frauds",
        "roc_auc",
        "pr_auc",
        "ks",
        "ks_grouped",
        *metrics.CONFUSION_CELLS
    )


def metrics_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per scoring batch to find where the model underperforms."""
    scores = read_labelled_scores(spark, data_dir)
    results = metrics.evaluate(scores, "probability", ["score_id"], ["batch_id"])
    return results.select(
        "batch_id", "row_count", "frauds", "roc_auc", "pr_auc", "ks", "threshold"
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve, with one point per distinct probability."""
    return metrics.roc_points(read_labelled_scores(spark, data_dir), "probability")


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall curve, with one point per distinct probability."""
    return metrics.precision_recall_points(
        read_labelled_scores(spark, data_dir), "probability"
    )


def optimal_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes Youden's J statistic (TPR - FPR)."""
    return metrics.best_operating_point(
        read_labelled_scores(spark, data_dir), "probability"
    )


def label_at_optimal_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the threshold on the labelled rows, then classify and rank all rows as one batch."""
    scores = read_scores(spark, data_dir)
    threshold = metrics.best_threshold(
        metrics.filter_valid_labelled_scores(scores), "probability"
    )
    return with_rank_scores(scores, "probability", "score_id").select(
        "score_id",
        "probability",
        F.lit(threshold).alias("threshold"),
        prediction(F.col("probability"), threshold).alias("prediction"),
        fraud_label(F.col("probability"), threshold).alias("fraud_label"),
        "rank_score",
        "risk_category",
    )


def confusion_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and detected fraud amount at thresholds 0, 0.01, ..., 1."""
    return outcomes.threshold_sweep(read_labelled_scores(spark, data_dir))


def threshold_out_of_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the threshold on earlier rows and validate it on later rows."""
    return outcomes.validate_threshold_out_of_time(
        read_labelled_scores(spark, data_dir)
    )


def daily_decision_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the block, review and pass bands against the labels for each day."""
    return outcomes.daily_outcomes(read_scores(spark, data_dir))


def fraud_rate_by_risk_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate and share of total fraud for each of the five risk categories."""
    return outcomes.category_outcomes(read_labelled_scores(spark, data_dir))


def fit_sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid calibrator per fold model and report the Brier score before and after."""
    return sigmoid_report(read_labelled_scores(spark, data_dir), "fold_model")
