"""Feature attributions for the deployed model's predictions, as exact Shapley values in log-odds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.scores import DECISION_THRESHOLDS, status
from riskloom.models import explanations
from riskloom.models.store import load_stored_model
from riskloom.models.trees import TreeModel
from riskloom.plans.scoring import predict_batches
from riskloom.queries.inputs import read_holdout, read_upload_rows
from riskloom.sources.scratch import materialize


def _predict_uploads_with_status(
    spark: SparkSession, data_dir: str, model: TreeModel
) -> DataFrame:
    predictions = predict_batches(read_upload_rows(spark, data_dir), model)
    return predictions.withColumn("status", status(F.col("fraud_probability")))


def shapley_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature Shapley contributions for every holdout prediction."""
    return explanations.explain(
        read_holdout(spark, data_dir), load_stored_model(spark, data_dir)
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features by mean absolute contribution over the full holdout set."""
    model = load_stored_model(spark, data_dir)
    ranked = explanations.ranked_features(read_holdout(spark, data_dir), model)
    return ranked.select("feature", "importance", "position")


def top_features_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten features from a 1,000-row holdout sample, as reported by a training run."""
    holdout = materialize(read_holdout(spark, data_dir))
    return explanations.sampled_top_features(
        holdout, load_stored_model(spark, data_dir)
    )


def flagged_transaction_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that most increase fraud risk for each uploaded row marked Blocked or Review."""
    model = load_stored_model(spark, data_dir)
    flagged = _predict_uploads_with_status(spark, data_dir, model).filter(
        F.col("fraud_probability") >= min(DECISION_THRESHOLDS)
    )
    return explanations.top_reasons(materialize(flagged), model).select(
        "row_id", "position", "status", "feature", "feature_value", "contribution"
    )


def importance_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importance by decision status (Blocked, Review, Safe) over all uploaded rows."""
    model = load_stored_model(spark, data_dir)
    return explanations.importance(
        _predict_uploads_with_status(spark, data_dir, model), model, ["status"]
    )
