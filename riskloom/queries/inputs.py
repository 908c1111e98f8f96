"""Input readers shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.values import is_probability
from riskloom.models.store import load_stored_model
from riskloom.operators.metrics import filter_valid_labelled_scores
from riskloom.plans.preparation import build_split_features
from riskloom.plans.scoring import predict_batches
from riskloom.sources.tables import read_table


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, labelled transaction history."""
    return read_table(spark, data_dir, "card_transactions")


def read_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout set: the latest 20% of the usable history, with derived features."""
    return build_split_features(read_history(spark, data_dir), "test")


def read_upload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed rows of all uploads."""
    return read_table(spark, data_dir, "upload_rows")


def predict_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploaded rows with derived features and the deployed model's fraud probability."""
    return predict_batches(
        read_upload_rows(spark, data_dir), load_stored_model(spark, data_dir)
    )


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the holdout predictions that have a valid probability, including unlabelled rows."""
    return read_table(spark, data_dir, "labelled_scores").filter(is_probability())


def read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the holdout predictions that have a valid probability and a valid label."""
    return filter_valid_labelled_scores(read_table(spark, data_dir, "labelled_scores"))
