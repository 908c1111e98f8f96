"""Queries that clean, profile and split the labelled history in ``card_transactions``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models.explanations import SAMPLE_SEED, SAMPLE_SIZE
from riskloom.operators import quality, splits
from riskloom.operators.duplicates import deduplicate
from riskloom.operators.metrics import univariate_feature_metrics
from riskloom.operators.ranking import top_rows
from riskloom.plans import preparation
from riskloom.plans.merging import TrainingTable
from riskloom.queries.inputs import read_history, read_upload_rows
from riskloom.schema import CONTENT_COLUMNS, FEATURES
from riskloom.sources.scratch import materialize, scratch_folder
from riskloom.sources.tables import read_table, replace_table


def _split_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.with_split(
        preparation.get_usable_history(read_history(spark, data_dir))
    )


def validate_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the history's shape, missing values, duplicates and fraud rate; write a deduplicated copy."""
    history = read_history(spark, data_dir)
    return preparation.validate_history(history, output or scratch_folder(spark))


def deduplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history, keeping each row's first occurrence and an occurrence count."""
    return deduplicate(read_history(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label distribution of the deduplicated history, most frequent first."""
    return quality.label_distribution(deduplicate(read_history(spark, data_dir)))


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and infinite values per column in the history and the uploads."""
    history_profile, upload_profile = (
        quality.column_profile(
            read_table(spark, data_dir, table), CONTENT_COLUMNS
        ).select(F.lit(table).alias("table_name"), "*")
        for table in ("card_transactions", "upload_rows")
    )
    return history_profile.union(upload_profile)


def unusable_training_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the history rows excluded from training and return the reason for each."""
    history = read_history(spark, data_dir)
    rejected_rows = quality.get_quarantined_rows(
        history, preparation.deduplicate_history(history)
    )
    quarantine = replace_table(rejected_rows, output or scratch_folder(spark))
    return quarantine.select("row_id", "reason", "column_name", "duplicate_of")


def feature_gate_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each split would pass the feature quality checks without quarantining invalid rows."""
    deduplicated = materialize(deduplicate(read_history(spark, data_dir)))
    return quality.check_split_quality(splits.with_split(deduplicated))


def prepare_training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write clean train and test tables, split by time, with the six derived features."""
    return preparation.write_training_tables(
        read_history(spark, data_dir), output or scratch_folder(spark)
    )


def merge_labelled_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge labelled uploads into the deduplicated history, inserting only new rows."""
    table = TrainingTable(spark, output or scratch_folder(spark))
    table.add_history(read_history(spark, data_dir))
    table.add_uploads(read_upload_rows(spark, data_dir))
    return table.read()


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the raw history in time order and assign an exact 80/20 train/test split."""
    return splits.with_time_position(
        read_history(spark, data_dir).select("row_id", "time_s")
    )


def split_class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each split's row count, time range, class imbalance and capped fraud class weight."""
    time_range = F.min("time_s").alias("first_time"), F.max("time_s").alias("last_time")
    return splits.class_balance(_split_history(spark, data_dir), ["split"], *time_range)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to three unshuffled folds, stratified by class."""
    train = _split_history(spark, data_dir).filter("split = 'train'")
    return splits.with_stratified_folds(train).select("row_id", "is_fraud", "fold")


def feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute univariate ROC-AUC and KS for each feature on the training set."""
    train = preparation.build_split_features(read_history(spark, data_dir), "train")
    return univariate_feature_metrics(train, FEATURES)


def explanation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic 1,000-row holdout sample that a training run uses for explanations."""
    test = _split_history(spark, data_dir).filter("split = 'test'")
    sample = splits.uniform_sample(test, SAMPLE_SIZE, SAMPLE_SEED)
    return top_rows(
        sample.select("row_id", "time_s", "amount", "is_fraud"), ["row_id"], SAMPLE_SIZE
    )
