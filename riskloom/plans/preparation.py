"""Build clean train and test feature tables from the raw, labelled history.

Every history column other than ``row_id`` and ``is_fraud`` is a measure and is used as a feature.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.concurrency import side_by_side
from riskloom.operators.duplicates import deduplicate
from riskloom.operators.features import with_features
from riskloom.operators.quality import (
    label_distribution,
    require_clean_features,
    require_labelled_rows,
    get_quarantined_rows,
    table_profile,
    with_usable_flag,
)
from riskloom.operators.splits import TRAIN_SHARE, with_split
from riskloom.schema import TIME_ORDER, content_columns, feature_columns
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import replace_table


class TrainingData(NamedTuple):
    """The history at each preparation stage: raw, deduplicated, and ready for training."""

    history: DataFrame
    distinct: DataFrame
    rows: DataFrame

    @property
    def features(self) -> list[str]:
        return feature_columns(self.rows)

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "test")


def validate_history(history: DataFrame, output_path: str) -> DataFrame:
    """Write the deduplicated history to ``output_path`` and return its one-row profile."""
    require_labelled_rows(history)
    return table_profile(replace_table(deduplicate(history), output_path))


def deduplicate_history(history: DataFrame) -> DataFrame:
    """Materialize the first occurrence of each row, with a ``usable`` flag for downstream filters."""
    return materialize(with_usable_flag(deduplicate(history)))


def get_usable_history(history: DataFrame) -> DataFrame:
    """Return the deduplicated rows that are usable for training."""
    return deduplicate_history(history).filter("usable")


def build_split_features(history: DataFrame, split_name: str) -> DataFrame:
    """Compute features for the 'train' or 'test' split without sorting the other split."""
    split_df = with_split(get_usable_history(history)).filter(
        F.col("split") == split_name
    )
    return with_features(split_df.drop("split"), TIME_ORDER)


def build_training_data(
    history: DataFrame, train_fraction: float = TRAIN_SHARE, path: str | None = None
) -> TrainingData:
    """Clean, split and featurise the history; raise unless both splits pass the feature quality checks.

    Derived features are computed separately per split, so no test data leaks into training. The
    rows are written once, to ``path`` or a scratch table, partitioned by split.
    """
    require_labelled_rows(history)
    history = history.select("row_id", *content_columns(history))
    deduplicated_df = deduplicate_history(history)
    usable_df = deduplicated_df.filter("usable")
    row_count = usable_df.count()
    split_df = with_split(usable_df, train_fraction, row_count=row_count)
    features_df = with_features(split_df, TIME_ORDER, ["split"], row_count=row_count)
    feature_names = feature_columns(features_df)
    output_df = features_df.select("row_id", "split", *feature_names, "is_fraud")
    stored_df = (
        replace_table(output_df, path, ["split"])
        if path
        else materialize(output_df, ["split"])
    )
    require_clean_features(stored_df, feature_names)
    return TrainingData(history, deduplicated_df, stored_df.select(*output_df.columns))


def write_quarantined_rows(data: TrainingData, output_dir: str) -> DataFrame:
    """Write the rows excluded from training, each with its reason, to ``set_aside``."""
    return replace_table(
        get_quarantined_rows(data.history, data.distinct), f"{output_dir}/set_aside"
    )


def write_quality_reports(data: TrainingData, output_dir: str) -> DataFrame:
    """Write the ``set_aside``, ``class_shares`` and ``profile`` tables, and return ``profile``."""
    write_quarantined_rows(data, output_dir)
    replace_table(label_distribution(data.distinct), f"{output_dir}/class_shares")
    return replace_table(table_profile(data.distinct), f"{output_dir}/profile")


def write_training_tables(
    history: DataFrame, output_dir: str, train_fraction: float = TRAIN_SHARE
) -> DataFrame:
    """Write ``feature_names``, ``set_aside`` and ``rows`` (partitioned by split), and return ``rows``."""
    spark = history.sparkSession
    data = build_training_data(history, train_fraction, f"{output_dir}/rows")
    names_df = spark.range(1).select(
        F.posexplode(F.lit(data.features)).alias("position", "feature")
    )
    side_by_side(
        spark,
        [
            lambda: replace_table(names_df, f"{output_dir}/feature_names"),
            lambda: write_quarantined_rows(data, output_dir),
        ],
    )
    return data.rows
