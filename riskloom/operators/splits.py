"""Time-based splits, stratified folds and deterministic sampling of labelled transactions."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskloom.errors import DataQualityError
from riskloom.functions.values import hash_fraction, nan_as_null
from riskloom.operators.ordering import (
    group_size,
    row_number,
    segment_number,
    with_ordered_columns,
)
from riskloom.schema import TIME_ORDER

SPLITS = ("train", "test")
TRAIN_SHARE = 0.8
MAX_CLASS_WEIGHT = 100.0
FOLDS = 3


def _fill_null_times_with_nan(df: DataFrame) -> DataFrame:
    """Replace null times with NaN, which sorts after all numbers."""
    return df.withColumn("time_s", F.coalesce("time_s", F.lit(math.nan)))


def with_split(
    df: DataFrame,
    train_fraction: float = TRAIN_SHARE,
    id_column: str = "row_id",
    row_count: int | None = None,
) -> DataFrame:
    """Assign exactly the earliest ``train_fraction`` of the rows to 'train' and the rest to 'test'.

    The split is by row count, so equal times can fall on both sides, lower ids first. Missing times
    sort last and are returned as NaN. The table is not shuffled.
    """
    filled_df = _fill_null_times_with_nan(df)
    segment = segment_number(
        filled_df,
        ["time_s", id_column],
        lambda count: [int(count * train_fraction)],
        row_count,
    )
    return filled_df.withColumn(
        "split", F.when(segment == 0, "train").otherwise("test")
    )


def with_time_position(df: DataFrame, train_fraction: float = TRAIN_SHARE) -> DataFrame:
    """Split as ``with_split`` does, and also add each row's 0-based ``position`` in time order."""
    numbered_df = with_ordered_columns(
        _fill_null_times_with_nan(df),
        TIME_ORDER,
        {"_number": row_number(), "_count": group_size()},
    )
    is_train = F.col("_number") <= F.floor(F.col("_count") * train_fraction)
    return numbered_df.withColumns(
        {
            "time_s": nan_as_null("time_s"),
            "position": F.col("_number") - 1,
            "split": F.when(is_train, "train").otherwise("test"),
        }
    ).drop("_number", "_count")


def with_periods(df: DataFrame, num_periods: int) -> DataFrame:
    """Add a 0-based ``period`` that buckets the rows into consecutive time ranges of equal row count."""
    period = segment_number(
        df,
        TIME_ORDER,
        lambda count: [index * count // num_periods for index in range(1, num_periods)],
    )
    return df.withColumn("period", period)


def with_stratified_folds(df: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Assign rows labelled 0 or 1 to stratified folds, without randomizing their order.

    Within a class the folds are consecutive blocks in time order. Block sizes are allocated
    round-robin, starting with the class of the earliest row, so that fold sizes differ by at
    most one, overall and per class. The table is not shuffled.
    """
    class_stats = (
        df.groupBy((F.col("is_fraud") == 1).alias("fraud"))
        .agg(F.count("*").alias("size"), F.min(F.struct(*TIME_ORDER)).alias("earliest"))
        .collect()
    )
    assigned_count = 0
    block_sizes = {}
    for stats in sorted(class_stats, key=lambda stats: stats.earliest):
        block_sizes[stats.fraud] = [
            len(range((fold - assigned_count) % num_folds, stats.size, num_folds))
            for fold in range(num_folds)
        ]
        assigned_count += stats.size
    starts = list(accumulate(block_sizes.get(False, []) + block_sizes.get(True, [])))
    block_index = segment_number(
        df, ["is_fraud", *TIME_ORDER], lambda count: starts, assigned_count
    )
    return df.withColumn("fold", block_index % num_folds)


def class_balance(
    df: DataFrame, group_by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute each group's class counts, any ``extra_aggs`` and the weight that balances the classes.

    ``class_weight`` is capped so that a few fraud rows can't dominate training.
    """
    counts = df.groupBy(*group_by).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("is_fraud") == 0).alias("negatives"),
        F.count_if(F.col("is_fraud") == 1).alias("positives"),
        *extra_aggs,
    )
    raw_weight = F.try_divide("negatives", "positives")
    capped_weight = F.when(raw_weight > MAX_CLASS_WEIGHT, MAX_CLASS_WEIGHT).otherwise(
        raw_weight
    )
    return counts.withColumns({"raw_weight": raw_weight, "class_weight": capped_weight})


def require_both_classes(
    df: DataFrame, at_least: int = 1, split_name: str = "train"
) -> Row:
    """Return the ``class_balance`` row; raise DataQualityError if either class is too small."""
    balance = class_balance(df).first()
    if min(balance.negatives, balance.positives) < at_least:
        raise DataQualityError(
            f"The {split_name} rows hold {balance.positives} frauds and {balance.negatives} non-frauds; "
            f"each class needs at least {at_least}"
        )
    return balance


def uniform_sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows, or all if there are fewer, deterministically for any partitioning.

    Selects the rows with the smallest hash of (seed, row_id). Prefiltering on the hash means the
    final top-k merges a few times ``size`` rows rather than ``size`` per task.
    """
    row_hash = hash_fraction(seed, "row_id")
    fraction = (2 * size + 1) / max(df.count(), 1)
    while fraction < 1 and df.filter(row_hash < fraction).count() < size:
        fraction *= 2
    return df.filter(row_hash < fraction).orderBy(row_hash, "row_id").limit(size)
