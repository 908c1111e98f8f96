"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from riskloom.operators.ordering import task_count
from riskloom.sources.scratch import materialize

BROADCAST_BYTES_SETTING = "spark.riskloom.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
SALTS_PER_SHARE = 4

_FIXED_WIDTH_BYTES = 8


def _byte_size(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, StructType):
        field_sizes = (
            _byte_size(value[field.name], field.dataType) for field in data_type
        )
        return sum(field_sizes, 2 * _FIXED_WIDTH_BYTES)
    if isinstance(data_type, ArrayType | MapType):
        payload_bytes = (
            F.octet_length(F.to_json(value)) + F.size(value) * _FIXED_WIDTH_BYTES
        )
        return F.coalesce(payload_bytes, F.lit(0)) + 2 * _FIXED_WIDTH_BYTES
    if isinstance(data_type, StringType | BinaryType):
        return F.coalesce(F.octet_length(value), F.lit(0)) + 2 * _FIXED_WIDTH_BYTES
    return _FIXED_WIDTH_BYTES


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated in-memory size is within the broadcast limit."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = F.lit(_byte_size(F.struct(*df.columns), df.schema))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    reread: bool = False,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with one row per key; ``how`` is 'inner', 'left' or 'left_anti'.

    The lookup is broadcast if it is small enough. Otherwise both sides are shuffled and hot keys,
    those exceeding the target rows per task, are salted. The salt is a hash of ``spread_by``, a
    column that varies within a key, and the key's lookup row is replicated once per salt.

    Both inputs are read more than once, so they should be stored tables or cheap views. Set
    ``reread`` if the result will be too: a shuffle join is then materialized to avoid recomputation.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    joined_df = _salted_join(df, lookup_df, list(join_keys), spread_by, how)
    return materialize(joined_df) if reread else joined_df


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], spread_by: str, how: str
) -> DataFrame:
    row_count = df.count()
    rows_per_task = max(1.0, row_count / task_count(df.sparkSession, row_count))
    tasks_per_key_df = df.groupBy(*join_keys).agg(
        F.ceil(F.count("*") / rows_per_task).alias("_shares")
    )
    # Safe to broadcast: there are always fewer hot keys than tasks.
    hot_keys_df = F.broadcast(materialize(tasks_per_key_df.filter("_shares > 1")))

    salt_count = F.coalesce(F.col("_shares") * SALTS_PER_SHARE, F.lit(1))
    row_hash = F.xxhash64(spread_by)
    has_null_key = F.array_contains(F.array(*map(F.isnull, join_keys)), True)
    salted_df = df.join(hot_keys_df, join_keys, "left").withColumn(
        "_salt", F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, salt_count))
    )
    replicated_df = lookup_df.join(hot_keys_df, join_keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    # Force a sort-merge join, or Spark may broadcast the oversized lookup based on its compressed size.
    right_df = replicated_df.drop("_shares").hint("merge")
    return (
        salted_df.drop("_shares")
        .join(right_df, [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def fill_missing_keys(
    summary_df: DataFrame, key_col: str, expected_keys: Sequence
) -> DataFrame:
    """Return one summary row per expected key, with nulls for keys missing from ``summary_df``."""
    keys_df = summary_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(expected_keys))).alias(key_col)
    )
    return keys_df.join(summary_df, key_col, "left")
