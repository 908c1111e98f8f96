"""Streaming deduplication of transactions into a clean history table, with no limit on lateness."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.duplicates import with_normalised_content
from riskloom.schema import CONTENT_COLUMNS, TRANSACTION_SCHEMA
from riskloom.sources.commits import CommittedTable
from riskloom.streaming.arrivals import (
    AVAILABLE_NOW,
    Pace,
    start_foreach_batch,
    read_parquet_stream,
)

_DIGEST_COLUMNS = ("digest_high", "digest_low")
# The state has an entry for every distinct row ever seen, so it must live on disk, not the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _default_settings(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _clean_table(spark: SparkSession, output_dir: str) -> CommittedTable:
    return CommittedTable(spark, f"{output_dir}/transactions")


def start_deduplication(
    spark: SparkSession, input_dir: str, output_dir: str, trigger: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that appends the first occurrence of each row to the clean table.

    The state stores a 128-bit digest of each distinct row rather than the row itself. The stateful
    aggregation emits each batch's new ids, which are unioned with the input to select the full rows.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch and shuffle all duplicates
    to one task. An aggregation keeps the lowest id and combines duplicates before the shuffle. It
    also tracks each row's earliest and latest batch timestamps: the row is new if they are equal.
    """
    hashed_df = with_normalised_content(
        read_parquet_stream(spark, input_dir, TRANSACTION_SCHEMA, trigger)
    ).withColumns(_digest())
    new_ids_df = (
        hashed_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*_DIGEST_COLUMNS)
        .agg(
            F.min("row_id").alias("row_id"),
            F.expr("min(batch_time) = max(batch_time) AS new"),
        )
        .filter("new")
    )
    table = _clean_table(spark, output_dir)

    def append_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        table.commit(_select_new_rows(batch_df), batch_id)

    with _default_settings(spark, _ROCKSDB_STATE_SETTINGS):
        return start_foreach_batch(
            hashed_df.unionByName(new_ids_df, allowMissingColumns=True),
            append_new_rows,
            output_dir,
            trigger,
            "update",
        )


def _digest() -> dict[str, Column]:
    """Return two differently seeded content hashes. Nulls become NaN because ``xxhash64`` skips them."""
    content_cols = [
        F.coalesce(F.col(name).cast("double"), F.lit(math.nan))
        for name in CONTENT_COLUMNS
    ]
    return {
        digest_name: F.xxhash64(F.lit(digest_name), *content_cols)
        for digest_name in _DIGEST_COLUMNS
    }


def _select_new_rows(rows_and_ids_df: DataFrame) -> DataFrame:
    """Match each new id to its row by grouping, since a join would run the stateful aggregation twice."""
    return (
        rows_and_ids_df.groupBy("row_id", *_DIGEST_COLUMNS)
        .agg(*(F.max(name).alias(name) for name in ("new", *CONTENT_COLUMNS)))
        .filter("new")
        .select("row_id", *CONTENT_COLUMNS)
    )


def read_clean_transactions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the deduplicated transactions ingested so far."""
    return _clean_table(spark, output_dir).read()
