"""Shared helpers for document DataFrames, which contain at least ``doc_id`` and ``text``.

Operators compute their decisions on narrow DataFrames and join back to the text once, at the end.
Ids may be null or duplicated, so the join key combines a hash of the id with a hash of the content.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.joins import fits_broadcast

ROW_KEY = ["id_hash", "content_hash"]
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 1024 * 1024


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def prepare_udf_text(spark: SparkSession) -> Column:
    """Return the full text as UTF-8 bytes, so that even malformed text can be passed to a Python UDF.

    Also sets ``BATCH_BYTES_SETTING`` to a small value unless the session already configures it. Spark's
    default Arrow batches would hold 64 MB of text, with several copies in memory per task. A text that
    exceeds the limit is sent in its own batch.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    return text_or_empty().cast("binary")


def row_key(*content_cols: str) -> list[Column]:
    """Build the ``ROW_KEY`` hash columns from ``doc_id`` and the columns that a decision depends on."""
    hash_inputs = [
        expr for name in content_cols for expr in (F.isnull(name), F.col(name))
    ]
    return [
        F.xxhash64("doc_id").alias(ROW_KEY[0]),
        F.xxhash64(*hash_inputs).alias(ROW_KEY[1]),
    ]


def join_decisions(
    docs: DataFrame, key_cols: list[Column], decisions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to a materialized DataFrame with at most one decision per ``row_key``.

    The document's columns are nested in the ``doc`` struct to avoid name collisions. The decisions are
    broadcast if their measured size allows it. Otherwise a shuffle hash join moves the text once, without
    sorting. Only exact duplicates share a join key, and adaptive query execution handles any resulting skew.
    """
    build_side = (
        F.broadcast(decisions)
        if fits_broadcast(decisions)
        else decisions.hint("shuffle_hash")
    )
    return docs.select(F.struct("*").alias("doc"), *key_cols).join(
        build_side, ROW_KEY, how
    )
