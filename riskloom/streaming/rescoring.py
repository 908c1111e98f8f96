"""Incremental rescoring of uploads that span micro-batches, with no limit on lateness.

A row's features and rank depend on its whole upload, so late data can change earlier results.
The job therefore stores the rows it receives and fully rescores the affected uploads after each
micro-batch. Both tables are partitioned by upload id range, so unaffected ranges are neither read
nor rewritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.joins import join_lookup
from riskloom.plans.scoring import Model, score_batches
from riskloom.schema import MEASURES, UPLOAD_ROW_SCHEMA
from riskloom.sources.keyed import KeyedTable, id_range
from riskloom.sources.scratch import materialize
from riskloom.streaming.arrivals import (
    AVAILABLE_NOW,
    Pace,
    start_foreach_batch,
    read_parquet_stream,
)

UPLOADS_PER_RANGE = 1_000


def _upload_keyed_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark, path, "row_id", ["delivery"], id_range("upload_id", UPLOADS_PER_RANGE)
    )


def start_rescoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model: Model,
    trigger: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that keeps ``scores`` up to date, using the latest record for each ``row_id``."""
    received_table = _upload_keyed_table(spark, f"{output_dir}/received")
    scores_table = _upload_keyed_table(spark, f"{output_dir}/scores")

    def rescore_uploads(batch_df: DataFrame, batch_id: int) -> None:
        delivery_col = F.lit(batch_id).cast("bigint")
        received_table.upsert(batch_df.withColumn("delivery", delivery_col), batch_id)
        affected_ids_df = materialize(batch_df.select("upload_id").distinct())
        bucket_rows_df = received_table.read(
            received_table.buckets_of(affected_ids_df), batch_id
        )
        affected_rows_df = materialize(
            join_lookup(
                bucket_rows_df, affected_ids_df, ["upload_id"], "row_id"
            ).select(*batch_df.columns)
        )
        scores_table.upsert(
            score_batches(affected_rows_df, model, extras=["row_index"]).withColumn(
                "delivery", delivery_col
            ),
            batch_id,
        )

    stream_df = read_parquet_stream(spark, input_dir, UPLOAD_ROW_SCHEMA, trigger)
    return start_foreach_batch(
        stream_df.select("row_id", "upload_id", *MEASURES),
        rescore_uploads,
        output_dir,
        trigger,
    )


def read_upload_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the current scores for all rows received so far."""
    return _upload_keyed_table(spark, f"{output_dir}/scores").read().drop("delivery")
