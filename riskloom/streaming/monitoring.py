"""Streaming dashboard metrics: daily risk counts and weekly confusion matrices.

Neither job uses a watermark. Their tables have one row per day, so retaining state for every day is
cheap, and late rows are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.errors import InputError
from riskloom.functions.scores import DEFAULT_THRESHOLD
from riskloom.operators.metrics import confusion_counts, filter_valid_labelled_scores
from riskloom.operators.outcomes import sliding_confusion, with_day
from riskloom.operators.summaries import HEADLINE_COUNTS, batch_summary
from riskloom.plans.scoring import Model, resolve_fraud_threshold, predict_batches
from riskloom.schema import LABELLED_SCORE_SCHEMA, MEASURES, UPLOAD_ROW_SCHEMA
from riskloom.sources.commits import CommittedTable
from riskloom.sources.keyed import KeyedTable
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import read_parquet
from riskloom.streaming.arrivals import (
    AVAILABLE_NOW,
    Pace,
    start_foreach_batch,
    read_parquet_stream,
)


def _daily_totals_table(spark: SparkSession, output_dir: str) -> CommittedTable:
    return CommittedTable(spark, f"{output_dir}/daily_totals")


def _weekly_confusion_table(spark: SparkSession, output_dir: str) -> CommittedTable:
    return CommittedTable(spark, f"{output_dir}/weekly_confusion")


def start_daily_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    uploads_path: str,
    model: Model,
    trigger: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that scores uploads and maintains summary counts by arrival date.

    An upload must arrive within one micro-batch, so ``max_files_per_batch``, which could split it,
    is rejected; ``streaming.rescoring`` handles multi-part uploads. Counts are upserted by upload id,
    so a redelivered upload is counted once, and only the dates affected by a batch are recomputed.
    Uploads missing from the table at ``uploads_path`` stay pending until they appear there.
    """
    if trigger.max_files_per_batch:
        raise InputError(
            "A limit on files per batch could tear an upload; daily totals can't have one"
        )
    counts_table = KeyedTable(
        spark,
        f"{output_dir}/upload_counts",
        "upload_id",
        ranges=F.unix_date("arrival_date"),
    )
    pending_table = CommittedTable(spark, f"{output_dir}/undated_uploads")
    totals_table = _daily_totals_table(spark, output_dir)

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        previous_batch_id = totals_table.before(batch_id)
        summary_df = batch_summary(
            predict_batches(batch_df, model),
            ["upload_id"],
            resolve_fraud_threshold(model),
        )
        counts_df = summary_df.select("upload_id", *HEADLINE_COUNTS)
        if previous_batch_id is not None:
            counts_df = counts_df.union(
                pending_table.read([previous_batch_id])
            ).distinct()
        dated_df = _with_arrival_dates(
            materialize(counts_df), read_parquet(spark, uploads_path)
        )
        pending_table.commit(
            dated_df.filter("registered IS NULL").select(*counts_df.columns), batch_id
        )

        registered_df = dated_df.filter("registered").drop("registered")
        counts_table.upsert(registered_df, batch_id)
        counts_by_date = counts_table.read(
            counts_table.buckets_of(registered_df), batch_id
        ).groupBy("arrival_date")
        totals_df = counts_by_date.agg(
            F.count("*").alias("upload_count"),
            *(F.sum(name).alias(name) for name in HEADLINE_COUNTS),
        )
        if previous_batch_id is not None:
            updated_dates_df = totals_df.selectExpr("arrival_date AS renewed")
            totals_df = totals_df.union(
                totals_table.read([previous_batch_id]).join(
                    updated_dates_df, F.expr("arrival_date <=> renewed"), "left_anti"
                )
            )
        totals_table.commit(totals_df, batch_id)

    stream_df = read_parquet_stream(spark, input_dir, UPLOAD_ROW_SCHEMA, trigger)
    return start_foreach_batch(
        stream_df.select("row_id", "upload_id", *MEASURES),
        update_totals,
        output_dir,
        trigger,
    )


def _with_arrival_dates(counts_df: DataFrame, uploads_df: DataFrame) -> DataFrame:
    """Left-join arrival dates, filtering the uploads table by id range to prune row groups."""
    min_id, max_id = counts_df.agg(F.min("upload_id"), F.max("upload_id")).first()
    dates_df = uploads_df.filter(
        F.col("upload_id").between(min_id or 0, max_id or 0)
    ).selectExpr(
        "upload_id", "to_date(arrived_at) AS arrival_date", "true AS registered"
    )
    return materialize(counts_df.join(dates_df, "upload_id", "left"))


def read_daily_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the upload, row, high-risk, medium-risk and fraud counts for each arrival date."""
    return _daily_totals_table(spark, output_dir).latest()


def start_weekly_confusion(
    spark: SparkSession, input_dir: str, output_dir: str, trigger: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that maintains the confusion matrix at threshold 0.5 over a one-week sliding window.

    Each labelled score is aggregated once, by day; only the daily counts are expanded into windows.
    """
    scores_df = filter_valid_labelled_scores(
        read_parquet_stream(spark, input_dir, LABELLED_SCORE_SCHEMA, trigger)
    )
    is_flagged = F.col("probability") >= DEFAULT_THRESHOLD
    daily_counts_df = (
        with_day(scores_df).groupBy("day_no").agg(*confusion_counts(is_flagged))
    )

    def write_weekly_confusion(batch_df: DataFrame, batch_id: int) -> None:
        _weekly_confusion_table(spark, output_dir).commit(
            sliding_confusion(batch_df), batch_id
        )

    return start_foreach_batch(
        daily_counts_df, write_weekly_confusion, output_dir, trigger, "complete"
    )


def read_weekly_confusion(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the confusion matrix, precision and recall for each weekly window, keyed by its last day."""
    return _weekly_confusion_table(spark, output_dir).latest()
