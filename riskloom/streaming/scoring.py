"""Exactly-once scoring of CSV files as they arrive in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.concurrency import side_by_side
from riskloom.errors import InputError
from riskloom.operators.summaries import dashboard
from riskloom.plans.ingestion import with_unread_files
from riskloom.plans.scoring import (
    FILE_BATCH_SPEC,
    Model,
    resolve_csv_measures,
    resolve_fraud_threshold,
    score_batches,
)
from riskloom.sources.commits import CommittedTable
from riskloom.sources.csv_reader import parse_transactions
from riskloom.sources.csv_writer import write_annotated_files
from riskloom.sources.text_files import (
    PART_FILE_PATTERN,
    file_ids,
    number_lines,
    scan_text,
)
from riskloom.streaming.arrivals import (
    AVAILABLE_NOW,
    Pace,
    list_batch_files,
    start_foreach_batch,
)


def _scores_table(spark: SparkSession, output_dir: str) -> CommittedTable:
    return CommittedTable(spark, f"{output_dir}/scores")


def _rejected_files_table(spark: SparkSession, output_dir: str) -> CommittedTable:
    return CommittedTable(spark, f"{output_dir}/rejected_files")


def _reports_table(spark: SparkSession, output_dir: str) -> CommittedTable:
    return CommittedTable(spark, f"{output_dir}/reports")


def start_file_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model: Model,
    trigger: Pace = AVAILABLE_NOW,
    threshold: float | None = None,
    use_model_columns: bool = False,
    reports: bool = False,
) -> StreamingQuery:
    """Start a stream that scores each file independently, using its own header, and records rejected files.

    If ``reports`` is set, a copy of each accepted file annotated with its scores is written under
    ``results/batch=<n>``, and every file gets a row of dashboard metrics.

    A micro-batch always contains whole files, so any number of them are scored in one pass. Only
    ``max_files_per_batch`` could split a multi-part file across batches, so that combination is rejected.
    """
    threshold = resolve_fraud_threshold(model, threshold)

    def score_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        paths_df = list_batch_files(batch_df.sparkSession, output_dir, batch_id)
        if (
            trigger.max_files_per_batch
            and not paths_df.filter(paths_df.path.rlike(PART_FILE_PATTERN)).isEmpty()
        ):
            raise InputError(
                "Files in pieces can't be read with a limit on files per batch"
            )
        parsed_files = parse_transactions(
            number_lines(batch_df, input_dir),
            resolve_csv_measures(model, use_model_columns),
        )
        parsed_files = with_unread_files(
            parsed_files, file_ids(paths_df, input_dir), "empty"
        )
        scores_table = _scores_table(batch_df.sparkSession, output_dir)
        side_by_side(
            spark,
            [
                lambda: _rejected_files_table(spark, output_dir).commit(
                    parsed_files.rejected, batch_id
                ),
                lambda: scores_table.commit(
                    score_batches(
                        parsed_files.transactions,
                        model,
                        FILE_BATCH_SPEC,
                        threshold=threshold,
                    ),
                    batch_id,
                ),
            ],
        )
        if reports:
            scored_df = scores_table.read([batch_id])
            write_annotated_files(
                parsed_files, scored_df, f"{output_dir}/results/batch={batch_id}"
            )
            metrics_df = dashboard(
                parsed_files.verdicts.select("file_id", "verdict"),
                scored_df,
                "file_id",
                threshold,
            )
            _reports_table(spark, output_dir).commit(metrics_df, batch_id)

    stream_df = scan_text(spark.readStream.options(**trigger.source_options), input_dir)
    return start_foreach_batch(stream_df, score_micro_batch, output_dir, trigger)


def read_file_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the scores for every data row of the files accepted so far."""
    return _scores_table(spark, output_dir).read()


def read_rejected_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the files rejected so far, with the rejection reason in ``verdict``."""
    return _rejected_files_table(spark, output_dir).read()


def read_file_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each file's verdict and dashboard metrics. A file appears once its results are fully written."""
    return _reports_table(spark, output_dir).read()
