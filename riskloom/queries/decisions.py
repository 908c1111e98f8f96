"""Decision queries for uploaded transactions, mostly based on the probabilities in ``outside_scores``."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.store import load_stored_model
from riskloom.operators.decisions import (
    build_transaction_decisions,
    aggregate_decisions,
    find_reconciliation_errors,
)
from riskloom.plans.reporting import (
    write_report_from_deliveries,
    write_report_from_model,
)
from riskloom.queries.inputs import read_upload_rows
from riskloom.sources.scratch import scratch_folder
from riskloom.sources.tables import read_table


def _read_rows_and_deliveries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_upload_rows(spark, data_dir), read_table(
        spark, data_dir, "outside_scores"
    )


def decision_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the CSV report of block, review or pass decisions based on external scores."""
    upload_rows, external_scores = _read_rows_and_deliveries(spark, data_dir)
    return write_report_from_deliveries(
        upload_rows, external_scores, output or scratch_folder(spark)
    )


def model_decision_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the decision report using the deployed model, which scores every row."""
    upload_rows = read_upload_rows(spark, data_dir)
    model = load_stored_model(spark, data_dir)
    return write_report_from_model(upload_rows, model, output or scratch_folder(spark))


def decision_summary_by_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each upload's blocked, review, safe and unscored rows, and sum the blocked and review amounts."""
    return aggregate_decisions(
        build_transaction_decisions(*_read_rows_and_deliveries(spark, data_dir)),
        ["upload_id"],
    )


def unmatched_outside_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown IDs, unscored rows, and invalid or conflicting external scores."""
    return find_reconciliation_errors(*_read_rows_and_deliveries(spark, data_dir))
