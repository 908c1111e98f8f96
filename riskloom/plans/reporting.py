"""Write the decision report: every transaction with all its columns and a recommended action.

The report is written as CSV, sorted by ``row_id``, and overwrites the output path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.decisions import get_latest_scores, with_decisions
from riskloom.operators.joins import fits_broadcast
from riskloom.operators.ordering import left_join_sorted
from riskloom.operators.quality import replace_nan_with_null
from riskloom.plans.scoring import Model, predict_batches
from riskloom.sources.csv_writer import write_csv
from riskloom.sources.scratch import materialize


def write_report(transactions: DataFrame, scores: DataFrame, path: str) -> DataFrame:
    """Write the report. ``scores`` must have at most one ``fraud_probability`` per ``row_id``.

    The returned DataFrame is unsorted, so downstream actions don't repeat the sort.
    """
    cleaned = replace_nan_with_null(transactions)
    probabilities = materialize(scores.select("row_id", "fraud_probability"))
    write_csv(with_decisions(left_join_sorted(cleaned, probabilities, "row_id")), path)
    lookup = (
        F.broadcast(probabilities) if fits_broadcast(probabilities) else probabilities
    )
    return with_decisions(cleaned.join(lookup, "row_id", "left"))


def write_report_from_deliveries(
    transactions: DataFrame, external_scores: DataFrame, path: str
) -> DataFrame:
    """Write the report using the latest external score for each transaction."""
    return write_report(transactions, get_latest_scores(external_scores), path)


def write_report_from_model(
    upload_rows: DataFrame, model: Model, path: str
) -> DataFrame:
    """Write the report using the probabilities predicted by ``model``."""
    return write_report(upload_rows, predict_batches(upload_rows, model), path)
