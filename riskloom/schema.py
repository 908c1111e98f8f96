"""Column names and schemas for the transaction tables.

A transaction has a unique ``row_id`` that increases in input order, 30 numeric measures and an
optional label, ``is_fraud``. Models use the measures and six features derived from them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.errors import InputError

MEASURES = ("time_s", *(f"v{index}" for index in range(1, 29)), "amount")
DERIVED_FEATURES = (
    "amount_log",
    "amount_relative",
    "time_diff",
    "v14_v17_interaction",
    "v12_v14_interaction",
    "risk_score",
)
FEATURES = (*MEASURES, *DERIVED_FEATURES)
CONTENT_COLUMNS = (*MEASURES, "is_fraud")
RESULT_COLUMNS = ("fraud_probability", "rank_score", "risk_category", "fraud_label")
TIME_ORDER = ("time_s", "row_id")
METADATA_COLUMNS = ("row_id", "copies", "usable", "split", "fold", "period", "origin")

_MEASURE_FIELDS = ", ".join(f"{name} double" for name in MEASURES)
TRANSACTION_SCHEMA = f"row_id bigint, {_MEASURE_FIELDS}, is_fraud int"
UPLOAD_ROW_SCHEMA = (
    f"row_id bigint, upload_id bigint, {_MEASURE_FIELDS}, is_fraud int, memo string"
)
DELIVERY_SCHEMA = "row_id bigint, probability double, scored_at timestamp_ntz"
LABELLED_SCORE_SCHEMA = (
    "score_id bigint, batch_id bigint, fold_model int, time_s double, amount double, "
    "probability double, is_fraud int"
)


def content_columns(df: DataFrame) -> list[str]:
    """Return the non-metadata column names, which are used to identify duplicate transactions."""
    return [name for name in df.columns if name not in METADATA_COLUMNS]


def feature_columns(df: DataFrame) -> list[str]:
    """Return the feature column names: all content columns except the label."""
    return [name for name in content_columns(df) if name != "is_fraud"]


def require_columns(df: DataFrame, required_columns: Sequence[str], role: str) -> None:
    """Raise InputError listing any required columns that are missing from ``df``."""
    existing_columns = set(df.columns)
    missing_columns = [
        name for name in required_columns if name not in existing_columns
    ]
    if missing_columns:
        raise InputError(
            f"The input lacks {role} column(s): {', '.join(missing_columns)}"
        )
