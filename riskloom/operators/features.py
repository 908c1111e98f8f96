"""Feature engineering for batches of transactions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import features
from riskloom.functions.values import nan_as_null
from riskloom.operators.ordering import (
    Previous,
    Total,
    row_number,
    with_ordered_columns,
)
from riskloom.schema import require_columns


def with_features(
    df: DataFrame,
    order_by: Sequence[str],
    batch_by: Sequence[str] = (),
    index_as: str | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add the six derived features.

    Two are window features: the amount relative to the batch mean, and the time since the previous
    row in ``order_by`` order. Each batch is processed independently. If ``index_as`` is set, the
    same pass also adds a column of that name with each row's 0-based index within its batch.
    """
    require_columns(df, ["time_s", "amount", *features.RISK_FEATURES], "the measure")
    amount = nan_as_null("amount")
    window_cols = {
        "_amount_sum": Total(amount),
        "_amount_count": Total(amount.isNotNull().cast("int")),
        "_previous_time": Previous("time_s"),
        "_number": row_number(),
    }
    derived_cols = {
        "amount_log": features.log_amount(amount),
        "amount_relative": features.relative_amount(
            amount, F.try_divide("_amount_sum", "_amount_count")
        ),
        "time_diff": features.time_gap(F.col("time_s"), F.col("_previous_time")),
        "v14_v17_interaction": features.interaction("v14", "v17"),
        "v12_v14_interaction": features.interaction("v12", "v14"),
        "risk_score": features.composite_risk(),
    }
    if index_as:
        derived_cols[index_as] = F.col("_number") - 1
    return (
        with_ordered_columns(df, order_by, window_cols, batch_by, row_count)
        .withColumns(derived_cols)
        .drop(*window_cols)
    )


def feature_vector(df: DataFrame, feature_names: Sequence[str]) -> Column:
    """Assemble the features into an array column in the given order, with null for missing values."""
    require_columns(df, feature_names, "the trained feature")
    return F.array(*(nan_as_null(name) for name in feature_names))
