"""Derived model features. Infinite values propagate, and missing results are null."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.values import nan_as_null

# Features whose absolute values are summed to compute the composite risk feature.
RISK_FEATURES = ("v10", "v12", "v14", "v17")


def _zero_if_missing(value: Column) -> Column:
    return F.coalesce(nan_as_null(value), F.lit(0.0))


def log_amount(amount: Column) -> Column:
    """Return ln(1 + amount) to reduce right skew, or null for amounts of -1 or less."""
    return nan_as_null(F.log1p(amount))


def relative_amount(amount: Column, mean_amount: Column) -> Column:
    """Return the ratio of the amount to its batch mean, or null if the mean is 0."""
    return nan_as_null(F.try_divide(amount, mean_amount))


def time_gap(time: Column, previous_time: Column) -> Column:
    """Return the seconds since the previous transaction, or 0 if either time is missing."""
    return _zero_if_missing(time - previous_time)


def interaction(left_col: str, right_col: str) -> Column:
    """Return the product of two feature columns."""
    return nan_as_null(F.col(left_col) * F.col(right_col))


def composite_risk(feature_cols: Iterable[str] = RISK_FEATURES) -> Column:
    """Sum the absolute values of the feature columns, treating missing values as 0."""
    return reduce(
        operator.add, (_zero_if_missing(F.abs(col_name)) for col_name in feature_cols)
    )
