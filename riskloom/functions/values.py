"""Validation and cleaning expressions for numeric columns. Both null and NaN count as missing."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tables are dozens of columns wide, and one SQL string is far cheaper to build than a Column tree.
IS_MISSING_SQL = "({0} IS NULL OR isnan({0}))"
IS_INFINITE_SQL = "(abs(double({0})) <=> double('inf'))"
FINITE_OR_NULL_SQL = "IF(abs(double({0})) < double('inf'), double({0}), NULL)"


def quote_identifier(col_name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + col_name.replace("`", "``") + "`"


def is_finite(value: Column | str) -> Column:
    """Return whether the value is neither infinite nor NaN. Nulls propagate."""
    return F.abs(value) < math.inf


def count_matching_columns(predicate_sql: str, col_names: Iterable[str]) -> Column:
    """Count the columns per row that match a predicate such as ``IS_MISSING_SQL`` or ``IS_INFINITE_SQL``."""
    return F.expr(
        " + ".join(
            f"int({predicate_sql.format(quote_identifier(col_name))})"
            for col_name in col_names
        )
    )


def to_double_array(col_names: Iterable[str]) -> Column:
    """Combine the given columns into an array of doubles."""
    return F.expr(
        f"array({', '.join(f'double({quote_identifier(col_name)})' for col_name in col_names)})"
    )


def nan_as_null(value: Column | str) -> Column:
    """Replace NaN with null so that missing values have a single representation."""
    if isinstance(value, str):
        return F.expr(f"nanvl({quote_identifier(value)}, NULL)")
    return F.nanvl(value, F.lit(None))


def sum_finite(col_name: str, condition: Column | None = None) -> Column:
    """Sum a column's finite values, optionally filtered by ``condition``. Return 0 if there are none."""
    is_included = (
        is_finite(col_name) if condition is None else condition & is_finite(col_name)
    )
    return F.coalesce(F.sum(F.when(is_included, F.col(col_name))), F.lit(0.0))


def is_probability(col_name: str = "probability") -> Column:
    """Return whether the value is in [0, 1]. NaN returns false and nulls propagate."""
    return F.col(col_name).between(0.0, 1.0)


def is_labelled() -> Column:
    """Return whether ``is_fraud`` is 0 or 1. Nulls propagate."""
    return F.col("is_fraud").isin(0, 1)


def hash_fraction(seed: int, *cols: Column | str) -> Column:
    """Hash the seed and columns to a deterministic uniform value in [0, 1), independent of partitioning."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / float(2**53)
