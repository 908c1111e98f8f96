"""Lookups in small sorted arrays embedded in the query plan as literals."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType


def array_literal(values: Sequence, element_type: DataType) -> Column:
    """Build an array literal of numbers, strings, timezone-naive timestamps, or lists or dicts of these.

    Values are sent as one JSON string and constant-folded, whereas ``lit`` makes a JVM call per element.
    """
    values_json = json.dumps(list(values), default=str)
    return F.from_json(
        F.lit(values_json), ArrayType(element_type), {"mode": "FAILFAST"}
    )


def name_at(names: Sequence[str], index: Column) -> Column:
    """Return the name at a 0-based index, or null if the index is out of bounds."""
    return F.get(array_literal(names, StringType()), index.cast("int"))


def key_at(
    keys: Sequence[tuple], key_schema: StructType, index: Column
) -> list[Column]:
    """Look up the key's fields at a 0-based index using one array per field; null if out of bounds."""
    return [
        F.get(array_literal([key[field_index] for key in keys], field.dataType), index)
        for field_index, field in enumerate(key_schema)
    ]


def with_bucket_index(
    df: DataFrame, output_col: str, key_cols: Sequence[str], boundaries: Sequence[tuple]
) -> DataFrame:
    """Add ``output_col`` with the number of ascending ``boundaries`` at or below the row's ``key_cols``.

    Nulls sort first and NaNs last. The boundaries form a binary search tree with one projection of
    simple comparisons per level, so the entire search runs as generated code.
    """
    key_schema = df.select(*key_cols).schema
    node_index = F.col(output_col)
    df = df.withColumn(output_col, F.lit(0))
    for height in reversed(range(len(boundaries).bit_length())):
        pivots = boundaries[(1 << height) - 1 :: 2 << height]
        at_or_above = F.lit(True)
        for key_col, pivot in reversed(
            list(zip(map(F.col, key_cols), key_at(pivots, key_schema, node_index)))
        ):
            at_or_above = F.coalesce(key_col > pivot, key_col.isNotNull()) | (
                key_col.eqNullSafe(pivot) & at_or_above
            )
        df = df.withColumn(
            output_col,
            node_index * 2 + ((node_index < len(pivots)) & at_or_above).cast("int"),
        )
    # The explode blocks predicate pushdown, which would inline each level's expression into the next.
    return df.withColumn(output_col, F.explode(F.array(node_index)))
