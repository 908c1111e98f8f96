"""Helpers for comparing results and building small inputs."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.operators.joins import BROADCAST_BYTES_SETTING
from riskloom.operators.ordering import ROWS_PER_TASK_SETTING
from riskloom.schema import MEASURES

NAN, INF = math.nan, math.inf
START_TIME = datetime(2024, 3, 1, 23, 59, 58)

# Exercise large-table code paths on small inputs: many partitions per sort and no broadcast joins.
LARGE_SCALE_CONF = {
    ROWS_PER_TASK_SETTING: "25",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def table(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Build a DataFrame from tuples or dicts."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_transaction(row_id: int, **values) -> dict:
    """Build a synthetic transaction with each measure defaulting to 1.0."""
    return {"row_id": row_id, "is_fraud": 0} | dict.fromkeys(MEASURES, 1.0) | values


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        map(tuple, df.select(*(columns or df.columns)).collect()), key=_sort_key
    )


def pairwise_auc(pdf: pd.DataFrame, score_col: str) -> float:
    """Compute ROC-AUC as the fraction of correctly ranked (fraud, non-fraud) pairs, counting ties as half."""
    fraud_scores, non_fraud_scores = (
        pdf[score_col][pdf.is_fraud == label].to_numpy() for label in (1, 0)
    )
    return float(
        np.mean(np.sign(fraud_scores[:, None] - non_fraud_scores[None, :]) + 1) / 2
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with a view for each Parquet table in `data_dir`."""
    with duckdb.connect() as connection:
        # Parquet statistics exclude NaN, so optimizations based on them would give incorrect results.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order: floats to nine significant digits, other values exactly."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql(statement, data_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(
        *(
            list(zip(*arrow_table.to_pydict().values()))
            for arrow_table in (actual, expected)
        )
    )


def _sort_key(row: tuple) -> list:
    def key(value):
        if isinstance(value, list | tuple):
            return 1, _sort_key(value)
        return (0, 0) if value is None else (2, 0) if value != value else (1, value)

    return [key(value) for value in row]


def _values_match(got, wanted) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
