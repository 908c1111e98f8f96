"""Validation and type inference for the raw CSV files stored in the ``csv_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.csv_reader import file_verdicts, infer_column_types
from riskloom.sources.tables import read_table


def csv_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file is valid for training, scoring only, or neither, with the reason."""
    return file_verdicts(read_table(spark, data_dir, "csv_lines"))


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all its rows to identify non-numeric columns."""
    return infer_column_types(read_table(spark, data_dir, "csv_lines"))
