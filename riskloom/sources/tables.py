"""Read and write plain Parquet tables."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import InputError


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory, raising InputError if there is none at ``path``."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        raise InputError(
            f"Can't read a Parquet table at {path}: {error.getMessage()}"
        ) from error


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored as ``<name>.parquet`` in ``data_dir``."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", list(partition_by)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
