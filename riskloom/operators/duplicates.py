"""Full-row deduplication. Missing values compare equal, as do 0.0 and -0.0."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.values import to_double_array, nan_as_null, quote_identifier
from riskloom.operators.joins import join_lookup
from riskloom.schema import content_columns


def with_normalised_content(df: DataFrame) -> DataFrame:
    """Replace NaN with null and -0.0 with 0.0, so duplicates are identical and group together."""
    columns = [
        (quote_identifier(name), dtype in ("double", "float"))
        for name, dtype in df.dtypes
    ]
    return df.selectExpr(
        *(
            f"nanvl({name}, NULL) + 0D AS {name}" if is_float else name
            for name, is_float in columns
        )
    )


def deduplicate(df: DataFrame) -> DataFrame:
    """Deduplicate rows by content, keeping the lowest ``row_id`` and the row count as ``copies``.

    Partial aggregation collapses duplicates within each task first, so even a heavily duplicated
    row shuffles only one record per task.
    """
    content_cols = content_columns(df)
    return (
        with_normalised_content(df)
        .groupBy(*content_cols)
        .agg(F.min("row_id").alias("row_id"), F.count("*").alias("copies"))
        .select("row_id", *content_cols, "copies")
    )


def find_dropped_duplicates(df: DataFrame, deduplicated_df: DataFrame) -> DataFrame:
    """Return the rows of a numeric table that ``deduplicate`` dropped to produce ``deduplicated_df``.

    ``duplicate_of`` holds the id of the row that was retained.
    """
    content_key = _content_key(content_columns(df))
    duplicate_keys_df = deduplicated_df.filter("copies > 1").select(
        content_key, F.col("row_id").alias("duplicate_of")
    )
    return (
        join_lookup(
            df.select("*", content_key),
            duplicate_keys_df,
            ["_content"],
            spread_by="row_id",
        )
        .filter("row_id != duplicate_of")
        .drop("_content")
    )


def filter_new_rows(candidates_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Deduplicate candidates and drop those whose content is in ``existing_df``, in one shuffle."""
    content_cols = content_columns(candidates_df)
    combined_df = candidates_df.withColumn("_known", F.lit(False)).union(
        existing_df.select(*candidates_df.columns, F.lit(True))
    )
    return (
        with_normalised_content(combined_df)
        .groupBy(*content_cols)
        .agg(F.min("row_id").alias("row_id"), F.max("_known").alias("_known"))
        .filter("NOT _known")
        .select(*candidates_df.columns)
    )


def _content_key(columns: Sequence[str]) -> Column:
    return F.transform(to_double_array(columns), nan_as_null).alias("_content")
