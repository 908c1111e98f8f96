"""Transaction table profiling and data quality checks that exclude invalid rows from training."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.errors import DataQualityError
from riskloom.functions.search import name_at
from riskloom.functions.values import (
    FINITE_OR_NULL_SQL,
    IS_INFINITE_SQL,
    IS_MISSING_SQL,
    to_double_array,
    count_matching_columns,
    is_finite,
    is_labelled,
    nan_as_null,
    quote_identifier,
)
from riskloom.operators.duplicates import deduplicate, find_dropped_duplicates
from riskloom.operators.features import with_features
from riskloom.operators.joins import fill_missing_keys
from riskloom.operators.ordering import Total, row_number, with_ordered_columns
from riskloom.operators.splits import SPLITS
from riskloom.schema import (
    DERIVED_FEATURES,
    MEASURES,
    TIME_ORDER,
    content_columns,
    feature_columns,
    require_columns,
)
from riskloom.sources.scratch import materialize


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return df.withColumns(
        {name: nan_as_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def require_labelled_rows(df: DataFrame) -> None:
    """Raise unless the table has an id column, a label column and at least one row."""
    require_columns(df, ["row_id"], "the id")
    require_columns(df, ["is_fraud"], "the label")
    if df.isEmpty():
        raise DataQualityError("The transaction table is empty")


def table_profile(deduplicated_df: DataFrame) -> DataFrame:
    """Return a one-row profile of a raw table, computed from its ``deduplicate`` output.

    Row and missing value counts include duplicates; label counts exclude them.
    """
    columns = content_columns(deduplicated_df)
    row_count = F.coalesce(F.sum("copies"), F.lit(0))
    missing_cells = F.sum(
        F.col("copies") * count_matching_columns(IS_MISSING_SQL, columns)
    )
    return deduplicated_df.agg(
        row_count.alias("row_count"),
        F.lit(len(columns)).alias("column_count"),
        F.coalesce(missing_cells, F.lit(0)).alias("missing_cells"),
        (row_count - F.count("*")).alias("duplicate_rows"),
        F.count("*").alias("kept_rows"),
        F.count("is_fraud").alias("labelled_rows"),
        F.try_divide(F.count_if(F.col("is_fraud") == 1), F.count("is_fraud")).alias(
            "fraud_share"
        ),
    )


def label_distribution(df: DataFrame) -> DataFrame:
    """Return the count, share and frequency rank of each non-null label, including invalid ones."""
    counts = materialize(
        df.filter(F.isnotnull("is_fraud"))
        .groupBy("is_fraud")
        .agg(F.count("*").alias("row_count"))
    )
    ranked_df = with_ordered_columns(
        counts.withColumn("_rarity", -F.col("row_count")),
        ["_rarity", "is_fraud"],
        {"position": row_number(), "_all_rows": Total(F.col("row_count"))},
    )
    return ranked_df.select(
        "is_fraud",
        "row_count",
        (F.col("row_count") / F.col("_all_rows")).alias("share"),
        F.col("position").cast("int"),
    )


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's missing and infinite value counts and finite min and max in one scan."""
    profile_sql = (
        f"struct(count_if({IS_MISSING_SQL}) AS missing_cells, count_if({IS_INFINITE_SQL}) AS infinite_cells, "
        f"min({FINITE_OR_NULL_SQL}) AS min_value, max({FINITE_OR_NULL_SQL}) AS max_value)"
    )
    profiles = F.array(
        *(F.expr(profile_sql.format(quote_identifier(name))) for name in columns)
    )
    return (
        df.agg(F.count("*").alias("row_count"), profiles.alias("profiles"))
        .select("row_count", F.posexplode("profiles").alias("index", "profile"))
        .select(
            name_at(columns, F.col("index")).alias("column_name"),
            "row_count",
            "profile.*",
        )
    )


def _invalid_cell_counts(columns: Sequence[str]) -> dict[str, Column]:
    return {
        "missing_cells": count_matching_columns(IS_MISSING_SQL, columns),
        "infinite_cells": count_matching_columns(IS_INFINITE_SQL, columns),
    }


def _batch_quality_counts(
    df: DataFrame, batch_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Count rows, out-of-order times, and invalid measure and derived feature values per batch.

    Invalid measures are counted first, so most measure columns can be pruned before the feature shuffle.
    """
    features_df = with_features(
        df.withColumns(_invalid_cell_counts(MEASURES)), order_by, [batch_column]
    )
    return features_df.groupBy(batch_column).agg(
        F.count("*").alias("row_count"),
        *(
            F.sum(F.col(name) + count).alias(name)
            for name, count in _invalid_cell_counts(DERIVED_FEATURES).items()
        ),
        F.count_if(F.col("time_diff") < 0).alias("backward_steps"),
    )


def _with_quality_verdict(counts: DataFrame) -> DataFrame:
    verdict = (
        F.when(F.col("row_count") == 0, "empty")
        .when(F.col("missing_cells") > 0, "missing")
        .when(F.col("infinite_cells") > 0, "infinite")
        .otherwise("passed")
    )
    return counts.fillna(0).withColumn("verdict", verdict)


def check_split_quality(split_df: DataFrame) -> DataFrame:
    """Compute and validate each split's features, reporting 'empty', 'missing', 'infinite' or 'passed'."""
    counts = _batch_quality_counts(split_df, "split", TIME_ORDER).drop("backward_steps")
    return _with_quality_verdict(fill_missing_keys(counts, "split", SPLITS))


def check_upload_quality(uploads: DataFrame, upload_rows: DataFrame) -> DataFrame:
    """Run the training checks on each upload: duplicates, invalid values and out-of-order times."""
    duplicate_counts = (
        deduplicate(upload_rows)
        .groupBy("upload_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(F.col("copies") - 1).alias("duplicate_rows"),
        )
    )
    quality_counts = _batch_quality_counts(upload_rows, "upload_id", ["row_id"]).drop(
        "row_count"
    )
    counts = duplicate_counts.join(quality_counts, "upload_id")
    return _with_quality_verdict(
        uploads.select("upload_id").join(counts, "upload_id", "left")
    )


def require_clean_features(df: DataFrame, features: Sequence[str]) -> None:
    """Raise DataQualityError, naming the failed check, unless both splits' features pass validation."""
    counts = df.groupBy("split").agg(
        F.count("*").alias("row_count"),
        *(
            F.sum(count).alias(name)
            for name, count in _invalid_cell_counts(features).items()
        ),
    )
    results = _with_quality_verdict(
        fill_missing_keys(counts, "split", SPLITS)
    ).collect()
    failures = [
        f"The {result.split} split failed the '{result.verdict}' gate: {result.row_count} rows, "
        f"{result.missing_cells} missing cells, {result.infinite_cells} infinite cells."
        for result in results
        if result.verdict != "passed"
    ]
    if any(result.verdict == "missing" for result in results):
        failures.append(
            "A mean amount of 0 would leave amount_relative missing on every row."
        )
    if failures:
        raise DataQualityError(" ".join(failures))


def with_usable_flag(df: DataFrame) -> DataFrame:
    """Flag rows as ``usable`` for training if they have a 0/1 label, finite measures and amount > -1."""
    all_finite = F.forall(to_double_array(feature_columns(df)), is_finite)
    is_usable = is_labelled() & (F.col("amount") > -1) & all_finite
    return df.withColumn("usable", F.coalesce(is_usable, F.lit(False)))


def get_quarantined_rows(history: DataFrame, deduplicated_df: DataFrame) -> DataFrame:
    """Return the full rows excluded from training, with a ``reason`` and the offending column.

    ``deduplicated_df`` is the materialized, deduplicated history with its ``usable`` flag. Later
    occurrences are always a 'duplicate'; the first is validated on its label, then its measures.
    """
    measures = feature_columns(history)

    def find_first_measure(predicate: Callable[[Column], Column]) -> Column:
        return name_at(
            measures,
            F.array_position(F.transform(to_double_array(measures), predicate), True)
            - 1,
        )

    def build_violation(reason: str, column_name: Column) -> Column:
        violation = F.struct(
            F.lit(reason).alias("reason"), column_name.alias("column_name")
        )
        return F.when(column_name.isNotNull(), violation)

    first_violation = F.coalesce(
        build_violation(
            "bad_label", F.when(~is_labelled().eqNullSafe(True), "is_fraud")
        ),
        build_violation(
            "missing_value",
            find_first_measure(lambda value: nan_as_null(value).isNull()),
        ),
        build_violation(
            "infinite_value", find_first_measure(lambda value: F.abs(value) == math.inf)
        ),
        build_violation("bad_amount", F.lit("amount")),
    )
    invalid_df = deduplicated_df.filter("NOT usable").withColumn(
        "_fault", first_violation
    )
    duplicates_df = find_dropped_duplicates(history, deduplicated_df).withColumn(
        "reason", F.lit("duplicate")
    )
    return invalid_df.select(*history.columns, "_fault.*").unionByName(
        duplicates_df, allowMissingColumns=True
    )
