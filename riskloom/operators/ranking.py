"""Rank-based scores, risk categories and top-k selection by probability."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.scores import (
    CATEGORY_THRESHOLDS,
    RISK_CATEGORIES,
    rank_score,
    risk_category,
    count_rows_with_min_score,
)
from riskloom.functions.search import name_at
from riskloom.operators.ordering import (
    group_size,
    row_number,
    segment_number,
    with_ordered_columns,
)


def with_rank_scores(
    df: DataFrame,
    probability_column: str,
    id_column: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``rank_score`` and ``risk_category`` based on each row's rank within its batch.

    The lowest-probability row scores 850 and scores decrease linearly with rank towards 300. Ties
    are broken by ``id_column``.
    """
    ranked_df = with_ordered_columns(
        df,
        [probability_column, id_column],
        {"_number": row_number(), "_size": group_size()},
        partition_by,
    )
    return (
        ranked_df.withColumn(
            "rank_score", rank_score(F.col("_number") - 1, F.col("_size"))
        )
        .withColumn("risk_category", risk_category(F.col("rank_score")))
        .drop("_number", "_size")
    )


def with_risk_category(
    df: DataFrame, probability_column: str, id_column: str
) -> DataFrame:
    """Add only ``risk_category`` for a single batch, using four boundary keys instead of a full sort."""

    def get_category_starts(row_count: int) -> Sequence[int]:
        batch_size = F.lit(max(row_count, 1)).cast("long")
        starts = [
            count_rows_with_min_score(batch_size, min_score)
            for min_score in CATEGORY_THRESHOLDS
        ]
        return df.sparkSession.range(1, numPartitions=1).select(*starts).first()

    category_index = segment_number(
        df, [probability_column, id_column], get_category_starts
    )
    return df.withColumn("risk_category", name_at(RISK_CATEGORIES, category_index))


def with_suspicion_rank(
    scored_df: DataFrame, rank_column: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based rank as ``rank_column``, ordered by descending probability, then ascending id."""
    negated_df = scored_df.withColumn("_safety", -F.col("fraud_probability"))
    ranked_df = with_ordered_columns(
        negated_df, ["_safety", "row_id"], {rank_column: row_number()}, partition_by
    )
    return ranked_df.drop("_safety")


def top_k_by_probability(
    scored_df: DataFrame, partition_by: Sequence[str], k: int
) -> DataFrame:
    """Return the ``k`` highest-probability rows per batch, with their rank in ``position``.

    Spark also applies the row number limit before the shuffle, so even a very large batch shuffles
    only ``k`` rows from each task.
    """
    window = Window.partitionBy(*partition_by).orderBy(
        F.desc("fraud_probability"), "row_id"
    )
    return scored_df.withColumn("position", F.row_number().over(window)).filter(
        F.col("position") <= k
    )


def top_rows(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows in ascending order, with a 1-based ``position``."""
    entry = F.struct(
        F.struct(*order_by).alias("key"), F.struct(*df.columns).alias("row")
    )
    top_df = df.orderBy(*order_by).limit(k)
    entries_df = top_df.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    return entries_df.select(F.posexplode("entries")).select(
        (F.col("pos") + 1).alias("position"), "col.row.*"
    )
