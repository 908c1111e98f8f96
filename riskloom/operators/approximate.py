"""Sketch-based scores, metrics and cutoffs for tables that are too expensive to sort.

Each needs at most two scans and shuffles only sketches and bin counts. The quantile sketch has a
relative rank error of at most ``1 / SKETCH_ACCURACY`` and returns values present in the input.
"""

import math
from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from riskloom.functions.scores import (
    BEST_SCORE,
    CATEGORY_THRESHOLDS,
    RISK_CATEGORIES,
    SCORE_SPAN,
    risk_category,
)
from riskloom.functions.search import array_literal, with_bucket_index
from riskloom.functions.values import is_finite
from riskloom.operators.metrics import curve_metrics

SKETCH_ACCURACY = 10_000
FRAUD_QUANTILES = 2_048


def _approx_percentiles(col_name: str, fractions: Sequence[float]) -> Column:
    return F.percentile_approx(
        col_name, array_literal(fractions, DoubleType()), SKETCH_ACCURACY
    )


def _collect_quantiles(
    df: DataFrame, col_name: str, fractions: Sequence[float]
) -> list[float]:
    return df.agg(_approx_percentiles(col_name, fractions)).first()[0] or []


def with_approx_rank_scores(scores_df: DataFrame) -> DataFrame:
    """Add an approximate ``rank_score``, accurate to two points, and its ``risk_category``.

    Uses one quantile for each of the scale's 550 steps. Equal probabilities get the same score.
    """
    fractions = [(step + 0.5) / SCORE_SPAN for step in range(SCORE_SPAN)]
    cutoffs = _collect_quantiles(scores_df, "probability", fractions)
    negated_df = scores_df.withColumn("_negated", -F.col("probability"))
    return (
        with_bucket_index(
            negated_df,
            "_cuts_at_or_above",
            ["_negated"],
            [(-cutoff,) for cutoff in reversed(cutoffs)],
        )
        .select(
            *scores_df.columns,
            (BEST_SCORE - len(cutoffs) + F.col("_cuts_at_or_above")).alias(
                "rank_score"
            ),
        )
        .withColumn("risk_category", risk_category(F.col("rank_score")))
    )


def approx_curve_metrics(scores_df: DataFrame) -> DataFrame:
    """Approximate ``curve_metrics`` using a few thousand bins.

    Bin edges are quantiles of the fraud rows' probabilities. Each quantile value gets its own bin,
    so heavily tied values stay exact. Every other bin holds under 0.07% of the fraud rows, which
    also bounds the error in ROC-AUC, KS and maximum TPR - FPR, for any probability distribution.
    """
    fractions = [step / FRAUD_QUANTILES for step in range(FRAUD_QUANTILES + 1)]
    cutoffs = _collect_quantiles(
        scores_df.filter(F.col("is_fraud") == 1), "probability", fractions
    )
    edges = sorted(
        {0.0, *cutoffs, *(math.nextafter(cutoff, math.inf) for cutoff in cutoffs)}
    )
    binned_df = with_bucket_index(
        scores_df, "_bin", ["probability"], [(edge,) for edge in edges[1:]]
    )
    lower_edge = F.get(array_literal(edges, DoubleType()), F.col("_bin"))
    return curve_metrics(binned_df.withColumn("_bin", lower_edge), "_bin")


def approx_time_cutoffs(df: DataFrame, train_percents: Sequence[int]) -> DataFrame:
    """Estimate a cutoff time per train percentage, with exact counts of rows ``<`` and ``<=`` it."""
    valid_df = df.filter(is_finite("time_s"))
    cutoff_times = _collect_quantiles(
        valid_df, "time_s", [percent / 100 for percent in train_percents]
    )
    cutoffs = [
        F.struct(
            F.lit(percent).alias("train_percent"),
            F.count("*").alias("row_count"),
            F.lit(cutoff_time).alias("cut_time"),
            F.count_if(F.col("time_s") < cutoff_time).alias("rows_before"),
            F.count_if(F.col("time_s") <= cutoff_time).alias("rows_through"),
        )
        for percent, cutoff_time in zip_longest(
            train_percents, cutoff_times, fillvalue=math.nan
        )
    ]
    return (
        valid_df.agg(F.array(*cutoffs).alias("cuts"))
        .select(F.inline("cuts"))
        .filter("row_count > 0")
    )


def category_cutoffs(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Estimate, per group, the maximum probability for each risk category except the worst."""
    fractions = [
        (BEST_SCORE - min_score) / SCORE_SPAN for min_score in CATEGORY_THRESHOLDS
    ]
    quantiles_df = scores_df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        _approx_percentiles("probability", fractions).alias("cutoffs"),
    )
    categories = [
        F.struct(
            F.lit(name).alias("risk_category"),
            F.lit(min_score).alias("min_score"),
            "row_count",
            F.col("cutoffs")[index].alias("cutoff"),
        )
        for index, (name, min_score) in enumerate(
            zip(RISK_CATEGORIES, CATEGORY_THRESHOLDS)
        )
    ]
    return quantiles_df.select(*group_cols, F.inline(F.array(*categories)))
