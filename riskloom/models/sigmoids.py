"""Platt scaling: fit a sigmoid that maps a model's held-out scores to observed fraud rates.

Targets are smoothed towards 0.5 based on class counts (Platt, 1999), which keeps the parameters
finite even when the scores perfectly separate the classes. All groups are fitted in the same passes.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from riskloom.errors import ModelError
from riskloom.functions.scores import logistic
from riskloom.functions.search import array_literal
from riskloom.operators.metrics import class_counts

MAX_GROUPS = 1_000
WARM_START_BINS = 1_000
MAX_NEWTON_STEPS = 200
STEP_TOLERANCE = 1e-6

# Loss, gradient and Hessian terms, summed per group for Newton's method.
_NEWTON_SUM_EXPRS = (
    "greatest(z, 0D) + log1p(exp(-abs(z))) - (1 - target) * z",
    "(target - q) * x",
    "target - q",
    "q * (1 - q) * x * x",
    "q * (1 - q) * x",
    "q * (1 - q)",
)


class Sigmoid(NamedTuple):
    """The calibration function 1 / (1 + exp(slope_a * score + offset_b))."""

    slope_a: float
    offset_b: float

    def apply(self, score: Column) -> Column:
        return logistic(-(self.slope_a * score + self.offset_b))


def fit_sigmoids(
    scores: DataFrame, score_col: str, group_col: str
) -> dict[object, Sigmoid]:
    """Fit a sigmoid for each value of ``group_col``, which identifies the model that produced the score.

    Groups with only one class or one distinct score have no unique fit and are omitted. A fit on
    histogram bins provides a warm start, which converges in two or three passes over the full data.
    """
    summary = scores.groupBy(F.col(group_col).alias("key")).agg(
        *class_counts(), F.min(score_col).alias("low"), F.max(score_col).alias("high")
    )
    groups = summary.where("frauds > 0 AND others > 0 AND low < high").take(
        MAX_GROUPS + 1
    )
    if len(groups) > MAX_GROUPS:
        raise ModelError(f"Can't calibrate more than {MAX_GROUPS} models at once")
    if not groups:
        return {}

    keys = [group.key for group in groups]
    frauds, non_frauds, min_scores, max_scores = np.array(
        [group[1:] for group in groups], float
    ).T
    min_score, score_range, fraud_target, non_fraud_target = _lookup_group_values(
        np.column_stack(
            [
                min_scores,
                max_scores - min_scores,
                (frauds + 1) / (frauds + 2),
                1 / (non_frauds + 2),
            ]
        )
    )
    examples = (
        _with_group_index(scores, group_col, keys)
        .where("_group >= 0")
        .select(
            "_group",
            ((F.col(score_col) - min_score) / score_range).alias("x"),
            F.when(F.col("is_fraud") == 1, fraud_target)
            .otherwise(non_fraud_target)
            .alias("target"),
        )
    )
    bins = (
        examples.groupBy("_group", F.floor(F.col("x") * WARM_START_BINS))
        .agg(
            F.count("*").alias("rows"),
            F.avg("x").alias("x"),
            F.avg("target").alias("target"),
        )
        .toPandas()
    )
    initial_params = np.column_stack(
        [np.zeros(len(keys)), np.log((non_frauds + 1) / (frauds + 1))]
    )
    warm_start = _minimise(lambda params: _sums_over_bins(bins, params), initial_params)
    slopes, offsets = _minimise(
        lambda params: _sums_over_rows(examples, params), warm_start
    ).T
    slopes = slopes / (max_scores - min_scores)
    return dict(
        zip(
            keys,
            map(Sigmoid, slopes.tolist(), (offsets - slopes * min_scores).tolist()),
        )
    )


def sigmoid_report(scores: DataFrame, group_col: str) -> DataFrame:
    """Fit a sigmoid per group and return its parameters with Brier scores before and after calibration."""
    sigmoids = fit_sigmoids(scores, "probability", group_col)
    slope, offset = _lookup_group_values(
        np.array(list(sigmoids.values())).reshape(-1, 2)
    )
    raw = F.col("probability")
    calibrated = logistic(-(slope * raw + offset))
    return (
        _with_group_index(scores, group_col, list(sigmoids))
        .groupBy(group_col)
        .agg(
            *class_counts(),
            F.max(slope).alias("slope_a"),
            F.max(offset).alias("offset_b"),
            F.avg((raw - F.col("is_fraud")) ** 2).alias("brier_raw"),
            F.avg((calibrated - F.col("is_fraud")) ** 2).alias("brier_calibrated"),
        )
        .withColumnRenamed("others", "non_frauds")
    )


def _with_group_index(scores: DataFrame, group_col: str, keys: list) -> DataFrame:
    key_array = array_literal(keys, scores.schema[group_col].dataType)
    return scores.withColumn(
        "_group", F.array_position(key_array, F.col(group_col)).cast("int") - 1
    )


def _lookup_group_values(table: np.ndarray) -> list[Column]:
    """Return a lookup expression for each column of ``table``, using ``_group`` as the row index."""
    row = F.get(array_literal(table.tolist(), ArrayType(DoubleType())), F.col("_group"))
    return [row[index] for index in range(table.shape[1])]


def _sums_over_rows(examples: DataFrame, params: np.ndarray) -> np.ndarray:
    slope, offset = _lookup_group_values(params)
    sums = (
        examples.withColumn("z", slope * F.col("x") + offset)
        .withColumn("q", logistic(-F.col("z")))
        .groupBy("_group")
        .agg(*(F.expr(f"sum({term})") for term in _NEWTON_SUM_EXPRS))
    )
    return np.array(sorted(sums.collect()))[:, 1:]


def _sums_over_bins(bins: pd.DataFrame, params: np.ndarray) -> np.ndarray:
    group, row_counts, x, target = (
        bins[name].to_numpy() for name in ("_group", "rows", "x", "target")
    )
    z = params[group, 0] * x + params[group, 1]
    q = np.exp(-np.logaddexp(0, z))
    loss = np.logaddexp(0, z) - (1 - target) * z
    error = target - q
    curvature = q * (1 - q)
    terms = (loss, error * x, error, curvature * x * x, curvature * x, curvature)
    return np.column_stack([np.bincount(group, row_counts * term) for term in terms])


def _minimise(
    compute_sums: Callable[[np.ndarray], np.ndarray], initial_params: np.ndarray
) -> np.ndarray:
    """Run Newton's method for all groups at once, halving the step for any group whose loss increases."""
    params = initial_params.copy()
    step = np.zeros_like(initial_params)
    best_loss = np.full(len(initial_params), np.inf)
    for _ in range(MAX_NEWTON_STEPS):
        sums = compute_sums(params - step)
        improved = sums[:, 0] <= best_loss * (1 + 1e-12)
        params[improved] -= step[improved]
        best_loss[improved] = sums[improved, 0]
        hessians = sums[:, [3, 4, 4, 5]].reshape(-1, 2, 2)
        newton_step = (np.linalg.pinv(hessians) @ sums[:, 1:3, None])[:, :, 0]
        step = np.where(improved[:, None], newton_step, step / 2)
        if (np.abs(step) <= STEP_TOLERANCE * (1 + np.abs(params))).all():
            return params - step
    raise ModelError(f"The calibration did not converge in {MAX_NEWTON_STEPS} steps")
