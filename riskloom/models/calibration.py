"""Calibrated ensembles that average predictions from one model and sigmoid per fold.

Class weights heavily inflate raw probabilities. Each fold's model is trained on the other folds,
so its sigmoid is fitted to out-of-fold scores.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.concurrency import side_by_side
from riskloom.functions.scores import DEFAULT_THRESHOLD, logistic
from riskloom.models.inference import predict_margins, probability
from riskloom.models.sigmoids import Sigmoid, fit_sigmoids
from riskloom.models.trees import TreeModel
from riskloom.operators.splits import FOLDS, require_both_classes, with_stratified_folds
from riskloom.sources.scratch import materialize

FoldFit = Callable[[DataFrame, int], TreeModel]


class CalibratedModel(NamedTuple):
    """Per-fold models and sigmoids, with the probability threshold for classifying a row as fraud."""

    models: tuple[TreeModel, ...]
    sigmoids: tuple[Sigmoid, ...]
    threshold: float = DEFAULT_THRESHOLD


def fit_fold_models(folds_df: DataFrame, fit: FoldFit) -> list[TreeModel]:
    """Fit one model per fold by calling ``fit(rows, fold)`` on the rows of the other folds."""
    fit_tasks = [
        partial(fit, folds_df.filter(F.col("fold") != fold), fold)
        for fold in range(FOLDS)
    ]
    return side_by_side(folds_df.sparkSession, fit_tasks)


def predict_out_of_fold(folds_df: DataFrame, models: Sequence[TreeModel]) -> DataFrame:
    """Add a ``probability`` column, scoring each row with the model that held out its fold."""
    predictions = [
        folds_df.filter(F.col("fold") == fold).withColumn(
            "probability", probability(folds_df, model)
        )
        for fold, model in enumerate(models)
    ]
    return reduce(DataFrame.union, predictions)


def calibrate(train: DataFrame, fit: FoldFit) -> CalibratedModel:
    """Fit a calibrated ensemble on materialized training data; ``fit(rows, fold)`` fits one fold's model."""
    require_both_classes(train, at_least=FOLDS)
    folds_df = with_stratified_folds(train)
    models = fit_fold_models(folds_df, fit)
    held_out = materialize(
        predict_out_of_fold(folds_df, models).select("fold", "is_fraud", "probability")
    )
    sigmoids_by_fold = fit_sigmoids(held_out, "probability", "fold")
    sigmoids = [
        sigmoids_by_fold.get(fold) or _fit_constant_sigmoid(held_out, fold)
        for fold in range(FOLDS)
    ]
    return CalibratedModel(tuple(models), tuple(sigmoids))


def _fit_constant_sigmoid(held_out: DataFrame, fold: int) -> Sigmoid:
    """Fit a sigmoid that returns the fold's fraud rate, the best calibration when scores are constant."""
    non_fraud_log_odds = F.log(F.sum(1 - F.col("is_fraud")) / F.sum("is_fraud"))
    return Sigmoid(
        0.0, held_out.filter(F.col("fold") == fold).agg(non_fraud_log_odds).first()[0]
    )


def _average_calibrated_probabilities(
    fold_margins: Column, ensemble: CalibratedModel
) -> Column:
    fold_probs = [
        sigmoid.apply(logistic(fold_margins[fold]))
        for fold, sigmoid in enumerate(ensemble.sigmoids)
    ]
    return sum(fold_probs) / len(fold_probs)


def calibrated_probability(rows: DataFrame, ensemble: CalibratedModel) -> Column:
    """Return each row's calibrated probability, averaged over the fold models."""
    return _average_calibrated_probabilities(
        predict_margins(rows, ensemble.models), ensemble
    )


def fold_breakdown(rows: DataFrame, ensemble: CalibratedModel) -> DataFrame:
    """Explode rows by fold, adding the fold's raw probability and sigmoid parameters and the ensemble probability."""
    fold_margins = F.col("_margins")
    fold_structs = [
        F.struct(
            F.lit(fold).alias("fold"),
            logistic(fold_margins[fold]).alias("raw_probability"),
            F.lit(sigmoid.slope_a).alias("slope_a"),
            F.lit(sigmoid.offset_b).alias("offset_b"),
        )
        for fold, sigmoid in enumerate(ensemble.sigmoids)
    ]
    return (
        rows.withColumn("_margins", predict_margins(rows, ensemble.models))
        .withColumn(
            "calibrated_probability",
            _average_calibrated_probabilities(fold_margins, ensemble),
        )
        .select("*", F.inline(F.array(*fold_structs)))
        .drop("_margins")
    )
