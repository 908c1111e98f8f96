"""Evaluate fitted models on labelled feature data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.scores import log_loss, logistic, probability_bin
from riskloom.models.calibration import CalibratedModel, calibrated_probability
from riskloom.models.inference import (
    predict_per_model,
    probability,
    predict_staged_margins,
)
from riskloom.models.trees import TreeModel
from riskloom.operators.joins import fill_missing_keys
from riskloom.operators.metrics import CONFUSION_CELLS, curve_metrics, evaluate
from riskloom.schema import TIME_ORDER
from riskloom.sources.scratch import materialize


def compare_models(rows: DataFrame, models: dict[str, TreeModel]) -> DataFrame:
    """Compute each model's ROC-AUC, PR-AUC, KS and confusion matrix from a single prediction pass."""
    predictions = materialize(
        predict_per_model(rows, models).select(
            "model_name", "probability", *TIME_ORDER, "is_fraud"
        )
    )
    metrics = evaluate(predictions, "probability", TIME_ORDER, ["model_name"])
    filled_metrics = fill_missing_keys(metrics, "model_name", list(models)).fillna(
        0, CONFUSION_CELLS
    )
    return filled_metrics.select(
        "model_name", "roc_auc", "pr_auc", "ks", *CONFUSION_CELLS
    )


def learning_curve(rows: DataFrame, model: TreeModel, step: int = 10) -> DataFrame:
    """Compute ROC-AUC and log loss after every ``step`` trees and after the final tree."""
    tree_counts = [*range(step, len(model.trees), step), len(model.trees)]
    exploded_margins = F.posexplode(
        predict_staged_margins(rows, model, tree_counts)
    ).alias("stage", "margin")
    staged_margins = materialize(
        rows.select("is_fraud", exploded_margins).select(
            F.lit(tree_counts)[F.col("stage")].alias("tree_count"), "is_fraud", "margin"
        )
    )
    ranking_metrics = curve_metrics(
        staged_margins.withColumn("probability", logistic(F.col("margin"))),
        "probability",
        ["tree_count"],
    )
    losses = staged_margins.groupBy("tree_count").agg(
        F.avg(log_loss(F.col("margin"), F.col("is_fraud"))).alias("log_loss")
    )
    curve = ranking_metrics.select("tree_count", "roc_auc").join(losses, "tree_count")
    return fill_missing_keys(curve, "tree_count", tree_counts)


def reliability(
    rows: DataFrame, model: TreeModel, ensemble: CalibratedModel, bins: int = 10
) -> DataFrame:
    """Compare the mean 'raw' and 'calibrated' probability of each bin with its observed fraud rate."""
    predictions = rows.select(
        "is_fraud",
        probability(rows, model).alias("raw"),
        calibrated_probability(rows, ensemble).alias("calibrated"),
    )
    return (
        predictions.unpivot("is_fraud", ["raw", "calibrated"], "kind", "probability")
        .groupBy("kind", probability_bin(F.col("probability"), bins).alias("bin"))
        .agg(
            F.count("*").alias("row_count"),
            F.sum("is_fraud").alias("frauds"),
            F.avg("probability").alias("mean_probability"),
            F.avg("is_fraud").alias("fraud_rate"),
        )
    )
