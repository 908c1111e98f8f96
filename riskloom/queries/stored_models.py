"""Evaluate stored models on the holdout set, the most recent 20% of the usable history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import side_by_side
from riskloom.models import diagnostics, store
from riskloom.models.inference import predict_per_model
from riskloom.models.trees import TreeModel
from riskloom.plans.training import score_holdout
from riskloom.queries.inputs import read_holdout
from riskloom.sources.scratch import scratch_folder


def compare_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all stored models on the same holdout set."""
    models = store.load_stored_models(spark, data_dir)
    return diagnostics.compare_models(read_holdout(spark, data_dir), models)


def save_load_and_predict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save each stored model to its own directory, reload it and predict on the holdout set."""
    output_dir = output or scratch_folder(spark)

    def save_and_reload(name: str, model: TreeModel) -> tuple[str, TreeModel]:
        store.save_model(spark, model, f"{output_dir}/{name}")
        return name, store.load_model(spark, f"{output_dir}/{name}")

    tasks = [
        partial(save_and_reload, *entry)
        for entry in store.load_stored_models(spark, data_dir).items()
    ]
    predictions_df = predict_per_model(
        read_holdout(spark, data_dir), dict(side_by_side(spark, tasks))
    )
    return predictions_df.select("model_name", "row_id", "margin", "probability")


def calibration_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw and calibrated probabilities with the observed fraud rate in ten bins."""
    model = store.load_stored_model(spark, data_dir)
    ensemble = store.load_stored_ensemble(spark, data_dir)
    return diagnostics.reliability(read_holdout(spark, data_dir), model, ensemble)


def score_holdout_calibrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retune the stored ensemble's threshold on the holdout set, then score that set with it."""
    model = store.load_stored_model(spark, data_dir)
    ensemble = store.load_stored_ensemble(spark, data_dir)
    scored_df, _ = score_holdout(read_holdout(spark, data_dir), model, ensemble)
    return scored_df


def metrics_by_tree_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's ROC-AUC and log loss by tree count, in steps of ten."""
    model = store.load_stored_model(spark, data_dir)
    return diagnostics.learning_curve(read_holdout(spark, data_dir), model)
