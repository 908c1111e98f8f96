"""Retraining that promotes a candidate only if it outperforms the deployed model on the same holdout set.

The candidate is trained in a separate directory. Promotion is a single atomic save, so an interrupted
run leaves either the old or the new model intact. The save also invalidates any calibration fitted
for the old model.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.models.boosting import MAIN, Preset
from riskloom.models.inference import probability
from riskloom.models.store import load_model, save_model
from riskloom.operators.metrics import evaluate
from riskloom.plans.preparation import build_training_data
from riskloom.plans.training import Trainer
from riskloom.schema import TIME_ORDER
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import replace_table

ROLES = ("deployed", "candidate")

# Offsets uploaded row ids so they sort after all history ids, without computing row numbers.
_UPLOAD_ROW_ID_OFFSET = f"{2**64}BD"


def retrain(
    training_df: DataFrame, model_dir: str, output_dir: str, preset: Preset = MAIN
) -> DataFrame:
    """Fit a candidate on a ``TrainingTable``'s rows, and promote it if its PR-AUC is strictly higher.

    Writes both models' metrics to ``decision``. Also writes and returns ``holdout``: every test row
    with its probability from both models and from the model served from ``model_dir`` after the run.
    """
    spark = training_df.sparkSession
    offset_df = training_df.withColumn(
        "row_id", F.expr(f"row_id + IF(origin = 'upload', {_UPLOAD_ROW_ID_OFFSET}, 0)")
    )
    data = build_training_data(offset_df)
    trainer = Trainer(data, f"{model_dir}/candidate", preset)
    models = dict(zip(ROLES, (load_model(spark, model_dir), trainer.raw_model())))

    test_df = materialize(
        data.test.withColumns(
            {role: probability(data.test, models[role]) for role in ROLES}
        )
    )
    predictions = test_df.unpivot(
        [*TIME_ORDER, "is_fraud"], list(ROLES), "model", "probability"
    )
    metrics = materialize(evaluate(predictions, "probability", TIME_ORDER, ["model"]))
    pr_auc = dict(metrics.select("model", "pr_auc").collect())
    should_promote = (
        None not in pr_auc.values() and pr_auc["candidate"] > pr_auc["deployed"]
    )

    replace_table(
        metrics.withColumn("promoted", F.lit(should_promote)), f"{output_dir}/decision"
    )
    if should_promote:
        save_model(spark, models["candidate"], model_dir, trainer.fingerprint)

    is_upload_sql = f"row_id > {2**63 - 1}"
    holdout_df = test_df.select(
        F.expr(f"IF({is_upload_sql}, 'upload', 'history') AS origin"),
        F.expr(
            f"bigint(row_id - IF({is_upload_sql}, {_UPLOAD_ROW_ID_OFFSET}, 0)) AS row_id"
        ),
        "is_fraud",
        *(F.col(role).alias(f"{role}_probability") for role in ROLES),
        *(F.lit(pr_auc[role]).cast("double").alias(f"{role}_pr_auc") for role in ROLES),
        F.lit(should_promote).alias("promoted"),
        probability(test_df, load_model(spark, model_dir)).alias("served_probability"),
    )
    return replace_table(holdout_df, f"{output_dir}/holdout")
