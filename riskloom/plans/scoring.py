"""Batch scoring job: compute each row's probability, rank score, risk category and fraud label.

A batch is one uploaded file in its original row order. Rows are neither cleaned nor sorted by time,
and each batch is scored independently.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import side_by_side
from riskloom.functions.scores import DEFAULT_THRESHOLD, fraud_label
from riskloom.models.calibration import CalibratedModel, calibrated_probability
from riskloom.models.inference import probability
from riskloom.models.store import load_calibrated_model, load_model
from riskloom.models.trees import TreeModel
from riskloom.operators.features import with_features
from riskloom.operators.quality import replace_nan_with_null
from riskloom.operators.ranking import with_rank_scores
from riskloom.operators.summaries import batch_categories, batch_summary, histogram
from riskloom.plans.ingestion import read_csv_folder
from riskloom.schema import RESULT_COLUMNS
from riskloom.sources.csv_columns import USUAL_MEASURES, Measures, measures_of_model
from riskloom.sources.csv_writer import write_annotated_files
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import replace_table

Model = TreeModel | CalibratedModel


class BatchSpec(NamedTuple):
    """Column names for the batch key and the sort key within each batch."""

    batch: str
    order: str


UPLOAD_BATCH_SPEC = BatchSpec("upload_id", "row_id")
FILE_BATCH_SPEC = BatchSpec("file_id", "line_no")


def load_deployed_model(
    spark: SparkSession, model_dir: str, calibrated: bool = False
) -> Model:
    """Load the raw model from ``model_dir``, or the calibrated ensemble if ``calibrated`` is set."""
    return (
        load_calibrated_model(spark, model_dir)
        if calibrated
        else load_model(spark, model_dir)
    )


def resolve_csv_measures(model: Model, use_model_columns: bool) -> Measures:
    """Return the CSV columns to read: the 30 defaults, or those the model was trained on."""
    if not use_model_columns:
        return USUAL_MEASURES
    members = model.models if isinstance(model, CalibratedModel) else [model]
    return measures_of_model(
        name for member in members for name in member.feature_names
    )


def resolve_fraud_threshold(model: Model, override: float | None = None) -> float:
    """Return ``override`` if set, otherwise a calibrated model's tuned threshold or 0.5 for a raw model."""
    if override is not None:
        return override
    return model.threshold if isinstance(model, CalibratedModel) else DEFAULT_THRESHOLD


def predict_batches(
    df: DataFrame, model: Model, batch_spec: BatchSpec = UPLOAD_BATCH_SPEC
) -> DataFrame:
    """Append the derived features, the 0-based ``row_index`` and ``fraud_probability``."""
    features = with_features(
        df, [batch_spec.order], [batch_spec.batch], index_as="row_index"
    )
    predict = (
        calibrated_probability if isinstance(model, CalibratedModel) else probability
    )
    return features.withColumn("fraud_probability", predict(features, model))


def score_batches(
    df: DataFrame,
    model: Model,
    batch_spec: BatchSpec = UPLOAD_BATCH_SPEC,
    extras: Sequence[str] = (),
    threshold: float | None = None,
) -> DataFrame:
    """Return the batch and sort keys, any ``extras`` (NaN replaced with null) and the four result columns.

    Probabilities are materialized before ranking, so inference runs only once per row.
    """
    keys = [name for name in df.columns if name in batch_spec]
    predictions = predict_batches(df, model, batch_spec).select(
        *keys, *extras, "fraud_probability"
    )
    ranked = with_rank_scores(
        materialize(replace_nan_with_null(predictions)),
        "fraud_probability",
        batch_spec.order,
        [batch_spec.batch],
    )
    return ranked.withColumn(
        "fraud_label",
        fraud_label(
            F.col("fraud_probability"), resolve_fraud_threshold(model, threshold)
        ),
    )


def score_table(
    upload_rows: DataFrame, model: Model, path: str, threshold: float | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` with the uploaded rows plus the four result columns.

    The results are joined back at the end to avoid carrying wide rows through the ranking.
    """
    results = score_batches(upload_rows, model, threshold=threshold).select(
        "row_id", *RESULT_COLUMNS
    )
    return replace_table(
        replace_nan_with_null(upload_rows).join(results, "row_id"), path
    )


def score_csv_folder(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    output_dir: str,
    calibrated: bool = False,
    threshold: float | None = None,
    use_model_columns: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Score every CSV file in ``input_dir`` and return the written ``scores`` table.

    Also writes to ``output_dir``: ``results`` (each file with the four result columns appended),
    ``rejected_files``, and the per-file statistics in ``summary``, ``categories`` and ``histogram``.
    With ``use_model_columns``, a file only needs the columns the model was trained on.
    """
    model = load_deployed_model(spark, model_dir, calibrated)
    files = read_csv_folder(
        spark,
        input_dir,
        output_dir,
        resolve_csv_measures(model, use_model_columns),
        multiline,
    )
    scores = replace_table(
        score_batches(
            files.transactions, model, FILE_BATCH_SPEC, ["time_s", "amount"], threshold
        ),
        f"{output_dir}/scores",
    )
    results = scores.select(*FILE_BATCH_SPEC, *RESULT_COLUMNS)
    summary = batch_summary(
        scores, ["file_id"], resolve_fraud_threshold(model, threshold)
    )
    side_by_side(
        spark,
        [
            lambda: write_annotated_files(
                files, results, f"{output_dir}/results", multiline=multiline
            ),
            lambda: replace_table(summary, f"{output_dir}/summary"),
            lambda: replace_table(
                batch_categories(summary, ["file_id"]), f"{output_dir}/categories"
            ),
            lambda: replace_table(
                histogram(scores, ["file_id"]), f"{output_dir}/histogram"
            ),
        ],
    )
    return scores
