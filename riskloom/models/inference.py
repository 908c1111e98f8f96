"""Model predictions and explanations as DataFrame columns.

A full-size ensemble has a quarter of a million nodes, far beyond what Spark can compile into one
expression, so trees are evaluated on Arrow batches inside each task. Only the feature columns
are sent to Python workers, no rows are shuffled, and the model is serialized with the task.
"""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.errors import ModelError
from riskloom.functions.scores import logistic
from riskloom.functions.search import name_at
from riskloom.functions.values import quote_identifier
from riskloom.models import shapley, trees
from riskloom.models.shapley import compute_shap_values
from riskloom.models.trees import Batch, TreeModel, group_trees, iter_grouped_margins
from riskloom.schema import require_columns

MAX_MODEL_NODES = 2_000_000

# Pickle these modules by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(trees)
cloudpickle.register_pickle_by_value(shapley)


def validate_model_size(node_count: int) -> None:
    """Raise ModelError if models with this many nodes are too large to copy to every executor."""
    if node_count > MAX_MODEL_NODES:
        raise ModelError(
            f"The models have {node_count} nodes; the limit is {MAX_MODEL_NODES}"
        )


def _apply_batch_udf(
    rows: DataFrame,
    models: Sequence[TreeModel],
    batch_fn: Callable[[Batch], np.ndarray],
) -> Column:
    """Apply ``batch_fn`` to the models' features in an Arrow UDF, returning its matrix rows as an array column."""
    feature_names = list(
        dict.fromkeys(name for model in models for name in model.feature_names)
    )
    require_columns(rows, feature_names, "the trained feature")
    validate_model_size(sum(len(tree) for model in models for tree in model.trees))

    @F.arrow_udf("array<double>")
    def apply_trees(*columns: pa.Array) -> pa.Array:
        batch = {
            name: column.to_numpy(zero_copy_only=False)
            for name, column in zip(feature_names, columns)
        }
        matrix = batch_fn(batch)
        offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, matrix.ravel())

    return apply_trees(
        *(F.expr(f"double({quote_identifier(name)})") for name in feature_names)
    )


def predict_margins(rows: DataFrame, models: Sequence[TreeModel]) -> Column:
    """Return an array column with one margin per model. Each model selects its features by name."""
    grouped_models = [(model.base_margin, group_trees(model.trees)) for model in models]

    def compute_final_margins(batch: Batch) -> np.ndarray:
        return np.column_stack(
            [
                deque(iter_grouped_margins(*model, batch), 1)[0]
                for model in grouped_models
            ]
        )

    return _apply_batch_udf(rows, models, compute_final_margins)


def margin(rows: DataFrame, model: TreeModel) -> Column:
    """Return each row's log-odds of fraud."""
    return predict_margins(rows, [model])[0]


def probability(rows: DataFrame, model: TreeModel) -> Column:
    """Return each row's raw, uncalibrated probability of fraud."""
    return logistic(margin(rows, model))


def predict_staged_margins(
    rows: DataFrame, model: TreeModel, tree_counts: Sequence[int]
) -> Column:
    """Return an array column with the margin at each of ``tree_counts``, which must be ascending."""
    requested_counts = set(tree_counts)
    grouped_model = (model.base_margin, group_trees(model.trees))

    def compute_staged_margins(batch: Batch) -> np.ndarray:
        stages = enumerate(iter_grouped_margins(*grouped_model, batch))
        return np.column_stack(
            [margins for count, margins in stages if count in requested_counts]
        )

    return _apply_batch_udf(rows, [model], compute_staged_margins)


def feature_contributions(rows: DataFrame, model: TreeModel) -> Column:
    """Return an array column of SHAP values, in the model's feature order."""
    return _apply_batch_udf(
        rows, [model], lambda batch: compute_shap_values(model, batch)
    )


def predict_per_model(rows: DataFrame, models: dict[str, TreeModel]) -> DataFrame:
    """Explode each row into one row per model, adding ``model_name``, ``margin`` and ``probability``."""
    exploded_margins = F.posexplode(predict_margins(rows, list(models.values()))).alias(
        "_model", "margin"
    )
    return (
        rows.select("*", exploded_margins)
        .withColumn("model_name", name_at(list(models), F.col("_model")))
        .withColumn("probability", logistic(F.col("margin")))
        .drop("_model")
    )
