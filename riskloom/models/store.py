"""Model persistence for model directories and the shared model tables.

A model directory has a ``raw`` table and, after calibration, a ``calibrated`` one. Trees and ordered
feature names are written in one atomic commit, so readers see either the previous version or the
new one, never a mixed or partial write. A calibrated model records the raw model version it was
built for, and fails to load once that version has been replaced.
"""

from collections.abc import Sequence
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import ModelError
from riskloom.models.calibration import CalibratedModel
from riskloom.models.inference import MAX_MODEL_NODES, validate_model_size
from riskloom.models.sigmoids import Sigmoid
from riskloom.models.trees import Node, Tree, TreeModel
from riskloom.sources.commits import CommittedTable
from riskloom.sources.tables import read_table

MAX_MODELS = 1_000

_NODE = pa.struct(
    {
        "node_no": pa.int32(),
        "feature": pa.string(),
        "threshold": pa.float64(),
        "missing_left": pa.bool_(),
        "left_no": pa.int32(),
        "right_no": pa.int32(),
        "leaf_value": pa.float64(),
        "train_rows": pa.int64(),
    }
)
_SAVED_MODEL = pa.schema(
    {
        "feature_names": pa.list_(pa.string()),
        "base_margin": pa.float64(),
        "trees": pa.list_(pa.list_(_NODE)),
        "fingerprint": pa.string(),
        "fold": pa.int32(),
        "slope_a": pa.float64(),
        "offset_b": pa.float64(),
        "threshold": pa.float64(),
        "raw_save": pa.int64(),
    }
)


def _deserialize_model(record: dict) -> TreeModel:
    if not record.get("feature_names") or record.get("trees") is None:
        raise ModelError("A stored model lacks its trees or its feature names")
    return TreeModel(
        tuple(record["feature_names"]), record["base_margin"], record["trees"]
    )


def _deserialize_trees(arrow_trees: pa.ListArray) -> tuple[Tree, ...]:
    """Deserialize tree nodes column by column, since scalar access in Arrow is slow."""
    fields = []
    for name in Node._fields:
        column = arrow_trees.flatten().field(name)
        values = np.full(len(column), None)
        values[np.asarray(column.is_valid())] = np.asarray(column.drop_null())
        fields.append(values)
    nodes = map(Node._make, zip(*fields))
    return tuple(
        tuple(islice(nodes, size)) for size in arrow_trees.value_lengths().to_pylist()
    )


def _save(spark: SparkSession, path: str, records: list[dict]) -> None:
    df = spark.createDataFrame(pa.Table.from_pylist(records, _SAVED_MODEL))
    CommittedTable(spark, path).commit(df.coalesce(1))


def _load(spark: SparkSession, path: str) -> list[dict]:
    table = CommittedTable(spark, path)
    if not table.commits():
        raise ModelError(f"There is no completely saved model at {path}")
    arrow_table = table.latest().toArrow()
    records = arrow_table.select(
        [name for name in arrow_table.column_names if name != "trees"]
    ).to_pylist()
    for record, trees in zip(
        records, arrow_table["trees"] if "trees" in arrow_table.column_names else ()
    ):
        record["trees"] = _deserialize_trees(trees.values) if trees.is_valid else None
    return records


def save_model(
    spark: SparkSession,
    model: TreeModel,
    model_dir: str,
    fingerprint: str | None = None,
) -> None:
    """Save ``model`` as the raw model in ``model_dir``. ``fingerprint`` identifies its training inputs."""
    _save(spark, f"{model_dir}/raw", [model._asdict() | {"fingerprint": fingerprint}])


def load_model(spark: SparkSession, model_dir: str) -> TreeModel:
    """Load the raw model and its feature names; raise ModelError if none has been saved."""
    return _deserialize_model(_load(spark, f"{model_dir}/raw")[0])


def load_fingerprint(spark: SparkSession, model_dir: str) -> str | None:
    """Return the fingerprint of the raw model in ``model_dir``, if there is one."""
    table = CommittedTable(spark, f"{model_dir}/raw")
    return table.latest().select("fingerprint").first()[0] if table.commits() else None


def _get_raw_model_version(spark: SparkSession, model_dir: str) -> int:
    return CommittedTable(spark, f"{model_dir}/raw").next_number() - 1


def has_model(spark: SparkSession, model_dir: str) -> bool:
    """Return whether ``model_dir`` contains a committed raw model."""
    return _get_raw_model_version(spark, model_dir) >= 0


def save_calibrated_model(
    spark: SparkSession, ensemble: CalibratedModel, model_dir: str
) -> None:
    """Save ``ensemble``, with its sigmoids and threshold, as the calibration of the current raw model."""
    metadata = {
        "threshold": ensemble.threshold,
        "raw_save": _get_raw_model_version(spark, model_dir),
    }
    records = [
        model._asdict() | sigmoid._asdict() | metadata | {"fold": fold}
        for fold, (model, sigmoid) in enumerate(zip(ensemble.models, ensemble.sigmoids))
    ]
    _save(spark, f"{model_dir}/calibrated", records)


def load_calibrated_model(spark: SparkSession, model_dir: str) -> CalibratedModel:
    """Load the calibrated model; raise ModelError if there is none for the current raw model."""
    records = sorted(
        _load(spark, f"{model_dir}/calibrated"), key=lambda record: record["fold"]
    )
    if records[0].get("raw_save") != _get_raw_model_version(spark, model_dir):
        raise ModelError(
            f"The calibrated model in {model_dir} was made for a replaced model; train again"
        )
    return CalibratedModel(
        tuple(_deserialize_model(record) for record in records),
        tuple(Sigmoid(record["slope_a"], record["offset_b"]) for record in records),
        records[0]["threshold"],
    )


def _collect_catalogue(df: DataFrame) -> dict[str, Row]:
    """Collect a table with one row per model into a dict keyed and sorted by model name."""
    rows = df.take(MAX_MODELS + 1)
    if len(rows) > MAX_MODELS:
        raise ModelError(f"Can't load more than {MAX_MODELS} models at once")
    return dict(sorted((row.model_name, row) for row in rows))


def _load_bundles(
    spark: SparkSession, data_dir: str, names: Sequence[str] | None
) -> dict[str, Row]:
    name_filter = F.lit(True) if names is None else F.col("model_name").isin(*names)
    bundles = _collect_catalogue(
        read_table(spark, data_dir, "model_bundles").filter(name_filter)
    )
    missing_names = [name for name in names or () if name not in bundles]
    if missing_names:
        raise ModelError(f"No stored model is named {', '.join(missing_names)}")
    return bundles


def load_stored_feature_names(
    spark: SparkSession, data_dir: str, name: str
) -> list[str]:
    """Load a stored model's feature names, in training order."""
    return _load_bundles(spark, data_dir, [name])[name].feature_names


def load_stored_models(
    spark: SparkSession, data_dir: str, names: Sequence[str] | None = None
) -> dict[str, TreeModel]:
    """Load the named models (all by default) from the ``model_bundles`` and ``model_trees`` tables."""
    bundles = _load_bundles(spark, data_dir, names)
    nodes = (
        read_table(spark, data_dir, "model_trees")
        .filter(F.col("model_name").isin(*bundles))
        .select("model_name", "tree_no", F.inline("nodes"))
        .select("model_name", "tree_no", *Node._fields)
        .take(MAX_MODEL_NODES + 1)
    )
    validate_model_size(len(nodes))
    trees_by_model = {name: [] for name in names or bundles}
    for (name, _), tree_nodes in groupby(sorted(nodes), key=lambda node: node[:2]):
        trees_by_model[name].append(tuple(Node(*node[2:]) for node in tree_nodes))
    return {
        name: TreeModel(
            tuple(bundles[name].feature_names), bundles[name].base_margin, tuple(trees)
        )
        for name, trees in trees_by_model.items()
    }


def load_stored_model(
    spark: SparkSession, data_dir: str, name: str = "main"
) -> TreeModel:
    """Load one stored model, by default the deployed one."""
    return load_stored_models(spark, data_dir, [name])[name]


def load_stored_ensemble(spark: SparkSession, data_dir: str) -> CalibratedModel:
    """Load the calibrated ensemble of the stored models listed in ``model_sigmoids``."""
    sigmoids = _collect_catalogue(read_table(spark, data_dir, "model_sigmoids"))
    if not sigmoids:
        raise ModelError("No stored model has a calibration")
    return CalibratedModel(
        tuple(load_stored_models(spark, data_dir, list(sigmoids)).values()),
        tuple(Sigmoid(row.slope_a, row.offset_b) for row in sigmoids.values()),
    )
