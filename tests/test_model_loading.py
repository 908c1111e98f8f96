import time

from riskloom.models.store import load_model, save_model
from riskloom.models.trees import Node, TreeModel
from riskloom.sources.commits import CommittedTable


def test_large_model_round_trips_and_loads_faster_than_to_pylist(spark, tmp_path):
    def make_stump(index):
        root = Node(0, "v1", index / 7, index % 2 == 0, 1, 2, train_rows=2**60 + index)
        return (
            root,
            Node(1, leaf_value=-0.5, train_rows=index),
            Node(2, leaf_value=index / 3),
        )

    model = TreeModel(("v1",), 0.25, tuple(map(make_stump, range(15_000))))
    save_model(spark, model, str(tmp_path))
    arrow_table = CommittedTable(spark, str(tmp_path / "raw")).latest().toArrow()
    baseline_start = time.process_time()
    arrow_table.to_pylist()
    baseline_end = time.process_time()
    loaded_model = load_model(spark, str(tmp_path))
    assert time.process_time() - baseline_end < 0.6 * (baseline_end - baseline_start)
    assert loaded_model == model and repr(loaded_model.trees[:2]) == repr(
        model.trees[:2]
    )
