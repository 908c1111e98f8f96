import numpy as np
import pytest

from riskloom.models import trees
from riskloom.models.trees import Node, TreeModel, iter_staged_margins


def make_random_tree(rng, num_leaves):
    nodes = [Node(0, leaf_value=rng.normal())]
    for _ in range(num_leaves - 1):
        node_no = int(
            rng.choice([node.node_no for node in nodes if node.feature is None])
        )
        left_no, right_no = len(nodes), len(nodes) + 1
        nodes[node_no] = Node(
            node_no,
            "xy"[rng.integers(2)],
            rng.integers(-4, 5) / 2,
            rng.random() < 0.5,
            left_no,
            right_no,
        )
        nodes += Node(left_no, leaf_value=rng.normal()), Node(
            right_no, leaf_value=rng.normal()
        )
    return tuple(nodes)


def make_random_batch(rng, num_rows):
    values = [np.nan, np.inf, -np.inf, *np.arange(-10, 11) / 4]
    return {feature: rng.choice(values, num_rows) for feature in "xy"}


def traverse_tree(tree, row):
    node = tree[0]
    while node.feature:
        goes_left = (
            node.missing_left
            if np.isnan(row[node.feature])
            else row[node.feature] <= node.threshold
        )
        node = tree[node.left_no if goes_left else node.right_no]
    return node.leaf_value


@pytest.mark.parametrize("count", [0, 1, 203])
@pytest.mark.parametrize(
    "sizes", [[], [1], [2, 1, 128, 3], [256, 5], [257, *range(1, 25)]]
)
def test_staged_margins_match_naive_tree_traversal(monkeypatch, count, sizes):
    monkeypatch.setattr(trees, "_ROWS_PER_STEP", 90)
    rng = np.random.default_rng(count)
    model = TreeModel(
        ("x", "y"), 0.3, tuple(make_random_tree(rng, size) for size in sizes)
    )
    batch = make_random_batch(rng, count)
    rows = [dict(zip(batch, values)) for values in zip(*batch.values())]
    margin_increments = [
        [model.base_margin] * count,
        *([traverse_tree(tree, row) for row in rows] for tree in model.trees),
    ]
    assert np.array_equal(
        list(iter_staged_margins(model, batch)), np.cumsum(margin_increments, axis=0)
    )


def test_split_comparisons_are_deduplicated_across_trees(monkeypatch):
    rng = np.random.default_rng(0)
    model = TreeModel(
        ("x", "y"), 0.0, tuple(make_random_tree(rng, 50) for _ in range(40))
    )
    evaluated_nodes = []
    original_goes_left = trees.goes_left
    monkeypatch.setattr(
        trees,
        "goes_left",
        lambda node, batch: evaluated_nodes.append(node)
        or original_goes_left(node, batch),
    )
    list(iter_staged_margins(model, make_random_batch(rng, 100)))
    distinct_splits = {
        (node.feature, node.threshold, node.missing_left)
        for tree in model.trees
        for node in tree
    }
    assert (
        0
        < sum(np.size(node.threshold) for node in evaluated_nodes)
        <= len(distinct_splits)
    )
