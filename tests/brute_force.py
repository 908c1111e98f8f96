"""Brute-force reference implementations of prediction and attribution, written from the definitions."""

import math
from collections import Counter
from collections.abc import Container, Mapping
from functools import cache
from itertools import combinations

from riskloom.models.trees import Tree, TreeModel


def expected_leaf_value(
    tree: Tree, row: Mapping, known_features: Container[str], node_no: int = 0
) -> float:
    """Return the expected leaf value, weighting branches by training rows at splits on unknown features."""
    node = tree[node_no]
    if node.feature is None:
        return node.leaf_value
    if node.feature not in known_features:
        children = (tree[node.left_no], tree[node.right_no])
        weighted_values = (
            expected_leaf_value(tree, row, known_features, child.node_no)
            * child.train_rows
            for child in children
        )
        return sum(weighted_values) / node.train_rows
    value = row[node.feature]
    go_left = (
        node.missing_left
        if value is None or math.isnan(value)
        else value <= node.threshold
    )
    return expected_leaf_value(
        tree, row, known_features, node.left_no if go_left else node.right_no
    )


def margin(model: TreeModel, row: Mapping) -> float:
    leaf_values = (
        expected_leaf_value(tree, row, model.feature_names) for tree in model.trees
    )
    return model.base_margin + sum(leaf_values)


def shapley_values(model: TreeModel, row: Mapping) -> dict[str, float]:
    """Average each feature's marginal contribution over all subsets of the others, summed across trees."""
    values = Counter(dict.fromkeys(model.feature_names, 0.0))
    for tree in model.trees:
        values.update(_tree_shapley_values(tree, row))
    return dict(values)


def _tree_shapley_values(tree: Tree, row: Mapping) -> dict[str, float]:
    used_features = {node.feature for node in tree} - {None}
    coalition_value = cache(
        lambda known_features: expected_leaf_value(tree, row, known_features)
    )
    return {
        feature: sum(
            (
                coalition_value(frozenset({*coalition, feature}))
                - coalition_value(frozenset(coalition))
            )
            / (len(used_features) * math.comb(len(used_features) - 1, size))
            for size in range(len(used_features))
            for coalition in combinations(used_features - {feature}, size)
        )
        for feature in used_features
    }
