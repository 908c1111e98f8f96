"""Exact Shapley (SHAP) values of a tree ensemble for one batch of rows.

The value function of a feature subset is the expected margin when splits on those features follow the
row and other splits average their children, weighted by training row count (Lundberg, Erion and Lee, 2018).

The value function is a sum over leaves. For a leaf of value v, let z_j be the fraction of training rows
that satisfy its split conditions on feature j, and o_j be 1 if the row satisfies them. The Shapley
weights are Beta integrals, so the leaf's contribution to feature i is

    v * (o_i - z_i) * integral over t in [0, 1] of the product over j != i of (z_j * (1 - t) + o_j * t).

The integrand is a polynomial, which a few Gauss-Legendre points integrate exactly. Leaves share most
factors, so products are computed top-down and summed bottom-up, with one step per node
(Yu, Xu, Bifet and Read, 2022). Trees with a common prefix of splits also share those steps.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

from riskloom.models.trees import Batch, Node, Tree, TreeModel, goes_left

_ROWS_PER_STEP = 5_000
# Trees with at most this many splits have few distinct split patterns, so each pattern is computed once.
_SMALL_TREE_SPLITS = 32


@dataclass(slots=True)
class _Branch:
    """One side of a split, shared by all trees that reach it with the same conditions and training row fractions.

    ``share`` is z for the split's feature, and ``share_above`` is z before the split. ``value`` is the
    sum of the leaf values at this branch, and ``below`` holds its child branches.
    """

    split: Node | None = None
    left: bool = True
    share_above: float = 1.0
    share: float = 1.0
    value: float = 0.0
    below: dict = field(default_factory=dict)
    factors: np.ndarray | None = None
    credits: np.ndarray | None = None


def compute_shap_values(model: TreeModel, batch: Batch) -> np.ndarray:
    """Return a (rows, features) matrix of SHAP values in log-odds, in the model's feature order."""
    feature_names = model.feature_names
    shap_values = _compute_joint_contributions(
        [tree for tree in model.trees if len(tree) // 2 > _SMALL_TREE_SPLITS],
        feature_names,
        batch,
    )
    for tree in (
        tree for tree in model.trees if 0 < len(tree) // 2 <= _SMALL_TREE_SPLITS
    ):
        splits = [node for node in tree if node.feature is not None]
        unique_indices, inverse_indices = _deduplicate_split_patterns(
            [goes_left(node, batch) for node in splits]
        )
        unique_batch = {
            node.feature: batch[node.feature][unique_indices] for node in splits
        }
        for name, values in _compute_joint_contributions(
            [tree], list(unique_batch), unique_batch
        ).items():
            shap_values[name] += values.take(inverse_indices)
    return np.column_stack(list(shap_values.values()))


def base_value(model: TreeModel) -> float:
    """Return the expected margin with no features known. Adding a row's SHAP values gives its margin."""
    return model.base_margin + sum(
        node.leaf_value * node.train_rows / tree[0].train_rows
        for tree in model.trees
        for node in tree
        if node.feature is None
    )


def _deduplicate_split_patterns(
    left_masks: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return unique and inverse row indices by split pattern; rows with the same pattern share SHAP values."""
    pattern = np.zeros(len(left_masks[0]), np.min_scalar_type(2 ** len(left_masks) - 1))
    for left_mask in left_masks:
        pattern += pattern + left_mask
    return np.unique(pattern, return_index=True, return_inverse=True)[1:]


def _compute_joint_contributions(
    trees: Sequence[Tree], feature_names: Sequence[str], batch: Batch
) -> dict[str, np.ndarray]:
    root, num_points = _merge_trees(trees)
    num_rows = len(batch[feature_names[0]])
    shap_values = {name: np.zeros(num_rows) for name in feature_names}
    for start in range(0, num_rows, _ROWS_PER_STEP):
        row_slice = slice(start, start + _ROWS_PER_STEP)
        chunk, chunk_shap = (
            {name: arrays[name][row_slice] for name in feature_names}
            for arrays in (batch, shap_values)
        )
        products = np.ones((len(chunk[feature_names[0]]), num_points))
        row_offsets = 3 * np.arange(len(products))
        for branch in root.below.values():
            _accumulate_contributions(
                branch, products, {}, chunk, chunk_shap, row_offsets
            )
    return shap_values


def _merge_trees(trees: Sequence[Tree]) -> tuple[_Branch, int]:
    """Merge the trees into a prefix tree; return its root and the number of quadrature points required."""
    root = _Branch()
    branches = []
    max_path_features = 1
    stack = [(tree, tree[0], root, {}) for tree in trees]
    while stack:
        tree, node, branch, fractions = stack.pop()
        if node.feature is None:
            branch.value += node.leaf_value
            max_path_features = max(max_path_features, len(fractions))
            continue
        parent_fraction = fractions.get(node.feature, 1.0)
        for child, is_left in (
            (tree[node.left_no], True),
            (tree[node.right_no], False),
        ):
            fraction = parent_fraction * child.train_rows / node.train_rows
            branch_key = (
                node.feature,
                node.threshold,
                node.missing_left,
                is_left,
                fraction,
            )
            if branch_key not in branch.below:
                branch.below[branch_key] = _Branch(
                    node, is_left, parent_fraction, fraction
                )
                branches.append(branch.below[branch_key])
            stack.append(
                (
                    tree,
                    child,
                    branch.below[branch_key],
                    fractions | {node.feature: fraction},
                )
            )

    points, weights = np.polynomial.legendre.leggauss((max_path_features + 1) // 2)
    t, weights = (points + 1) / 2, weights / 2
    # Three cases: the row failed an earlier condition on this feature, fails this one, or satisfies them all.
    o_parent, o = np.array([[[0], [1], [1]], [[0], [0], [1]]])
    z_parent, z = np.reshape([(b.share_above, b.share) for b in branches], (-1, 2)).T[
        ..., None, None
    ]
    parent_term = z_parent * (1 - t) + o_parent * t
    term = z * (1 - t) + o * t
    # For descendant leaves, a split replaces the term and contribution from earlier splits on the same feature.
    contribution_weights = weights * (
        (o - z) / term - (o_parent - z_parent) / parent_term
    )
    for branch, factors, branch_weights in zip(
        branches, term / parent_term, contribution_weights
    ):
        branch.factors, branch.credits = factors, branch_weights.T
    return root, len(t)


def _accumulate_contributions(
    branch: _Branch,
    parent_products: np.ndarray,
    passed: dict,
    batch: Batch,
    shap_values: dict,
    row_offsets: np.ndarray,
) -> np.ndarray:
    """Add this subtree's contributions to ``shap_values``; return the sum of leaf values times path products."""
    feature = branch.split.feature
    left_mask = goes_left(branch.split, batch)
    passed_ancestors = passed.get(feature, True)
    passes = (left_mask if branch.left else ~left_mask) & passed_ancestors
    case_index = (passes.view(np.uint8) + passed_ancestors).astype(np.intp)
    if branch.below:
        products = branch.factors.take(case_index, axis=0, mode="clip")
        products *= parent_products
        passed = passed | {feature: passes}
        child_sums = (
            _accumulate_contributions(
                child, products, passed, batch, shap_values, row_offsets
            )
            for child in branch.below.values()
        )
        sums = branch.value * products if branch.value else next(child_sums)
        for child_sum in child_sums:
            sums += child_sum
    else:
        sums = (branch.value * branch.factors).take(case_index, axis=0, mode="clip")
        sums *= parent_products
    shap_values[feature] += (sums @ branch.credits).take(
        row_offsets + case_index, mode="clip"
    )
    return sums
