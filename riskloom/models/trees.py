"""Fitted decision tree ensembles and vectorized batch inference.

Trees are evaluated in groups, using bitmasks to track which rows reach each node. A condition shared by several
splits is evaluated once, and a few array operations advance the rows one level in every tree of the group.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np

Batch = Mapping[str, np.ndarray]

_LEAVES_PER_GROUP = 5_120
_ROWS_PER_STEP = 10_240


class Node(NamedTuple):
    """A tree node: a split on ``feature``, or a leaf if ``feature`` is None."""

    node_no: int
    feature: str | None = None
    threshold: float | None = None
    missing_left: bool | None = None
    left_no: int | None = None
    right_no: int | None = None
    leaf_value: float | None = None
    train_rows: int | None = None


Tree = Sequence[Node]


class TreeModel(NamedTuple):
    """Boosted trees. A row's margin (log-odds of fraud) is the base margin plus one leaf value per tree."""

    feature_names: tuple[str, ...]
    base_margin: float
    trees: tuple[Tree, ...]


def goes_left(node: Node, batch: Batch) -> np.ndarray:
    """Return a mask of the rows routed left. Missing values are NaN, for which both comparisons are false."""
    values = batch[node.feature]
    return ~(values > node.threshold) if node.missing_left else values <= node.threshold


class TreeGroup(NamedTuple):
    """Consecutive trees packed into arrays, which are also much faster to serialize than node objects.

    Each tree has a row of ``values`` with a *slot* per leaf. A left child reuses its parent's slot and a right
    child gets a new one. ``tests`` are split nodes, each with a column vector of thresholds. Each entry of
    ``levels`` holds the test indices, slots and right-child slots of the splits at one depth.
    """

    tests: list[Node]
    levels: list[np.ndarray]
    values: np.ndarray


def group_trees(trees: Sequence[Tree]) -> list[TreeGroup]:
    """Pack the trees into groups for evaluation, preserving their order."""
    slots = 1 << (max(map(len, trees), default=1) // 2).bit_length()
    return [
        _group(chunk, slots)
        for chunk in batched(trees, max(1, _LEAVES_PER_GROUP // slots))
    ]


def _group(trees: Sequence[Tree], slots: int) -> TreeGroup:
    values = np.zeros(len(trees) * slots)
    levels = defaultdict(list)
    thresholds = defaultdict(dict)
    for root_slot, tree in zip(range(0, len(values), slots), trees):
        queue = [(tree[0], 0, root_slot)]
        last_slot = root_slot
        for node, depth, slot in queue:
            if node.feature is None:
                values[slot] = node.leaf_value or 0.0
                continue
            last_slot += 1
            key = node.feature, node.missing_left
            index = thresholds[key].setdefault(node.threshold, len(thresholds[key]))
            levels[depth].append((key, index, slot, last_slot))
            queue += (tree[node.left_no], depth + 1, slot), (
                tree[node.right_no],
                depth + 1,
                last_slot,
            )
    offsets = dict(
        zip(thresholds, accumulate(map(len, thresholds.values()), initial=0))
    )
    splits = (
        [(offsets[key] + index, slot, right) for key, index, slot, right in level]
        for level in levels.values()
    )
    return TreeGroup(
        [
            Node(0, name, np.array(list(cutoffs))[:, None], missing_left)
            for (name, missing_left), cutoffs in thresholds.items()
        ],
        [np.array(level, np.int32).T for level in splits],
        values.reshape(len(trees), slots),
    )


def _find_leaf_slots(group: TreeGroup, batch: Batch, size: int) -> np.ndarray:
    """Return the leaf slot reached by each of the ``size`` rows, indexed by tree and row."""
    masks = np.zeros((group.values.size, (size + 7) // 8), np.uint8)
    tree_count, slots = group.values.shape
    masks[::slots] = 0xFF
    if group.tests:
        left_masks = np.concatenate(
            [np.packbits(goes_left(test, batch), axis=1) for test in group.tests]
        )
        for test_indices, parent_slots, right_slots in group.levels:
            right = masks.take(parent_slots, axis=0)
            left = left_masks.take(test_indices, axis=0)
            left &= right
            right ^= left
            masks[parent_slots], masks[right_slots] = left, right

    # Decode slot indices bit by bit: the next bit is 1 for rows in the upper half, then the halves are merged.
    masks = masks.reshape(tree_count, slots, -1)
    leaf_slots = np.zeros((tree_count, size), np.min_scalar_type(slots - 1))
    while masks.shape[1] > 1:
        masks, upper_half = np.split(masks, 2, axis=1)
        leaf_slots += leaf_slots
        leaf_slots |= np.unpackbits(
            np.bitwise_or.reduce(upper_half, axis=1), axis=1, count=size
        )
        masks |= upper_half
    return leaf_slots


def iter_leaf_values(groups: Sequence[TreeGroup], batch: Batch) -> Iterator[np.ndarray]:
    """Yield one array per tree with the leaf value for each row."""
    size = len(next(iter(batch.values())))
    for group in groups:
        leaf_slots = np.empty(
            (len(group.values), size), np.min_scalar_type(group.values.shape[1] - 1)
        )
        for start in range(0, size, _ROWS_PER_STEP):
            end = min(start + _ROWS_PER_STEP, size)
            chunk = {name: column[start:end] for name, column in batch.items()}
            leaf_slots[:, start:end] = _find_leaf_slots(group, chunk, end - start)
        yield from map(np.take, group.values, leaf_slots)


def predict_leaf_values(tree: Tree, batch: Batch) -> np.ndarray:
    """Return the tree's leaf value for each row."""
    return next(iter_leaf_values(group_trees([tree]), batch))


def iter_grouped_margins(
    base_margin: float, groups: Sequence[TreeGroup], batch: Batch
) -> Iterator[np.ndarray]:
    """Yield the same margins as ``iter_staged_margins`` for trees that are already grouped."""
    size = len(next(iter(batch.values())))
    return accumulate(
        iter_leaf_values(groups, batch), initial=np.full(size, base_margin)
    )


def iter_staged_margins(model: TreeModel, batch: Batch) -> Iterator[np.ndarray]:
    """Yield the rows' base margins, then their margins after each tree in boosting order."""
    return iter_grouped_margins(model.base_margin, group_trees(model.trees), batch)
