"""Exact, batched maximum inner product search over one shard of integer vectors."""

import heapq
from itertools import count
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 128
LOWEST, HIGHEST = -(2**63), 2**63 - 1


class Node(NamedTuple):
    """A k-d tree node with the minimum bounding box of its vectors.

    Leaves store vector indices in ``members``; internal nodes store their children in ``halves``.
    """

    low: np.ndarray
    high: np.ndarray
    longest_squared: float
    least_id: int
    members: np.ndarray | None
    halves: tuple


class TopKCandidates:
    """The current top k candidates for each query, and the threshold that a new candidate must beat."""

    def __init__(self, k: int, threshold_scores: np.ndarray, threshold_ids: np.ndarray):
        self.scores = np.repeat(threshold_scores[:, None], k, axis=1)
        self.ids = np.repeat(threshold_ids[:, None], k, axis=1)
        self.found = np.zeros(self.ids.shape, bool)

    def beaten_by(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray | int
    ) -> np.ndarray:
        """Return a mask of the scores and ids that would displace each query's k-th candidate."""
        threshold_scores = self.scores[query_idx, -1]
        threshold_ids = self.ids[query_idx, -1]
        return (scores > threshold_scores) | (
            (scores == threshold_scores) & (ids <= threshold_ids)
        )

    def offer(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidates, given as three parallel arrays, into the top k."""
        unique_queries = np.unique(query_idx)
        k = self.ids.shape[1]
        merged_query_idx = np.r_[query_idx, unique_queries.repeat(k)]
        found = np.r_[np.ones(len(query_idx), bool), self.found[unique_queries].ravel()]
        scores = np.r_[scores, self.scores[unique_queries].ravel()]
        ids = np.r_[ids, self.ids[unique_queries].ravel()]
        order = np.lexsort((ids, ~scores, merged_query_idx))
        top_k = order[
            np.searchsorted(merged_query_idx[order], unique_queries)[:, None]
            + np.arange(k)
        ]
        (
            self.scores[unique_queries],
            self.ids[unique_queries],
            self.found[unique_queries],
        ) = (scores[top_k], ids[top_k], found[top_k])


def select_exact_dtype(*matrices: np.ndarray) -> type:
    """Return float64 if it can represent every sum of products exactly, otherwise object (Python integers)."""
    max_abs = max(np.abs(matrix, dtype=float).max(initial=0) for matrix in matrices)
    return np.float64 if 4 * max_abs**2 * matrices[0].shape[1] < 2**53 else object


def build_tree(
    vectors: np.ndarray, ids: np.ndarray, leaf_size: int = LEAF_SIZE
) -> Node:
    """Build a k-d tree, splitting at the median of the widest axis until each leaf fits in ``leaf_size``."""
    squared_norms = (vectors * vectors).sum(axis=1)

    def build_node(members: np.ndarray) -> Node:
        node_vectors = vectors[members]
        low = node_vectors.min(axis=0)
        high = node_vectors.max(axis=0)
        bounds = (low, high, squared_norms[members].max(), ids[members].min())
        if len(members) <= leaf_size:
            return Node(*bounds, members, ())
        sorted_members = members[
            np.argsort(node_vectors[:, np.argmax(high - low)], kind="stable")
        ]
        return Node(
            *bounds, None, tuple(map(build_node, np.array_split(sorted_members, 2)))
        )

    # Sort by id first so that duplicate vectors land in nodes that the id tie-breaker can prune.
    return build_node(np.argsort(ids))


def upper_bounds(node: Node, queries: np.ndarray) -> np.ndarray:
    """Return an upper bound on each query's score within the node's bounding box.

    Takes the minimum of the score at the box's best corner and a bound based on the distance to the box,
    using 2 q.x = |q|^2 + |x|^2 - |q - x|^2. The distance bound is tighter for vectors with similar norms.
    """
    corner_bound = np.maximum(queries, 0) @ (node.high - node.low) + queries @ node.low
    nearest = np.minimum(np.maximum(queries, node.low), node.high)
    distance_bound = (
        node.longest_squared + (nearest * (2 * queries - nearest)).sum(axis=1)
    ) // 2
    return _as_scores(np.minimum(corner_bound, distance_bound))


def search(
    root: Node,
    vectors: np.ndarray,
    ids: np.ndarray,
    queries: np.ndarray,
    query_ids: np.ndarray,
    top_k: TopKCandidates,
) -> int:
    """Update ``top_k`` in place with a best-first search of the tree and return the number of scores computed.

    Queries traverse the tree as a batch, so each leaf takes one matrix multiplication. A query skips a
    node if the node's upper bound doesn't beat that query's k-th score when the node is dequeued.
    """
    tie_breaker, heap, score_count = count(), [], 0

    def enqueue(node: Node, active_idx: np.ndarray) -> None:
        bounds = upper_bounds(node, queries[active_idx])
        heapq.heappush(
            heap, (-int(bounds.max()), next(tie_breaker), node, active_idx, bounds)
        )

    enqueue(root, np.arange(len(queries)))
    while heap:
        *_, node, active_idx, bounds = heapq.heappop(heap)
        active_idx = active_idx[top_k.beaten_by(active_idx, bounds, node.least_id)]
        if not active_idx.size:
            continue
        for child in node.halves:
            enqueue(child, active_idx)
        if node.members is not None:
            scores = _as_scores(queries[active_idx] @ vectors[node.members].T)
            leaf_ids = ids[node.members]
            beats_threshold = top_k.beaten_by(active_idx[:, None], scores, leaf_ids)
            row, column = np.nonzero(
                beats_threshold & (query_ids[active_idx, None] != leaf_ids)
            )
            top_k.offer(active_idx[row], scores[row, column], leaf_ids[column])
            score_count += scores.size
    return score_count


def _as_scores(values: np.ndarray) -> np.ndarray:
    return (values.clip(LOWEST, HIGHEST) if values.dtype == object else values).astype(
        np.int64
    )
