"""Connect 64-bit codes within a small Hamming distance, using a Gray-order hierarchical index.

Codes that are adjacent in Gray order share most of their leading bits. The index groups adjacent
codes level by level, and each node stores the bits common to its subtree as a mask and a pattern.
A search accumulates the Hamming distance as it descends and prunes a subtree as soon as the
distance exceeds the threshold (the HA-Index; Tang et al., 2015).

The sorted codes are split into fixed-size pages, regardless of skew. The levels above the pages are
DataFrames searched with joins; the levels within a page are searched in a single task.

With a single sort order, the number of candidates per page would grow with the corpus. However, codes
within distance k match exactly on at least one of k + 1 blocks. One index is therefore built per block,
with that block rotated to the front and required to match, so a page is rarely compared beyond the next page.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ordering import row_number, task_count, with_ordered_columns
from riskloom.sources.scratch import materialize

CODES_PER_PAGE = 4096
UPPER_FANOUT = 32
PAGE_FANOUT = 8
PROBE_BATCH_SIZE = 256


class IndexLevel(NamedTuple):
    """The nodes of one index level. Each mask holds only the shared bits not already covered by an ancestor."""

    masks: np.ndarray
    patterns: np.ndarray


def find_hamming_edges(
    codes: DataFrame, max_distance: int, page_size: int = CODES_PER_PAGE
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``max_distance`` bits.

    ``codes`` must be a materialized DataFrame of distinct ``code`` values. Every matching pair is found,
    but each task emits only a spanning forest of its pairs, so dense clusters don't inflate the row count.
    """
    block_bits = 64 // (max_distance + 1)
    prefix_mask = -1 << (64 - block_bits)
    rotations = [block * block_bits for block in range(max_distance + 1)]
    code_count = codes.count()
    pages = materialize(
        _build_pages(codes, code_count * len(rotations), rotations, page_size)
    )
    page_count = -(-code_count // page_size)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rotation, *sides in zip(
                batch["turn"].to_pylist(), batch["left_codes"], batch["right_codes"]
            ):
                probes, page = (
                    side.values.to_numpy().view(np.uint64) for side in sides
                )
                edges = _find_spanning_edges(
                    probes, page, max_distance, np.uint64(prefix_mask % 2**64)
                )
                unrotated_edges = (edges >> np.uint64(rotation)) | (
                    edges << np.uint64(-rotation % 64)
                )
                yield pa.record_batch(list(unrotated_edges.view(np.int64)), ["a", "b"])

    pairs = _find_candidate_node_pairs(
        pages.drop("codes"), page_count, max_distance, prefix_mask
    )
    return _join_pair_nodes(pairs, pages, "codes").mapInArrow(
        search, "a bigint, b bigint"
    )


def _build_pages(
    codes: DataFrame, row_count: int, rotations: list[int], page_size: int
) -> DataFrame:
    """Split each rotation's codes into Gray-ordered pages, with their bitwise AND (``in_all``) and OR (``in_any``)."""
    ranked = (
        codes.select("code", F.explode(F.lit(rotations)).alias("turn"))
        .selectExpr(
            "turn",
            "shiftleft(code, turn) | shiftrightunsigned(code, 64 - turn) AS code",
        )
        .withColumn("rank", F.col("code"))
    )
    # The Gray rank is the prefix XOR of the code's bits, starting from the most significant bit.
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", F.expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    return (
        with_ordered_columns(
            ranked, ["rank"], {"place": row_number()}, ["turn"], row_count
        )
        .groupBy("turn", F.expr(f"(place - 1) DIV {page_size}").alias("node"))
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "code"))).code.alias("codes"),
            F.bit_and("code").alias("in_all"),
            F.bit_or("code").alias("in_any"),
        )
        .coalesce(task_count(codes.sparkSession, row_count))
    )


def _find_candidate_node_pairs(
    nodes: DataFrame, node_count: int, max_distance: int, prefix_mask: int
) -> DataFrame:
    """Return the node pairs (``left`` <= ``right``) of one level whose shared bits don't rule out a match."""
    if node_count <= 1:
        return nodes.selectExpr("turn", "node AS left", "node AS right")
    parents = nodes.groupBy(
        "turn", F.expr(f"node DIV {UPPER_FANOUT}").alias("parent")
    ).agg(
        F.collect_list(F.struct("node", "in_all", "in_any")).alias("children"),
        F.bit_and("in_all").alias("in_all"),
        F.bit_or("in_any").alias("in_any"),
    )
    parents = parents.withColumnRenamed("parent", "node")
    parent_pairs = _find_candidate_node_pairs(
        parents, -(-node_count // UPPER_FANOUT), max_distance, prefix_mask
    )
    return (
        _join_pair_nodes(parent_pairs, parents, "children")
        .withColumn("one", F.explode("left_children"))
        .withColumn("other", F.explode("right_children"))
        .withColumn(
            "differing",
            F.expr("(one.in_all & ~other.in_any) | (other.in_all & ~one.in_any)"),
        )
        .filter(F.col("differing").bitwiseAND(prefix_mask) == 0)
        .filter(f"one.node <= other.node AND bit_count(differing) <= {max_distance}")
        .selectExpr("turn", "one.node AS left", "other.node AS right")
    )


def _join_pair_nodes(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    for side in ("left", "right"):
        side_nodes = nodes.select(
            "turn", F.col("node").alias(side), F.col(column).alias(f"{side}_{column}")
        )
        pairs = pairs.join(side_nodes, ["turn", side])
    return pairs


def build_levels(page: np.ndarray) -> list[IndexLevel]:
    """Build the index levels for a page of codes, ordered from the root to the leaves."""
    and_levels, or_levels = [page], [page]
    while len(and_levels[0]) > 1:
        group_starts = np.arange(0, len(and_levels[0]), PAGE_FANOUT)
        and_levels.insert(0, np.bitwise_and.reduceat(and_levels[0], group_starts))
        or_levels.insert(0, np.bitwise_or.reduceat(or_levels[0], group_starts))
    levels = []
    parent_shared_bits = np.zeros(1, np.uint64)
    for and_bits, or_bits in zip(and_levels, or_levels):
        shared_bits = and_bits | ~or_bits
        masks = (
            shared_bits
            & ~parent_shared_bits[np.arange(len(shared_bits)) // PAGE_FANOUT]
        )
        levels.append(IndexLevel(masks, and_bits & masks))
        parent_shared_bits = shared_bits
    return levels


def search_levels(
    levels: list[IndexLevel],
    probes: np.ndarray,
    max_distance: int,
    exact_mask: np.uint64,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probe and page indices of pairs within ``max_distance`` that match on all ``exact_mask`` bits."""
    probe_idx = np.arange(len(probes))
    node_idx = np.zeros_like(probe_idx)
    distance = np.zeros(len(probes), np.uint8)
    for masks, patterns in levels:
        children = node_idx[:, None] * PAGE_FANOUT + np.arange(PAGE_FANOUT)
        pair_idx, child_idx = np.nonzero(children < len(masks))
        probe_idx = probe_idx[pair_idx]
        node_idx = children[pair_idx, child_idx]
        diff_bits = (probes[probe_idx] & masks[node_idx]) ^ patterns[node_idx]
        distance = distance[pair_idx] + np.bitwise_count(diff_bits)
        is_candidate = (distance <= max_distance) & (diff_bits & exact_mask == 0)
        probe_idx = probe_idx[is_candidate]
        node_idx = node_idx[is_candidate]
        distance = distance[is_candidate]
    return probe_idx, node_idx


def _find_spanning_edges(
    probes: np.ndarray, page: np.ndarray, max_distance: int, exact_mask: np.uint64
) -> np.ndarray:
    """Run union-find on matching pairs and return a 2 x N array of edges from each non-root code to its root."""
    levels = build_levels(page)
    codes, code_idx = np.unique(np.concatenate([probes, page]), return_inverse=True)
    parent = np.arange(len(codes))
    for start in range(0, len(probes), PROBE_BATCH_SIZE):
        probe_idx, page_idx = search_levels(
            levels, probes[start : start + PROBE_BATCH_SIZE], max_distance, exact_mask
        )
        edges = code_idx[[start + probe_idx, len(probes) + page_idx]]
        while (edges := edges[:, parent[edges[0]] != parent[edges[1]]]).size:
            np.minimum.at(parent, parent[edges].max(axis=0), parent[edges].min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
    non_roots = np.flatnonzero(parent != np.arange(len(codes)))
    return codes[[non_roots, parent[non_roots]]]
