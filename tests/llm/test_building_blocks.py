import random
from itertools import accumulate
from operator import add

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.arrays import prefix_scan
from riskloom.llm.graphs import connected_components, depth_first_order
from riskloom.llm.optimize import minimize
from tests.support import table, to_sorted_tuples


def test_prefix_scan_sums_across_block_boundaries(spark):
    arrays = [list(range(length)) for length in (0, 1, 255, 256, 257, 1000)]
    df = table(spark, [(numbers,) for numbers in arrays], "numbers array<int>")
    for numbers, sums in df.select(
        "numbers", prefix_scan(F.col("numbers"), add)
    ).collect():
        assert sums == list(accumulate(numbers, initial=0))


def test_minimize_solves_ill_conditioned_quadratic():
    scales = np.logspace(0, 3, 20)
    target = np.arange(20.0)
    solution = minimize(
        lambda x: (scales @ (x - target) ** 2, 2 * scales * (x - target)),
        np.zeros(20),
        500,
        0,
    )
    assert np.allclose(solution, target, atol=1e-5)


def test_connected_components_handles_long_path_star_and_duplicate_edges(spark):
    path = random.Random(1).sample(range(-40, 40), 80)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(400, 600)),
        (900, 901),
        (901, 900),
        (7000, 7000),
    ]
    expected = (
        [(node, -40) for node in range(-39, 40)]
        + [(node, 400) for node in range(401, 600)]
        + [(901, 900)]
    )
    assert (
        to_sorted_tuples(
            connected_components(table(spark, edges, "a bigint, b bigint"), 2)
        )
        == expected
    )


@pytest.mark.parametrize(
    "small_tree_nodes", [0, 64, 100], ids=["by joins", "both ways", "inside rows"]
)
def test_depth_first_order_matches_recursive_traversal(
    spark, as_if_huge, small_tree_nodes
):
    rng = random.Random(2)
    parents_by_tree = {
        0: [None],
        1: [None, *range(1, 64)],
        2: [None, *[1] * 64],
        3: [None, *(rng.randint(1, node) for node in range(1, 100))],
    }

    def walk(parents, node, depth):
        yield node, depth
        for child in (
            child for child, parent in enumerate(parents, 1) if parent == node
        ):
            yield from walk(parents, child, depth + 1)

    rows = [
        (tree, len(parents), node, parent)
        for tree, parents in parents_by_tree.items()
        for node, parent in enumerate(parents, 1)
    ]
    nodes_df = table(
        spark, rows, "tree bigint, tree_size bigint, node bigint, parent bigint"
    )
    assert to_sorted_tuples(depth_first_order(nodes_df, small_tree_nodes)) == sorted(
        (tree, node, position, depth)
        for tree, parents in parents_by_tree.items()
        for position, (node, depth) in enumerate(walk(parents, 1, 0))
    )
