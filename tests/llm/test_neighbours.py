import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.kd_tree import HIGHEST, LOWEST, TopKCandidates, build_tree, search
from riskloom.llm.neighbours import quantize, find_top_inner_products
from riskloom.llm.queries import nearest_embeddings
from riskloom.sources.tables import read_table
from tests.llm.samples import get_physical_plan, with_conflicting_columns
from tests.support import INF, NAN, table, to_sorted_tuples

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_knn(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    def score(left_id: int, right_id: int) -> int:
        return max(
            LOWEST,
            min(
                HIGHEST, sum(x * y for x, y in zip(vectors[left_id], vectors[right_id]))
            ),
        )

    return [
        (query_id, rank, neighbour_id, score(query_id, neighbour_id))
        for query_id in sorted(query_ids)
        for rank, neighbour_id in enumerate(
            sorted(vectors.keys() - {query_id}, key=lambda i: (-score(query_id, i), i))[
                :k
            ],
            1,
        )
    ]


@pytest.mark.parametrize(
    "shard_vectors, block_queries", [(10_000, 10_000), (300, 20), (4, 50)]
)
def test_top_k_matches_brute_force_with_ties_and_skew(
    spark, shard_vectors, block_queries
):
    rng = random.Random(5)
    vectors = {
        i: [2, -1, 3, 0] if i % 3 == 0 else rng.choices(range(-3, 4), k=4)
        for i in range(-100, 900)
    }
    vectors_df = table(spark, list(vectors.items()), VECTOR_SCHEMA)
    result_df = find_top_inner_products(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        5,
        shard_vectors,
        block_queries,
    )
    assert "WindowGroupLimit" in get_physical_plan(
        result_df
    ) and "NestedLoop" not in get_physical_plan(result_df)
    assert to_sorted_tuples(result_df) == brute_force_knn(
        vectors, [i for i in vectors if i % 20 == 0], 5
    )


def test_top_k_handles_edge_case_vectors(spark):
    valid_vectors = {
        1: [3_000_000_001, 1],
        2: [3_000_000_001, 2],
        3: [],
        4: [0, 0, 7],
        5: [-2],
        6: [2**62, LOWEST],
        7: [1, 1],
    }
    null_and_duplicate_rows = [
        (None, [9, 9]),
        (8, None),
        (9, [1, None]),
        (7, [1, 1]),
        (7, [5, 5]),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, [*valid_vectors.items(), *null_and_duplicate_rows], VECTOR_SCHEMA),
        "shard",
        "score",
        "rank",
    )
    assert to_sorted_tuples(
        find_top_inner_products(vectors_df, vectors_df, 10, 3, 3)
    ) == brute_force_knn(valid_vectors, list(valid_vectors), 10)


def test_empty_input_or_self_match_returns_no_rows(spark):
    single_df = table(spark, [(1, [1])], VECTOR_SCHEMA)
    empty_df = table(spark, [], VECTOR_SCHEMA)
    assert [
        find_top_inner_products(*inputs, 5).count()
        for inputs in (
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        )
    ] == [0, 0, 0]


def test_bounding_boxes_and_initial_threshold_prune_search():
    points = np.random.default_rng(0).normal(size=(20_000, 3))
    vectors = np.floor(1000 * points / np.linalg.norm(points, axis=1, keepdims=True))
    ids = np.arange(len(points))
    root = build_tree(vectors, ids)
    top_k = TopKCandidates(5, np.full(50, LOWEST), np.full(50, HIGHEST))
    baseline_cost = search(root, vectors, ids, vectors[:50], ids[:50], top_k)
    bounded_top_k = TopKCandidates(5, top_k.scores[:, -1], top_k.ids[:, -1])
    assert (
        search(root, vectors, ids, vectors[:50], ids[:50], bounded_top_k)
        < baseline_cost
        < 0.25 * 50 * len(ids)
    )
    assert (bounded_top_k.ids == top_k.ids).all() and bounded_top_k.found.all()


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    cases = [[0.5, -0.001], [], None, [1.0, None], [NAN], [-INF]]
    embeddings_df = table(
        spark, list(enumerate(cases)), "i int, embedding array<float>"
    )
    actual = to_sorted_tuples(
        embeddings_df.select("i", quantize(F.col("embedding"), 256).alias("vector"))
    )
    assert [vector for _, vector in actual] == [[128, -1], [], None, None, None, None]


def test_nearest_embeddings_matches_brute_force(spark, data_dir):
    rows = read_table(spark, data_dir, "embeddings").collect()
    vectors = {row.vec_id: [math.floor(256 * x) for x in row.embedding] for row in rows}
    result_df = nearest_embeddings(spark, data_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert to_sorted_tuples(result_df) == brute_force_knn(
        vectors, [i for i in vectors if i % 50 == 0], 5
    )
