"""Exact top-k search by inner product, with a KD-tree per shard.

Vectors are hash-partitioned by id into shards, and queries into blocks, so both have bounded size
regardless of the vector distribution. Each task searches one shard for one block. A block first searches
a single shard; each query's k-th score there becomes its threshold in all other shards, where it prunes
the tree from the root and filters out candidates that cannot improve the result.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.values import is_finite
from riskloom.llm.kd_tree import (
    HIGHEST,
    LOWEST,
    TopKCandidates,
    build_tree,
    select_exact_dtype,
    search,
)
from riskloom.sources.scratch import materialize

VECTORS_PER_SHARD = 16_384
QUERIES_PER_BLOCK = 16_384


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x); return null if any is null, NaN or infinite."""
    all_finite = F.forall(vector, lambda x: is_finite(x.cast("double")))
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def find_top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    vectors_per_shard: int = VECTORS_PER_SHARD,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query, as (``query_id``, ``rank``, ``vec_id``, ``score``).

    Both inputs need ``vec_id`` and an integer ``vector``. Ranks start at 1, ties go to the smaller id,
    and a query never matches its own id. Scores are exact, but saturate at the 64-bit integer limits.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the smallest
    vector. Shorter vectors, including empty ones, are zero-padded. Other columns are ignored, and
    the result is empty if either input is empty.
    """
    shards, shard_count = _assign_shards(vectors, "shard", vectors_per_shard)
    blocks, block_count = _assign_shards(queries, "block", queries_per_block)
    shards = shards.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(block_count - 1)))
    )
    first_shard = F.col("block") % shard_count
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    first_pass_queries = blocks.withColumns(
        {"shard": first_shard, "bar_score": F.lit(LOWEST), "bar_id": F.lit(HIGHEST)}
    )
    first_pass_hits = materialize(
        _search_shards(
            shards.filter(F.col("shard") == first_shard), first_pass_queries, k
        )
    )

    thresholds = first_pass_hits.filter(F.col("rank") == k).select(
        "query_id", "score", "vec_id"
    )
    second_pass_queries = (
        blocks.join(thresholds.toDF("vec_id", "bar_score", "bar_id"), "vec_id", "left")
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shard_count - 1))))
        .filter(F.col("shard") != first_shard)
    )
    second_pass_hits = _search_shards(
        shards.filter(F.col("shard") != first_shard), second_pass_queries, k
    )
    # Spark also applies the rank limit within each task, before the shuffle.
    ranked = first_pass_hits.union(second_pass_hits).withColumn(
        "rank", F.row_number().over(rank_window)
    )
    return ranked.filter(F.col("rank") <= k)


def _assign_shards(
    df: DataFrame, shard_column: str, shard_size: int
) -> tuple[DataFrame, int]:
    """Materialize valid, deduplicated rows; return them in shards of about ``shard_size``, with the shard count."""
    typed = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    valid = typed.filter(F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull))
    deduplicated = materialize(
        valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    shard_count = max(1, -(-deduplicated.count() // shard_size))
    return (
        deduplicated.withColumn(
            shard_column, F.pmod(F.xxhash64("vec_id"), shard_count).cast("int")
        ),
        shard_count,
    )


def _search_shards(shards: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        ids = shard["vec_id"].to_numpy()
        query_ids = block["vec_id"].to_numpy()
        thresholds = (
            block["bar_score"].fill_null(LOWEST).to_numpy(),
            block["bar_id"].fill_null(HIGHEST).to_numpy(),
        )
        top_k = TopKCandidates(k, *thresholds)
        if len(ids) and len(query_ids):
            vectors, queries = _to_matrices(
                shard["vector"].combine_chunks(), block["vector"].combine_chunks()
            )
            search(build_tree(vectors, ids), vectors, ids, queries, query_ids, top_k)
        query_idx, rank_idx = np.nonzero(top_k.found)
        return pa.table(
            {
                "query_id": query_ids[query_idx],
                "rank": (rank_idx + 1).astype(np.int32),
                "vec_id": top_k.ids[query_idx, rank_idx],
                "score": top_k.scores[query_idx, rank_idx],
            }
        )

    cogrouped = shards.groupBy("shard", "block").cogroup(
        blocks.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(
        search_shard, "query_id bigint, rank int, vec_id bigint, score bigint"
    )


def _to_matrices(*columns: pa.ListArray) -> list[np.ndarray]:
    """Convert list columns to zero-padded matrices of equal width, in a dtype that keeps their products exact."""
    lengths = [column.value_lengths().to_numpy() for column in columns]
    width = max(length.max(initial=1) for length in lengths)
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column, length in zip(matrices, columns, lengths):
        matrix[np.arange(width) < length[:, None]] = column.flatten().to_numpy()
    dtype = select_exact_dtype(*matrices)
    return [matrix.astype(dtype) for matrix in matrices]
