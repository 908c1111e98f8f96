"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a Gray-order index.

Texts are scanned once to compute fingerprints. Fingerprints are deduplicated before comparison,
so a text with a million copies needs only one index entry.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskloom.llm.documents import ROW_KEY, join_decisions, row_key, prepare_udf_text
from riskloom.llm.graphs import connected_components
from riskloom.llm.gray_index import find_hamming_edges
from riskloom.operators.joins import join_lookup
from riskloom.operators.ordering import task_count
from riskloom.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 60_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the text's shingle hashes.

    Lowercasing and whitespace splitting are ASCII-only. A text with fewer than ``shingle_words`` words
    is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest id in the row's connected component. Null, empty and blank texts all have fingerprint 0 and
    are matched normally. Rows with a null id can connect other rows but never supply the component id,
    so a component with only null ids has a null ``component_id``. Duplicate rows and ids are preserved,
    extra columns are ignored, and empty input returns an empty result.
    """
    fingerprints = materialize(
        docs.select("doc_id", _compute_fingerprints(docs, shingle_words))
    )
    grouped = _with_components(fingerprints, max_distance)
    return grouped.select("doc_id", F.col("code").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by text hash, then
    arbitrarily if both the id and the hash are equal.
    """
    fingerprints = materialize(
        docs.select(
            "doc_id", *row_key("text"), _compute_fingerprints(docs, shingle_words)
        )
    )
    canonical_keys = materialize(
        _with_components(fingerprints, max_distance)
        .filter("doc_id <=> component_id")
        .groupBy("root")
        .agg(
            *(F.min(name).alias(name) for name in ROW_KEY),
            (F.count("*") > 1).alias("tied"),
        )
        .drop("root")
    )
    deduplicated = join_decisions(
        docs, row_key("text"), canonical_keys.filter("NOT tied")
    )
    tied_keys = canonical_keys.filter("tied")
    if not tied_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            join_decisions(docs, row_key("text"), tied_keys).dropDuplicates(ROW_KEY)
        )
    return deduplicated.select("doc.*")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> Column:
    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(prepare_udf_text(docs.sparkSession)).alias("code")


def _with_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``component_id`` and ``root``, the smallest fingerprint in the row's component."""
    num_tasks = task_count(fingerprints.sparkSession, fingerprints.count())
    code_stats = fingerprints.groupBy("code").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    codes = materialize(code_stats.coalesce(num_tasks))
    components = connected_components(
        find_hamming_edges(codes.select("code"), max_distance), num_tasks
    )
    code_roots = components.selectExpr(
        "explode(array(node, root)) AS code", "root"
    ).distinct()

    # Most documents have no duplicates and use their own id, so leave them out of the lookup table.
    duplicate_codes = materialize(
        codes.join(code_roots, "code", "left")
        .filter("copies > 1 OR root IS NOT NULL")
        .select("code", "doc_id", F.coalesce("root", "code").alias("root"))
        .coalesce(num_tasks)
    )
    component_ids = duplicate_codes.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    component_lookup = materialize(
        join_lookup(duplicate_codes.drop("doc_id"), component_ids, ["root"], "code")
    )
    return join_lookup(
        fingerprints, component_lookup, ["code"], "doc_id", "left"
    ).withColumns(
        {
            "root": F.coalesce("root", "code"),
            "component_id": F.coalesce("component_id", "doc_id"),
        }
    )
