import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from riskloom.llm.gray_index import build_levels, find_hamming_edges, search_levels
from riskloom.llm.queries import simhash_components
from riskloom.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from riskloom.sources.tables import read_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import table, to_sorted_tuples


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_hamming_pairs(
    codes: np.ndarray, max_distance: int
) -> list[tuple[int, int]]:
    return list(
        zip(*np.nonzero(np.bitwise_count(codes[:, None] ^ codes) <= max_distance))
    )


def connected_component_labels(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        return node if parents[node] == node else find_root(parents[node])

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parents[max_root] = int(min_root)
    return [find_root(node) for node in range(num_nodes)]


def make_clustered_fingerprints() -> np.ndarray:
    """Generate fingerprints from random walks (1-3 bit flips per step), plus a dense cluster sharing two full blocks."""
    rng = random.Random(4)
    codes = {0, 1, 2**63, 2**64 - 1}
    for _ in range(150):
        code = rng.getrandbits(64)
        for _ in range(6):
            code ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
            codes.add(code)
    return np.array(
        sorted(codes | {code ^ rng.getrandbits(16) for _ in range(500)}), np.uint64
    )


def test_fingerprints_match_reference_simhash():
    for text in [*EDGE_CASE_TEXTS, "a b c", "a b c d", "a a a a a b"]:
        assert fingerprint((text or "").encode()) % 2**64 == reference_simhash(text)


def test_page_search_matches_brute_force_hamming_pairs():
    codes = make_clustered_fingerprints()
    matches = search_levels(build_levels(codes), codes, 3, np.uint64(0))
    assert sorted(zip(*matches)) == brute_force_hamming_pairs(codes, 3)


@pytest.mark.parametrize(
    "max_distance, page_codes", [(2, 4096), (2, 7), (3, 1), (0, 50)]
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, max_distance, page_codes
):
    codes = make_clustered_fingerprints()
    index_by_code = {code: i for i, code in enumerate(codes.view(np.int64).tolist())}
    edges_df = find_hamming_edges(
        table(spark, [(code,) for code in index_by_code], "code bigint"),
        max_distance,
        page_codes,
    )
    edges = [(index_by_code[a], index_by_code[b]) for a, b in edges_df.collect()]
    assert connected_component_labels(len(codes), edges) == connected_component_labels(
        len(codes), brute_force_hamming_pairs(codes, max_distance)
    )


def test_simhash_components_matches_brute_force(spark, data_dir):
    ids, texts = zip(
        *to_sorted_tuples(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    codes = np.array([reference_simhash(text) for text in texts], np.uint64)
    roots = connected_component_labels(len(ids), brute_force_hamming_pairs(codes, 2))
    expected = [
        (doc_id, f"{code:016x}", ids[root])
        for doc_id, code, root in zip(ids, codes, roots)
    ]
    assert to_sorted_tuples(simhash_components(spark, data_dir)) == expected


def test_deduplication_keeps_one_row_per_group_with_nulls_and_duplicates(
    spark, as_if_huge
):
    long_text = generate_text(5, 3000)
    variants = (long_text + " " + generate_text(seed, 5) for seed in range(100))
    near_duplicate = next(
        text
        for text in variants
        if (fingerprint(text.encode()) ^ fingerprint(long_text.encode())).bit_count()
        == 2
    )
    rows = [
        (3, None),
        (2, ""),
        (4, " "),
        (8, long_text),
        (7, near_duplicate),
        (None, long_text),
        (9, "twice"),
        (9, "twice"),
    ]
    rows += [
        (9, "same id, other text"),
        (None, "nameless"),
        (None, "NAMELESS"),
        *((n, "hot") for n in range(10, 90)),
    ]
    ids, texts = map(list, zip(*rows))
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, ids), "code", "root", "component_id", "tied"
    )

    assert set(
        to_sorted_tuples(find_near_duplicate_groups(docs_df), "doc_id", "component_id")
    ) == {
        *((2, 2), (3, 2), (4, 2), (7, 7), (8, 7), (None, 7), (9, 9), (None, None)),
        *((n, 10) for n in range(10, 90)),
    }
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (2,),
        (7,),
        (9,),
        (9,),
        (10,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0
