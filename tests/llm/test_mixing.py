import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.errors import InputError
from riskloom.llm.mixing import (
    mix_sources,
    allocate_period_slots,
    find_limiting_source_size,
    schedule_sources,
    compute_tempered_weights,
)
from riskloom.llm.queries import source_schedule
from riskloom.sources.tables import read_table
from tests.llm.samples import with_conflicting_columns
from tests.support import table, to_sorted_tuples

DOCUMENT_SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS = {"web": 0.5, "books": 0.3, None: 0.2, "absent": 4, "banned": 0}
EXPECTED_SHARES = {
    "web": Fraction(5, 10),
    "books": Fraction(3, 10),
    None: Fraction(2, 10),
}


def assert_proportional_mix(source_order: list, shares: dict) -> None:
    counts = Counter()
    for num_slots, source in enumerate(source_order, 1):
        counts[source] += 1
        assert all(
            abs(counts[name] - num_slots * share) < 1 for name, share in shares.items()
        )


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["web"] * 400 + ["books"] * 90 + [None] * 80 + ["banned", "unlisted"]
    df = table(
        spark,
        [(i, source, "x" * 10) for i, source in enumerate(sources)],
        DOCUMENT_SCHEMA,
    )
    return with_conflicting_columns(df, "slot", "offset", "chars", "share")


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_each_source_stays_within_one_block_of_target_share(weights):
    source_by_slot = {
        slot: source
        for source, slots in enumerate(allocate_period_slots(weights))
        for slot in slots
    }
    shares = {
        source: Fraction(weight, sum(weights)) for source, weight in enumerate(weights)
    }
    assert_proportional_mix(
        [source_by_slot[slot] for slot in range(sum(weights))], shares
    )


def test_mix_follows_weights_until_a_source_is_exhausted(docs, as_if_huge):
    rows = schedule_sources(docs, WEIGHTS, block_chars=30).collect()
    source_by_slot = {row.slot: row.source for row in rows if row.in_mix}
    assert_proportional_mix(
        [source_by_slot[slot] for slot in range(len(source_by_slot))], EXPECTED_SHARES
    )
    assert Counter(row.source for row in rows if row.in_mix) == {
        "web": 153,
        "books": 90,
        None: 60,
    }
    assert {row.source for row in rows if row.slot is None} == {"banned", "unlisted"}
    assert all(
        row.release <= row.slot < row.deadline for row in rows if row.target_share
    )


def test_mix_follows_schedule_order_regardless_of_partitioning(docs):
    mixed_df = mix_sources(docs.repartition(7), WEIGHTS, block_chars=10)
    assert mixed_df.dtypes == docs.dtypes
    rows = mixed_df.collect()
    assert_proportional_mix([row.source for row in rows], EXPECTED_SHARES)
    schedule = to_sorted_tuples(
        schedule_sources(docs, WEIGHTS, block_chars=10).filter("in_mix"),
        "slot",
        "doc_id",
    )
    assert [row.doc_id for row in rows] == [doc_id for _, doc_id in schedule]


def test_handles_nulls_duplicates_and_texts_longer_than_a_block(spark):
    rows = [
        (1, "a", None),
        (2, "a", ""),
        *[(None, "a", "xyz")] * 2,
        (3, "a", "y" * 500_000),
        (3, "a", "z"),
    ]
    random.Random(6).shuffle(rows)
    schedule = to_sorted_tuples(
        schedule_sources(table(spark, rows, DOCUMENT_SCHEMA)),
        "offset",
        "chars",
        "copies",
        "in_mix",
    )
    assert sorted(row[1:] for row in schedule) == [
        *[(1, 1, True)] * 3,
        (6, 2, True),
        (500_000, 1, True),
    ]
    assert all(
        sum(row[:2]) == next_row[0] for row, next_row in zip(schedule, schedule[1:])
    )
    assert to_sorted_tuples(
        mix_sources(table(spark, rows, DOCUMENT_SCHEMA))
    ) == to_sorted_tuples(table(spark, rows, DOCUMENT_SCHEMA))


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(table(spark, [], DOCUMENT_SCHEMA)).count() == 0


def test_rejects_weights_whose_period_exceeds_maximum(docs):
    with pytest.raises(InputError):
        schedule_sources(docs, {"web": 1 / 3, "books": 0.5})


def test_tempering_upweights_small_sources():
    assert compute_tempered_weights({"large": 900, "small": 100}) == {
        "large": 7500,
        "small": 2500,
    }


def test_source_too_small_for_its_share_is_weighted_by_size():
    sizes = {"large": 4 * 10**13, "medium": 10**13, "small": 3 * 10**10, None: 1}
    assert find_limiting_source_size(sizes) == sizes["medium"]
    assert compute_tempered_weights(sizes) == {
        "large": 6660,
        "medium": 3330,
        "small": 10,
        None: 1,
    }


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 10**14), min_size=1, max_size=30))
def test_tempered_mix_retains_at_least_33_percent_of_corpus(size_values):
    sizes = {str(index): size for index, size in enumerate(size_values)}
    weights = compute_tempered_weights(sizes)
    limiting_size = find_limiting_source_size(sizes)
    size_per_weight = min(
        size / weights[source]
        for source, size in sizes.items()
        if size >= limiting_size
    )
    assert sum(
        min(size, size_per_weight * weights[source]) for source, size in sizes.items()
    ) >= 0.33 * sum(size_values)


def test_source_schedule_query_assigns_every_document_a_slot_in_its_window(
    spark, data_dir
):
    rows = source_schedule(spark, data_dir).collect()
    assert len(rows) == read_table(spark, data_dir, "documents").count()
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert len({row.slot for row in rows}) == len(
        {(row.source, row.block) for row in rows}
    )


def test_tiny_source_does_not_truncate_tempered_mix(spark):
    rows = [(i, f"source {i % 3}", "x" * 1000) for i in range(300)] + [
        (300, None, "x"),
        (301, "typo", None),
    ]
    mixed_df = mix_sources(table(spark, rows, DOCUMENT_SCHEMA), block_chars=1)
    assert to_sorted_tuples(mixed_df) == to_sorted_tuples(
        table(spark, rows, DOCUMENT_SCHEMA)
    )
