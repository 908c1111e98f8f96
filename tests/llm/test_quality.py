"""The low-quality text in these tests is synthetic and deliberately corrupted."""

import base64
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.llm.quality import (
    COUNT_COLUMNS,
    compute_text_counts,
    default_bands,
    fit_bands,
    classify_quality,
    measure_documents,
)
from riskloom.llm.queries import quality_verdicts
from riskloom.sources.tables import read_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples

TEXT_FRAGMENTS = ["a ", "a ", "b ", "é#\n", "\n", "\r", "\x1c", "😀<", "\v"]


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = text.split("\n")
    ngram_positions = {}
    for i in range(len(words) - 4):
        ngram_positions.setdefault(tuple(words[i : i + 5]), []).append(i)
    repeated_positions = {
        i + offset
        for positions in ngram_positions.values()
        if len(positions) > 1
        for i in positions
        for offset in range(5)
    }
    duplicate_line_count = sum(
        bool(re.search(word_pattern, line)) and line in lines[:i]
        for i, line in enumerate(lines)
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        duplicate_line_count,
        len(repeated_positions),
    )


def generate_noise(num_words: int) -> str:
    rng = random.Random(7)
    return " ".join(
        base64.b85encode(rng.randbytes(24)).decode() for _ in range(num_words)
    )


def generate_repetitive_listing(num_lines: int) -> str:
    return "\n".join(
        f"==========item========== {n} ==========sold=========="
        for n in range(num_lines)
    )


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join))
def test_text_counts_match_reference(text):
    assert compute_text_counts(text.encode()) == plain_counts(text)


def test_edge_case_documents_are_counted_without_truncation(spark):
    texts = [*EDGE_CASE_TEXTS, "same", "same"]
    ids = [*range(len(EDGE_CASE_TEXTS)), None, None]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, ids), "measures", "kept", "n_words"
    )
    rows = classify_quality(measure_documents(docs_df)).collect()
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows] == list(
        map(plain_counts, texts)
    )
    assert [(row.base_failed, row.kept) for row in rows[:2]] == [(True, False)] * 2
    assert rows[len(EDGE_CASE_TEXTS) - 1].kept


def test_low_quality_texts_get_expected_rejection_reason(spark):
    cases = {
        "too few words": "too_short",
        generate_text(1, 30) * 3: "repeated_words",
        generate_repetitive_listing(200): "repetitive",
        generate_noise(200): "incompressible",
        generate_repetitive_listing(100) + generate_noise(150): "odd_chunks",
        **{
            generate_text(num_words, num_words): None
            for num_words in (10, 15, 40, 150, 600, 5000)
        },
    }
    classified_df = classify_quality(
        measure_documents(make_documents_df(spark, list(cases)))
    )
    assert to_sorted_tuples(classified_df, "doc_id", "reason", "kept") == [
        (i, reason, not reason) for i, reason in enumerate(cases.values())
    ]


def test_fitted_bands_reject_mild_corruption_and_keep_unseen_prose(spark):
    def generate_texts(start_seed: int, count: int) -> list[str]:
        return [
            generate_text(seed, 80 + seed % 60)
            for seed in range(start_seed, start_seed + count)
        ]

    fitted_bands = fit_bands(
        measure_documents(make_documents_df(spark, generate_texts(0, 1500)))
    )
    corrupted_texts = [
        text[:450].replace(" ", " *|* ") for text in generate_texts(5000, 100)
    ]
    kept_counts = [
        classify_quality(measure_documents(make_documents_df(spark, texts)), bands)
        .filter("kept")
        .count()
        for texts, bands in (
            (generate_texts(2000, 100), fitted_bands),
            (corrupted_texts, fitted_bands),
            (corrupted_texts, None),
        )
    ]
    assert kept_counts[0] >= 99 and kept_counts[1] <= 5 and kept_counts[2] == 100


def test_bands_fitted_on_small_sample_generalize_to_longer_texts(spark):
    training_texts = [generate_text(seed, 100 + 10 * seed) for seed in range(80)]
    bands = fit_bands(measure_documents(make_documents_df(spark, training_texts)))
    assert (
        fit_bands(
            measure_documents(
                make_documents_df(spark, training_texts + training_texts[:1] * 500)
            )
        )
        == bands
    )

    clean_texts = [
        generate_text(num_words, num_words) for num_words in (300, 3000, 15_000)
    ]
    corrupted_texts = [
        " ".join(f"{word}***" for word in text.split()) for text in clean_texts
    ]
    metrics_df = measure_documents(
        make_documents_df(spark, clean_texts + corrupted_texts)
    )
    assert classify_quality(metrics_df).filter("kept").count() == 6
    expected_reasons = [None] * 3 + ["repetitive"] * 3
    assert to_sorted_tuples(
        classify_quality(metrics_df, bands), "doc_id", "reason"
    ) == list(enumerate(expected_reasons))


def test_partially_corrupted_long_texts_are_classified_by_chunk(spark):
    bands = fit_bands(
        measure_documents(
            make_documents_df(
                spark, [generate_text(seed, 200 + 10 * seed) for seed in range(150)]
            )
        )
    )
    clean_text = generate_text(1000, 15_000)
    cases = {
        clean_text: None,
        f"{clean_text} {generate_noise(15)}": None,
        f"{clean_text} {generate_noise(200)}": "odd_chunks",
        f"{generate_noise(500)} {clean_text} {generate_repetitive_listing(300)}": "odd_chunks",
    }
    classified_df = classify_quality(
        measure_documents(make_documents_df(spark, list(cases))), bands
    )
    assert to_sorted_tuples(classified_df, "doc_id", "reason") == list(
        enumerate(cases.values())
    )


def test_chunk_band_is_fitted_on_chunks_when_all_training_texts_are_long(spark):
    bands = fit_bands(
        measure_documents(
            make_documents_df(spark, [generate_text(seed, 3000) for seed in range(100)])
        )
    )
    clean_text = generate_text(1000, 3000)
    corrupted_text = " ".join(
        f"{word}***" if 1000 < i < 1400 else word
        for i, word in enumerate(clean_text.split())
    )
    classified_df = classify_quality(
        measure_documents(make_documents_df(spark, [clean_text, corrupted_text])), bands
    )
    assert to_sorted_tuples(classified_df, "doc_id", "reason") == [
        (0, None),
        (1, "odd_chunks"),
    ]


def test_outlier_chunks_are_allowed_at_lengths_where_training_texts_have_them(spark):
    def generate_text_with_attachment(seed: int, scale: int) -> str:
        return f"{generate_noise(33 * scale)} {generate_text(seed, 400 * scale)}"

    training_texts = [generate_text(seed, 4000) for seed in range(150)] + [
        generate_text_with_attachment(seed, 1) for seed in range(4)
    ]
    bands = fit_bands(measure_documents(make_documents_df(spark, training_texts)))
    chunk_only_bands = bands._replace(
        low=default_bands().low, high=default_bands().high
    )
    metrics_df = measure_documents(
        make_documents_df(
            spark,
            [
                generate_text_with_attachment(1000, 1),
                generate_text_with_attachment(1000, 10),
            ],
        )
    )
    assert to_sorted_tuples(
        classify_quality(metrics_df, chunk_only_bands), "doc_id", "reason"
    ) == [(0, None), (1, "odd_chunks")]


def test_empty_or_all_duplicate_input_falls_back_to_default_bands(spark):
    for texts in ([], [generate_text(1)] * 500):
        metrics_df = measure_documents(make_documents_df(spark, texts))
        assert fit_bands(metrics_df) == default_bands()
        assert classify_quality(metrics_df).count() == len(texts)


def test_quality_verdicts_keeps_high_quality_and_drops_most_low_quality_documents(
    spark, large_data_dir
):
    classified_df = quality_verdicts(spark, large_data_dir).filter("NOT base_failed")
    labelled_df = classified_df.join(
        read_table(spark, large_data_dir, "labels"), "doc_id"
    )
    retention_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] >= 0.995 and retention_rates[0] <= 0.5


def test_quality_verdicts_drops_most_low_quality_documents_in_small_corpus(
    spark, data_dir
):
    classified_df = quality_verdicts(spark, data_dir).filter("NOT base_failed")
    labelled_df = classified_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    retention_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] >= 0.995 and retention_rates[0] <= 0.5
