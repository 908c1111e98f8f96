from hashlib import sha256

from pyspark.sql import functions as F

import corpus_pipeline
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import read_table
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.llm.test_pii import reference_spans
from tests.support import table, to_sorted_tuples

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    # Extend the source table with synthetic rows covering nulls, edge-case texts and duplicates.
    edge_case_rows = [
        (-1 - i, text, None, "src1", None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None, "x", "en", "src2", 1)] * 2
    docs_df = read_table(spark, data_dir, "documents").union(
        table(spark, edge_case_rows, DOCUMENT_SCHEMA)
    )
    results = [
        with_conflicting_columns(docs_df, "score", "code", "known", "slot", "token_ids")
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    raw, non_toxic, deduplicated, masked, mixed = (
        dict(to_sorted_tuples(result, "doc_id", "text")) for result in results[:-1]
    )

    toxicity_labels = dict(
        read_table(spark, data_dir, "labels").select("doc_id", "toxic").collect()
    )
    assert sum(
        (doc_id in non_toxic) == bool(label)
        for doc_id, label in toxicity_labels.items()
    ) <= 0.01 * len(toxicity_labels)
    assert deduplicated.items() < non_toxic.items() < raw.items()
    assert (
        len(set(deduplicated.values()))
        == results[2].count()
        > 0.9 * len(set(non_toxic.values()))
    )

    pii_doc_ids = {
        doc_id
        for doc_id, text in deduplicated.items()
        if doc_id in toxicity_labels and reference_spans(text)
    }
    assert (
        masked.keys() == deduplicated.keys()
        and pii_doc_ids
        and not any(reference_spans(masked[i]) for i in pii_doc_ids)
    )
    assert all(
        masked[i] == text
        for i, text in deduplicated.items()
        if not any(map(str.isdigit, text or ""))
    )
    assert results[3].filter(~F.col("n_chars").eqNullSafe(F.length("text"))).isEmpty()

    assert mixed.items() < masked.items() and len(mixed) > len(masked) / 2
    digests = {
        doc_id: sha256((text or "").encode()).hexdigest()
        for doc_id, text in mixed.items()
    }
    assert dict(to_sorted_tuples(results[-1], "doc_id", "decoded_sha256")) == digests


def test_pipeline_handles_empty_tables(spark, tmp_path):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        tokens_df.columns == ["doc_id", "token_ids", "n_tokens", "decoded_sha256"]
        and tokens_df.count() == 0
    )
