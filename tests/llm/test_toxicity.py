"""These tests use synthetic nonsense words in place of toxic terms."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.queries import TOXIC_GRADES, toxicity_grades
from riskloom.llm.toxicity import (
    SparseFeatures,
    drop_toxic,
    fit_cumulative_link,
    grade_toxicity,
    train_severity_model,
)
from riskloom.sources.tables import read_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import table, to_sorted_tuples

LABEL_SCHEMA = "doc_id bigint, grade int"
TOKENS_BY_GRADE = [["ba"], ["grumph", "snerk"], ["blarg", "zonk"], ["krazzle", "vrox"]]


def graded_text(number: int) -> str:
    return " ".join(
        [
            generate_text(number, 60),
            *random.Random(number).choices(TOKENS_BY_GRADE[number % 4], k=4),
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark,
        [*map(graded_text, range(400)), None, "", graded_text(3)],
        [*range(402), 3],
    )
    labels = [(n, n % 4) for n in range(401)] + [
        (None, 1),
        (401, None),
        (3, 0),
        (9999, 2),
    ]
    return train_severity_model(
        with_conflicting_columns(docs_df, "grade", "word"),
        with_conflicting_columns(table(spark, labels, LABEL_SCHEMA), "text"),
    )


def test_fit_cumulative_link_recovers_true_parameters():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.5])
    thresholds = np.array([-1.0, 0.5, 2.5])
    features = rng.normal(size=(20_000, 3))
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = fit_cumulative_link(
        SparseFeatures(*np.nonzero(features), features.ravel()), levels, 3, l2=0.0
    )
    assert np.allclose(np.r_[fitted_params], np.r_[weights, thresholds], atol=0.07)


def test_predicts_grades_for_unseen_texts(spark, model):
    doc_ids = list(range(1000, 1200))
    rows = grade_toxicity(
        make_documents_df(spark, list(map(graded_text, doc_ids)), doc_ids), model
    ).collect()
    assert sum(row.grade == row.doc_id % 4 for row in rows) >= 0.97 * len(rows)
    for row in rows:
        assert min(row.grade_probabilities) >= 0 and sum(
            row.grade_probabilities
        ) == pytest.approx(1)
        assert row.expected_severity == pytest.approx(
            np.dot(row.grade_probabilities, range(4))
        )
        assert row.toxic == (row.grade > 0)


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    texts = [*EDGE_CASE_TEXTS, "fine", "fine", generate_text(7, 20_000) + " VROX" * 200]
    ids = [*range(len(EDGE_CASE_TEXTS)), None, None, 99]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, ids), "score", "toxic"
    )
    assert to_sorted_tuples(
        grade_toxicity(docs_df, model).filter("toxic"), "doc_id"
    ) == [(99,)]
    non_toxic_df = drop_toxic(docs_df, model)
    assert non_toxic_df.dtypes == docs_df.dtypes
    assert (
        to_sorted_tuples(non_toxic_df, "doc_id")
        == to_sorted_tuples(docs_df, "doc_id")[:-1]
    )
    assert grade_toxicity(make_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0)], [(0, 1)], [(0, 1), (1, 0), (2, 0)]]
)
def test_keeps_all_documents_when_labels_are_insufficient(spark, labels):
    docs_df = make_documents_df(spark, ["a", "b", "c"])
    untrained_model = train_severity_model(
        docs_df, table(spark, labels, LABEL_SCHEMA), refine_into=3
    )
    assert (
        to_sorted_tuples(grade_toxicity(docs_df, untrained_model), "grade", "toxic")
        == [(0, False)] * 3
    )
    assert drop_toxic(docs_df, untrained_model).count() == 3


def test_model_trained_on_binary_labels_is_accurate_on_holdout(spark, large_data_dir):
    docs_df = read_table(spark, large_data_dir, "documents")
    labels_df = read_table(spark, large_data_dir, "labels").select(
        "doc_id", F.col("toxic").alias("grade")
    )
    trained_model = train_severity_model(
        docs_df, labels_df.filter("doc_id % 3 > 0"), refine_into=TOXIC_GRADES
    )
    assert trained_model.grades == (0, 1, 2, 3)
    holdout_df = (
        grade_toxicity(docs_df, trained_model)
        .drop("grade")
        .join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
    )
    rejection_rates = dict(
        holdout_df.groupBy("grade").agg(F.avg(F.col("toxic").cast("int"))).collect()
    )
    assert rejection_rates[1] >= 0.9 and rejection_rates[0] <= 0.005


def test_toxicity_grades_covers_every_document(spark, small_data_dir):
    docs_df = read_table(spark, small_data_dir, "documents")
    assert to_sorted_tuples(
        toxicity_grades(spark, small_data_dir).dropna(), "doc_id"
    ) == to_sorted_tuples(docs_df, "doc_id")
