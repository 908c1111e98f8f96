"""Regression tests for physical plan properties that affect query scalability."""

import re

import pytest

from riskloom.queries import decisions, estimates, evaluation, history, uploads


@pytest.fixture
def plan_of(spark, small_data_dir, capsys):
    def explain(query, mode="simple"):
        query(spark, small_data_dir).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        uploads.probability_histogram,
        uploads.model_swap_impact,
        uploads.upload_risk_summary,
    ],
)
def test_summaries_run_inference_once_and_sort_only_for_features(plan_of, query):
    plan = plan_of(query)
    assert plan.count("EvalPython") == plan.count("ArrowEvalPython") == 1
    assert plan.count("Exchange shufflepartitionidpassthrough") == 1


@pytest.mark.parametrize(
    "query",
    [history.temporal_split, evaluation.metrics_by_batch, uploads.upload_features],
)
def test_ordered_queries_shuffle_once_without_single_partition_exchange(plan_of, query):
    plan = plan_of(query)
    assert plan.count("Exchange shufflepartitionidpassthrough") == 1
    assert not any(
        pattern in plan
        for pattern in (
            "SinglePartition",
            "Cartesian",
            "NestedLoop",
            "Python",
            "lambda",
        )
    )


@pytest.mark.parametrize(
    "query", [history.stratified_folds, estimates.approx_rank_scores]
)
def test_stratified_folds_and_approx_rank_scores_do_not_shuffle(plan_of, query):
    assert "Exchange" not in plan_of(query)


def test_partial_top_n_limit_is_applied_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of(uploads.riskiest_per_upload)


def test_scan_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of(decisions.decision_summary_by_upload, "formatted")
    assert "ReadSchema: struct<row_id:bigint,upload_id:bigint,amount:double>" in plan
    assert "LessThanOrEqual(probability,1.0)" in plan


def test_split_filter_uses_partition_pruning(plan_of):
    plan = plan_of(
        lambda *args: history.prepare_training_set(*args).filter("split = 'test'"),
        "formatted",
    )
    assert re.search(r"PartitionFilters: .*split#\d+ = test", plan)
