import random

import numpy as np
import pandas as pd
import pytest

from riskloom.models import shapley
from riskloom.models.shapley import base_value, compute_shap_values
from riskloom.models.store import load_stored_model
from riskloom.models.trees import Node, TreeModel, iter_staged_margins
from riskloom.queries import explanations as queries
from riskloom.queries.common_sql import PREPARED_HISTORY
from riskloom.queries.stored_models_sql import HOLDOUT_PREDICTIONS
from tests import brute_force
from tests.awkward_tables import random_tree
from tests.support import INF, NAN, run_sql, table

HOLDOUT_SQL = f"WITH {PREPARED_HISTORY} SELECT * FROM holdout ORDER BY row_id"
AND_TREE = (
    Node(0, "x", 0.5, True, 1, 2, train_rows=100),
    Node(1, leaf_value=0.0, train_rows=50),
    Node(2, "y", 0.5, True, 3, 4, train_rows=50),
    Node(3, leaf_value=0.0, train_rows=25),
    Node(4, leaf_value=4.0, train_rows=25),
)


def compute_brute_force_shap(model, rows):
    return pd.DataFrame(
        (row["row_id"], row.get("status"), feature, row[feature], value)
        for row in rows
        for feature, value in brute_force.shapley_values(model, row).items()
    ).set_axis(["row_id", "status", "feature", "feature_value", "contribution"], axis=1)


@pytest.mark.parametrize("splits", [0, 1, 8, 9, 33, 64, 65, 200])
def test_batch_margins_and_shap_values_match_brute_force_across_tree_sizes(splits):
    rng = random.Random(splits)
    feature_names = list("abcdefg")
    model = TreeModel(
        tuple(feature_names),
        -1.5,
        tuple(random_tree(rng, feature_names, splits) for _ in range(2)),
    )
    values = [NAN, INF, -INF, -2.0, -0.5, 0.0, 0.25, 1.0, 2.0]
    batch = {name: np.array(rng.choices(values, k=12)) for name in feature_names}
    rows = pd.DataFrame(batch).to_dict("records")

    *_, margins = iter_staged_margins(model, batch)
    shap_values = compute_shap_values(model, batch)
    assert margins.tolist() == [brute_force.margin(model, row) for row in rows]
    expected = [list(brute_force.shapley_values(model, row).values()) for row in rows]
    np.testing.assert_allclose(shap_values, expected, atol=1e-12)
    np.testing.assert_allclose(
        base_value(model) + shap_values.sum(axis=1), margins, atol=1e-12
    )


def test_splits_shared_by_large_trees_are_evaluated_once(monkeypatch):
    rng = random.Random(0)
    feature_names = tuple("abcdefg")
    tree = random_tree(rng, list(feature_names), 100)
    batch = {
        name: np.array([rng.uniform(-2, 2) for _ in range(6_000)])
        for name in feature_names
    }
    evaluated_nodes = []
    original_goes_left = shapley.goes_left
    monkeypatch.setattr(
        shapley,
        "goes_left",
        lambda node, rows: evaluated_nodes.append(node)
        or original_goes_left(node, rows),
    )

    single_tree_model = TreeModel(feature_names, 0.0, (tree,))
    single_tree_shap = compute_shap_values(single_tree_model, batch)
    single_tree_call_count = len(evaluated_nodes)
    *_, margins = iter_staged_margins(single_tree_model, batch)
    np.testing.assert_allclose(
        base_value(single_tree_model) + single_tree_shap.sum(axis=1),
        margins,
        atol=1e-12,
    )
    np.testing.assert_allclose(
        compute_shap_values(single_tree_model._replace(trees=(tree,) * 20), batch),
        20 * single_tree_shap,
        atol=1e-12,
    )
    assert len(evaluated_nodes) == 2 * single_tree_call_count


def test_holdout_contributions_sum_to_margins_and_match_brute_force(
    spark, small_data_dir
):
    actual = queries.shapley_contributions(spark, small_data_dir).toPandas()
    predictions = run_sql(HOLDOUT_PREDICTIONS, small_data_dir).to_pandas()
    margins = predictions[predictions.model_name == "main"].sort_values("row_id").margin
    totals = actual.groupby("row_id").contribution.sum() + actual.base_value[0]
    np.testing.assert_allclose(totals, margins, atol=1e-10)

    fraud_rows = [
        row
        for row in run_sql(HOLDOUT_SQL, small_data_dir).to_pylist()
        if row["is_fraud"]
    ]
    expected = compute_brute_force_shap(
        load_stored_model(spark, small_data_dir), fraud_rows
    )
    merged = expected.merge(actual, "left", ["row_id", "feature"])
    np.testing.assert_allclose(merged.contribution_x, merged.contribution_y, atol=1e-10)


def test_sampled_feature_importance_is_within_sampling_error(spark, large_data_dir):
    contributions = (
        queries.shapley_contributions(spark, large_data_dir).toArrow().to_pandas()
    )
    abs_shap_by_feature = contributions.contribution.abs().groupby(
        contributions.feature
    )
    exact_importance = abs_shap_by_feature.mean()
    tolerance = 5 * abs_shap_by_feature.std() / 1000**0.5
    top_features = (
        queries.top_features_from_sample(spark, large_data_dir)
        .toPandas()
        .set_index("feature")
    )
    assert (
        list(top_features.position) == list(range(1, 11))
        and top_features.importance.is_monotonic_decreasing
    )
    assert (
        (top_features.importance - exact_importance[top_features.index]).abs()
        <= tolerance[top_features.index]
    ).all()
    assert (exact_importance - tolerance).drop(top_features.index).max() <= (
        exact_importance + tolerance
    )[top_features.index].min()
