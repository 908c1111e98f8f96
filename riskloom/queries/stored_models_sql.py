"""SQL equivalents of the queries that evaluate stored models on the holdout set."""

from riskloom.queries.common_sql import (
    CALIBRATED_MEAN,
    PREPARED_HISTORY,
    RISK_CATEGORY,
    confusion_counts,
    evaluate,
    predict,
    rank_score,
)

_PREDICTION_CTES = f"{PREPARED_HISTORY}, {predict('holdout', 'true')}"

MODEL_COMPARISON = f"""
WITH RECURSIVE {_PREDICTION_CTES}, {evaluate("holdout_predictions", "model_name", "time_s, row_id")}
SELECT model_name, roc_auc, pr_auc, ks, {confusion_counts("probability >= 0.5")}
FROM model_bundles LEFT JOIN holdout_predictions USING (model_name) LEFT JOIN figures ON grp = model_name
GROUP BY model_name, roc_auc, pr_auc, ks"""

HOLDOUT_PREDICTIONS = f"""
WITH RECURSIVE {_PREDICTION_CTES} SELECT model_name, row_id, margin, probability FROM holdout_predictions"""

RELIABILITY_BINS = f"""
WITH RECURSIVE {_PREDICTION_CTES},
    kinds AS (
        SELECT 'raw' AS kind, is_fraud, probability AS p
        FROM holdout_predictions WHERE model_name = 'main'
        UNION ALL
        SELECT 'calibrated', is_fraud, {CALIBRATED_MEAN}
        FROM holdout_predictions JOIN model_sigmoids USING (model_name) GROUP BY row_id, is_fraud)
SELECT kind, least(floor(p * 10), 9)::INTEGER AS bin, count(*) AS row_count,
    sum(is_fraud)::BIGINT AS frauds, avg(p) AS mean_probability, avg(is_fraud) AS fraud_rate
FROM kinds GROUP BY kind, bin"""

CALIBRATED_HOLDOUT_SCORES = f"""
WITH RECURSIVE {_PREDICTION_CTES},
    blended AS (
        SELECT row_id, is_fraud, max(probability) FILTER (model_name = 'main') AS raw_probability,
            {CALIBRATED_MEAN} AS probability
        FROM holdout_predictions LEFT JOIN model_sigmoids USING (model_name)
        GROUP BY row_id, is_fraud),
    {evaluate("blended", "true", "row_id")}
SELECT row_id, is_fraud, raw_probability, probability AS calibrated_probability, threshold,
    {rank_score("probability, row_id")} AS rank_score, {RISK_CATEGORY} AS risk_category,
    if(probability >= threshold, 'Fraud', 'Safe') AS fraud_label
FROM blended, figures"""

LEARNING_CURVE = f"""
WITH RECURSIVE {PREPARED_HISTORY}, {predict("holdout")},
    counts AS (
        SELECT tree_no + 1 AS tree_count FROM model_trees WHERE model_name = 'main'
        QUALIFY tree_count % 10 = 0 OR tree_count = count(*) OVER ()),
    staged AS (
        SELECT tree_count, row_id, is_fraud,
            1 / (1 + exp(-(base_margin + sum(leaf_value ORDER BY tree_no)))) AS probability
        FROM holdout_leaves JOIN counts ON tree_no < tree_count JOIN holdout USING (row_id)
        GROUP BY tree_count, row_id, is_fraud, base_margin),
    {evaluate("staged", "tree_count", "row_id")}
SELECT tree_count, roc_auc, avg(-ln(if(is_fraud = 1, probability, 1 - probability))) AS log_loss
FROM counts LEFT JOIN staged USING (tree_count) LEFT JOIN figures ON grp = tree_count
GROUP BY tree_count, roc_auc"""
