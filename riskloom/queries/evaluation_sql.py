"""Reference SQL for the evaluation queries."""

from riskloom.queries.common_sql import (
    LABELLED,
    RISK_CATEGORY,
    probability_band,
    confusion_counts,
    evaluate,
    finite_sum,
    rank_score,
    split_by_time,
)

_EVALUATION_CTES = f"""{LABELLED}, {evaluate("labelled", "true", "score_id")},
    best AS (SELECT coalesce(max(threshold), 'inf'::DOUBLE) AS threshold FROM figures)"""

OVERALL_METRICS = f"""
WITH {_EVALUATION_CTES}
SELECT tn + fp + fn + tp AS row_count, fn + tp AS frauds, roc_auc, pr_auc, ks, ks_grouped,
    tn, fp, fn, tp
FROM (SELECT {confusion_counts("probability >= 0.5")} FROM labelled) LEFT JOIN figures ON true"""

BATCH_METRICS = f"""
WITH {LABELLED}, {evaluate("labelled", "batch_id", "score_id")}
SELECT grp AS batch_id, row_count, frauds, roc_auc, pr_auc, ks, threshold FROM figures"""

_CURVE_CTES = f"""{_EVALUATION_CTES},
    curve AS (
        SELECT probability AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp FROM points
        UNION ALL SELECT 'inf'::DOUBLE, 0, 0)"""

ROC_POINTS = f"""
WITH {_CURVE_CTES}
SELECT *, tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr FROM curve"""

PRECISION_RECALL_POINTS = f"""
WITH {_CURVE_CTES}
SELECT threshold, tp + fp AS flagged, tp, if(isinf(threshold), 1, tp / flagged) AS "precision",
    if(isinf(threshold), 0, tp / nullif(max(tp) OVER (), 0)) AS recall
FROM curve"""

BEST_OPERATING_POINT = f"""
WITH {_EVALUATION_CTES}
SELECT threshold, coalesce(tp, 0)::BIGINT AS tp, coalesce(fp, 0)::BIGINT AS fp,
    coalesce(tp / all_pos, 0) AS tpr, coalesce(fp / all_neg, 0) AS fpr, tpr - fpr AS youden_j
FROM best LEFT JOIN points ON probability = threshold"""

TUNED_LABELS = f"""
WITH {_EVALUATION_CTES}
SELECT score_id, probability, threshold, (probability >= threshold)::INTEGER AS prediction,
    if(prediction = 1, 'Fraud', 'Safe') AS fraud_label,
    {rank_score("probability, score_id")} AS rank_score, {RISK_CATEGORY} AS risk_category
FROM valid, best"""

THRESHOLD_SWEEP = f"""
WITH {LABELLED}
SELECT step::INTEGER AS step, step / 100 AS threshold, {confusion_counts("probability >= step / 100")},
    {finite_sum("is_fraud = 1 AND probability >= step / 100")} AS caught_amount
FROM range(101) AS steps(step) LEFT JOIN labelled ON true GROUP BY steps.step"""

OUT_OF_TIME_VALIDATION = f"""
WITH {LABELLED},
    timed AS (SELECT * FROM labelled WHERE isfinite(time_s)),
    divided AS ({split_by_time("timed", "score_id")}),
    earlier AS (SELECT * FROM divided WHERE split = 'train'),
    {evaluate("earlier", "true", "score_id")},
    best AS (SELECT coalesce(max(threshold), 'inf'::DOUBLE) AS threshold FROM figures)
SELECT if(split = 'train', 'earlier', 'later') AS period, threshold,
    {confusion_counts("probability >= threshold")},
    tp / nullif(tp + fn, 0) - fp / nullif(fp + tn, 0) AS youden_j
FROM divided, best GROUP BY split, threshold"""

DAILY_OUTCOMES = f"""
WITH {LABELLED}
SELECT floor(time_s / 86400)::INTEGER AS day_no, {probability_band("probability")} AS status,
    count(*) AS row_count, count(*) FILTER (is_fraud = 1) AS frauds,
    count(*) FILTER ((is_fraud IN (0, 1)) IS NOT TRUE) AS unlabelled,
    frauds / nullif(row_count - unlabelled, 0) AS fraud_rate,
    {finite_sum("is_fraud = 1")} AS fraud_amount
FROM valid WHERE time_s >= 0 AND time_s < 1e10 GROUP BY day_no, status"""

CATEGORY_OUTCOMES = f"""
WITH {LABELLED},
    ranked AS (SELECT *, {rank_score("probability, score_id")} AS rank_score FROM labelled)
SELECT {RISK_CATEGORY} AS risk_category, count(*) AS row_count, sum(is_fraud)::BIGINT AS frauds,
    frauds / row_count AS fraud_rate, frauds / nullif(sum(frauds) OVER (), 0) AS fraud_share,
    min(probability) AS min_probability, max(probability) AS max_probability
FROM ranked GROUP BY risk_category"""
