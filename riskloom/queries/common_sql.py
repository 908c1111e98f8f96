"""Shared DuckDB SQL fragments for the reference queries.

The statements favor readability, using whole-table windows and pairwise joins, and share no logic
with the Spark code. Upper-case constants are SQL expressions or lists of common table expressions (CTEs).
"""

from riskloom.schema import FEATURES, MEASURES

MEASURE_LIST = ", ".join(MEASURES)


def nan_to_null(expr: str) -> str:
    return f"nullif({expr}, 'nan'::DOUBLE)"


def finite_sum(condition: str) -> str:
    return f"coalesce(sum(amount) FILTER (isfinite(amount) AND {condition}), 0)"


def rank_score(order_by: str, partition_by: str = "NULL") -> str:
    position = (
        f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) - 1)"
    )
    return f"trunc(850 - ({position} / count(*) OVER (PARTITION BY {partition_by})) * 550)::INTEGER"


def probability_band(
    p: str, high: str = "Blocked", medium: str = "Review", low: str = "Safe"
) -> str:
    return f"""CASE WHEN {p} >= 0.8e0 THEN '{high}' WHEN {p} >= 0.4e0 THEN '{medium}'
                    WHEN {p} >= 0 THEN '{low}' END"""


def confusion_counts(is_flagged: str) -> str:
    return f"""count(*) FILTER (is_fraud = 0 AND NOT ({is_flagged})) AS tn,
               count(*) FILTER (is_fraud = 0 AND {is_flagged}) AS fp,
               count(*) FILTER (is_fraud = 1 AND NOT ({is_flagged})) AS fn,
               count(*) FILTER (is_fraud = 1 AND {is_flagged}) AS tp"""


CLEAN_MEASURES = ", ".join(f"{nan_to_null(name)} AS {name}" for name in MEASURES)
MISSING_FEATURE_COUNT = " + ".join(f"({name} IS NULL)::INTEGER" for name in FEATURES)
INFINITE_FEATURE_COUNT = " + ".join(
    f"(isinf({name}) IS TRUE)::INTEGER" for name in FEATURES
)
QUALITY_VERDICT = """CASE WHEN row_count = 0 THEN 'empty' WHEN missing_cells > 0 THEN 'missing'
                       WHEN infinite_cells > 0 THEN 'infinite' ELSE 'passed' END"""
RISK_CATEGORY = """CASE WHEN rank_score >= 800 THEN 'Excellent' WHEN rank_score >= 740 THEN 'Very Good'
                        WHEN rank_score >= 670 THEN 'Good' WHEN rank_score >= 580 THEN 'Fair'
                        ELSE 'High Risk' END"""


def derive_features(source: str, partition_by: str, order_by: str) -> str:
    """Build a SELECT that adds the six derived features to ``source``, which must not contain NaN."""
    mean_amount = f"avg(amount) OVER (PARTITION BY {partition_by})"
    time_diff = (
        f"time_s - lag(time_s) OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    )
    return f"""
    SELECT *,
        CASE WHEN amount > -1 THEN ln(1 + amount) END AS amount_log,
        {nan_to_null(f"amount / nullif({mean_amount}, 0)")} AS amount_relative,
        coalesce({nan_to_null(time_diff)}, 0) AS time_diff,
        {nan_to_null("v14 * v17")} AS v14_v17_interaction,
        {nan_to_null("v12 * v14")} AS v12_v14_interaction,
        coalesce(abs(v10), 0) + coalesce(abs(v12), 0) + coalesce(abs(v14), 0)
            + coalesce(abs(v17), 0) AS risk_score
    FROM {source}"""


def predict(source: str, model_filter: str = "model_name = 'main'") -> str:
    """Build the ``<source>_leaves`` and ``<source>_predictions`` CTEs using recursive tree traversal."""
    return f"""
    {source}_nodes AS (
        SELECT *, list_position({list(FEATURES)}, feature) AS slot
        FROM (SELECT model_name, tree_no, unnest(nodes, recursive := true) FROM model_trees)
        WHERE {model_filter}),
    {source}_walk AS (
        SELECT row_id, model_name, tree_no, node_no FROM {source}, {source}_nodes WHERE node_no = 0
        UNION ALL
        SELECT row_id, model_name, tree_no,
            if(coalesce(vector[slot] <= threshold, missing_left), left_no, right_no)
        FROM {source}_walk
        JOIN {source}_nodes USING (model_name, tree_no, node_no)
        JOIN (SELECT row_id, [{", ".join(FEATURES)}] AS vector FROM {source}) USING (row_id)
        WHERE feature IS NOT NULL),
    {source}_leaves AS (
        SELECT row_id, model_name, tree_no, leaf_value, base_margin
        FROM {source}_walk
        JOIN {source}_nodes USING (model_name, tree_no, node_no)
        JOIN model_bundles USING (model_name)
        WHERE feature IS NULL),
    {source}_predictions AS (
        SELECT *, 1 / (1 + exp(-margin)) AS probability
        FROM (SELECT row_id, model_name, base_margin + sum(leaf_value ORDER BY tree_no) AS margin
              FROM {source}_leaves GROUP BY row_id, model_name, base_margin)
        JOIN {source} USING (row_id))"""


def evaluate(source: str, group_by: str, tiebreaker: str) -> str:
    """Build the ``points`` (curve points) and ``figures`` (metrics) CTEs, with the group key as ``grp``."""
    return f"""
    points AS (
        SELECT *, sum(pos) OVER falling AS tp, sum(neg) OVER falling AS fp,
            sum(pos) OVER (PARTITION BY grp) AS all_pos, sum(neg) OVER (PARTITION BY grp) AS all_neg
        FROM (SELECT {group_by} AS grp, probability, sum(is_fraud) AS pos, sum(1 - is_fraud) AS neg
              FROM {source} GROUP BY ALL)
        WINDOW falling AS (PARTITION BY grp ORDER BY probability DESC)),
    trapezoids AS (
        SELECT *, tp / nullif(all_pos, 0) AS tpr, fp / nullif(all_neg, 0) AS fpr,
            neg / nullif(all_neg, 0) * (tp + lag(tp, 1, 0) OVER falling) / 2 / nullif(all_pos, 0) AS roc,
            pos / nullif(all_pos, 0) * (tp / (tp + fp) + lag(tp / (tp + fp), 1, 1) OVER falling) / 2 AS pr
        FROM points WINDOW falling AS (PARTITION BY grp ORDER BY probability DESC)),
    gaps AS (
        SELECT {group_by} AS grp,
            abs(sum(is_fraud) OVER rising / nullif(sum(is_fraud) OVER whole, 0)
                - sum(1 - is_fraud) OVER rising / nullif(sum(1 - is_fraud) OVER whole, 0)) AS gap
        FROM {source}
        WINDOW whole AS (PARTITION BY {group_by}),
            rising AS (PARTITION BY {group_by} ORDER BY probability, {tiebreaker})),
    figures AS (
        SELECT grp, sum(pos + neg)::BIGINT AS row_count, sum(pos)::BIGINT AS frauds,
            sum(roc) AS roc_auc, sum(pr) FILTER (all_neg > 0) AS pr_auc,
            any_value(ks) AS ks, max(abs(tpr - fpr)) AS ks_grouped,
            coalesce(first(probability ORDER BY tp * all_neg - fp * all_pos DESC, probability DESC)
                FILTER (tp * all_neg > fp * all_pos), 'inf'::DOUBLE) AS threshold
        FROM trapezoids JOIN (SELECT grp, max(gap) AS ks FROM gaps GROUP BY grp) USING (grp)
        GROUP BY grp)"""


DISTINCT_HISTORY = f"""
    history AS (SELECT row_id, {CLEAN_MEASURES}, is_fraud FROM card_transactions),
    firsts AS (
        SELECT min(row_id) AS row_id, {MEASURE_LIST}, is_fraud, count(*) AS copies
        FROM history GROUP BY ALL)"""


def split_by_time(source: str, id_column: str = "row_id") -> str:
    return f"""
    SELECT *, row_number() OVER (ORDER BY time_s NULLS LAST, {id_column}) - 1 AS position,
        if(position < floor(0.8e0 * count(*) OVER ()), 'train', 'test') AS split
    FROM {source}"""


PREPARED_HISTORY = f"""{DISTINCT_HISTORY},
    usable AS (
        SELECT * FROM firsts
        WHERE is_fraud IN (0, 1) AND amount > -1
            AND {" AND ".join(f"isfinite({name})" for name in MEASURES)}),
    divided AS ({split_by_time("usable")}),
    prepared AS ({derive_features("divided", "split", "position")}),
    holdout AS (SELECT * FROM prepared WHERE split = 'test')"""

FEATURED_UPLOADS = f"""
    uploaded AS (SELECT row_id, upload_id, {CLEAN_MEASURES}, is_fraud, memo FROM upload_rows),
    batches AS ({derive_features("uploaded", "upload_id", "row_id")})"""


def score(predictions: str, partition_by: str) -> str:
    """Build a SELECT that adds the per-batch row index and the four result columns to ``predictions``."""
    return f"""
    SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY row_id) - 1 AS row_index,
        probability AS fraud_probability,
        {rank_score("probability, row_id", partition_by)} AS rank_score,
        {RISK_CATEGORY} AS risk_category,
        if(probability >= 0.5, 'Fraud', 'Safe') AS fraud_label
    FROM {predictions}"""


SCORED_UPLOADS = f"""{FEATURED_UPLOADS}, {predict("batches")},
    scored AS ({score("batches_predictions", "upload_id")})"""

CALIBRATED_MEAN = (
    "avg(1 / (1 + exp(slope_a * probability + offset_b)) ORDER BY model_name)"
)

LABELLED = """
    valid AS (SELECT * FROM labelled_scores WHERE probability BETWEEN 0 AND 1),
    labelled AS (SELECT * FROM valid WHERE is_fraud IN (0, 1))"""


def decisions_cte(scores: str) -> str:
    """Build the ``decisions`` CTE from the latest valid score per row; ties go to the highest probability."""
    return f"""
    decisions AS (
        SELECT row_id, scored_at, probability AS fraud_probability,
            round_even((probability * 100) * 100, 0) / 100 AS fraud_percent,
            trunc(greatest(300, least(850,
                850 - 50 * ln(probability / (1 - probability + 1e-10) + 1e-10))))::INTEGER
                AS log_odds_score,
            {probability_band("probability", "High Risk", "Medium Risk", "Low Risk")} AS risk_level,
            {probability_band("probability")} AS status,
            CASE status WHEN 'Blocked' THEN 'Block transaction immediately'
                WHEN 'Review' THEN 'Manual review required' ELSE 'No action needed' END
                AS recommendation
        FROM {scores} WHERE probability BETWEEN 0 AND 1
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY scored_at DESC, probability DESC) = 1)"""


DECISIONS = decisions_cte("outside_scores")
