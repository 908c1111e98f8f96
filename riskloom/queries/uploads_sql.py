"""SQL equivalents of the upload queries."""

from riskloom.queries.common_sql import (
    CALIBRATED_MEAN,
    FEATURED_UPLOADS,
    QUALITY_VERDICT,
    INFINITE_FEATURE_COUNT,
    MEASURE_LIST,
    MISSING_FEATURE_COUNT,
    PREPARED_HISTORY,
    SCORED_UPLOADS,
    probability_band,
    finite_sum,
    predict,
    score,
)
from riskloom.schema import DERIVED_FEATURES, FEATURES

UPLOAD_VERDICTS = f"""
WITH {FEATURED_UPLOADS},
    cells AS (
        SELECT upload_id, time_diff, {MISSING_FEATURE_COUNT} AS missing, {INFINITE_FEATURE_COUNT} AS infinite,
            row_number() OVER (PARTITION BY upload_id, {MEASURE_LIST}, is_fraud, memo) AS copy_no
        FROM batches)
SELECT upload_id, count(copy_no) AS row_count, count(*) FILTER (copy_no > 1) AS duplicate_rows,
    coalesce(sum(missing), 0)::BIGINT AS missing_cells,
    coalesce(sum(infinite), 0)::BIGINT AS infinite_cells,
    count(*) FILTER (time_diff < 0) AS backward_steps, {QUALITY_VERDICT} AS verdict
FROM uploads LEFT JOIN cells USING (upload_id) GROUP BY upload_id"""

UPLOAD_FEATURES = f"""
WITH {FEATURED_UPLOADS} SELECT row_id, upload_id, {", ".join(DERIVED_FEATURES)} FROM batches"""

FEATURE_VECTORS = f"""
WITH {FEATURED_UPLOADS}
SELECT row_id, upload_id,
    list_select([{", ".join(FEATURES)}],
        [list_position({list(FEATURES)}, name) FOR name IN feature_names]) AS features,
    is_fraud
FROM batches, model_bundles WHERE model_name = 'regularized'"""

UPLOAD_SCORES = f"""
WITH RECURSIVE {SCORED_UPLOADS}
SELECT row_id, upload_id, {MEASURE_LIST}, is_fraud, memo,
    fraud_probability, rank_score, risk_category, fraud_label
FROM scored"""

CALIBRATED_UPLOAD_SCORES = f"""
WITH RECURSIVE {FEATURED_UPLOADS}, {predict("batches", "model_name LIKE 'fold%'")},
    blended AS (
        SELECT row_id, upload_id, {CALIBRATED_MEAN} AS probability
        FROM batches_predictions JOIN model_sigmoids USING (model_name) GROUP BY row_id, upload_id)
SELECT row_id, upload_id, probability AS calibrated_probability, rank_score, risk_category
FROM ({score("blended", "upload_id")})"""

UPLOAD_SUMMARIES = f"""
WITH RECURSIVE {SCORED_UPLOADS}
SELECT upload_id, count(row_id) AS total_rows,
    count(*) FILTER (risk_category = 'High Risk') AS high_risk,
    count(*) FILTER (risk_category = 'Fair') AS medium_risk,
    count(*) FILTER (fraud_label = 'Fraud') AS fraud_count,
    min(probability) AS min_probability, max(probability) AS max_probability,
    min(rank_score) AS min_score, max(rank_score) AS max_score
FROM uploads LEFT JOIN scored USING (upload_id) GROUP BY upload_id"""

CATEGORY_DISTRIBUTION = f"""
WITH RECURSIVE {SCORED_UPLOADS}
SELECT risk_category, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share,
    count(*) FILTER (fraud_label = 'Fraud') AS fraud_count
FROM scored GROUP BY risk_category"""

PROBABILITY_BINS = f"""
WITH RECURSIVE {SCORED_UPLOADS}
SELECT bin::INTEGER AS bin, bin / 50 AS lower_edge, (bin + 1) / 50 AS upper_edge,
    count(row_id) AS row_count
FROM range(50) AS bins(bin) LEFT JOIN scored ON bin = least(floor(probability * 50), 49)
GROUP BY bins.bin"""

UPLOAD_CATEGORIES = f"""
WITH RECURSIVE {SCORED_UPLOADS}
SELECT upload_id, risk_category, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY upload_id) AS share,
    count(*) FILTER (fraud_label = 'Fraud') AS fraud_count
FROM scored GROUP BY upload_id, risk_category"""

UPLOAD_BINS = f"""
WITH RECURSIVE {SCORED_UPLOADS}
SELECT upload_id, bin::INTEGER AS bin, bin / 50 AS lower_edge, (bin + 1) / 50 AS upper_edge,
    count(*) FILTER (bins.bin = least(floor(probability * 50), 49)) AS row_count
FROM scored, range(50) AS bins(bin) GROUP BY upload_id, bins.bin"""

SUSPICION_RANKS = f"""
WITH RECURSIVE {SCORED_UPLOADS}
SELECT row_id, upload_id, fraud_probability, fraud_label,
    row_number() OVER (PARTITION BY upload_id ORDER BY probability DESC, row_id) AS upload_position,
    row_number() OVER (ORDER BY probability DESC, row_id) AS overall_position
FROM scored"""

RISKIEST_ROWS = f"""
WITH RECURSIVE {SCORED_UPLOADS}
SELECT upload_id,
    (row_number() OVER (PARTITION BY upload_id ORDER BY probability DESC, row_id))::INTEGER AS position,
    row_id, fraud_probability, amount, memo
FROM scored QUALIFY position <= 10"""

LOOKUP_RESULTS = f"""
WITH RECURSIVE {SCORED_UPLOADS}
SELECT request_id, upload_id, row_index, row_id, time_s, amount,
    fraud_probability, rank_score, risk_category, fraud_label
FROM lookup_requests LEFT JOIN scored USING (upload_id, row_index)"""

CURRENT_RESULTS = f"""
WITH RECURSIVE {SCORED_UPLOADS},
    latest AS (
        SELECT * FROM uploads
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY arrived_at DESC, upload_id DESC) = 1)
SELECT file_name, row_index, upload_id, row_id, fraud_probability, fraud_label
FROM latest JOIN scored USING (upload_id)"""

SCORE_DRIFT = f"""
WITH RECURSIVE {SCORED_UPLOADS}, {PREPARED_HISTORY}, {predict("holdout")},
    sizes AS (
        SELECT upload_id, count(*) AS row_count, avg(probability) AS mean_probability
        FROM scored GROUP BY upload_id),
    pooled AS (
        SELECT upload_id, probability, 1 AS own FROM scored
        UNION ALL SELECT upload_id, probability, 0 FROM sizes, holdout_predictions),
    gaps AS (
        SELECT upload_id, abs(sum(own) OVER rising / sum(own) OVER whole
            - sum(1 - own) OVER rising / nullif(sum(1 - own) OVER whole, 0)) AS gap
        FROM pooled
        WINDOW whole AS (PARTITION BY upload_id),
            rising AS (PARTITION BY upload_id ORDER BY probability))
SELECT upload_id, row_count, mean_probability, max(gap) AS ks_gap
FROM sizes JOIN gaps USING (upload_id) GROUP BY ALL"""

STATUS_TRANSITIONS = f"""
WITH RECURSIVE {FEATURED_UPLOADS}, {predict("batches", "model_name IN ('main', 'regularized')")},
    pairs AS (
        SELECT row_id, amount, max(probability) FILTER (model_name = 'main') AS p,
            max(probability) FILTER (model_name = 'regularized') AS q
        FROM batches_predictions GROUP BY row_id, amount),
    statuses(name) AS (VALUES ('Blocked'), ('Review'), ('Safe'))
SELECT a.name AS current_status, b.name AS new_status, count(row_id) AS row_count,
    {finite_sum("true")} AS total_amount, avg(abs(q - p)) AS mean_abs_change
FROM statuses AS a JOIN statuses AS b ON true
LEFT JOIN pairs ON a.name = {probability_band("p")} AND b.name = {probability_band("q")}
GROUP BY a.name, b.name"""
