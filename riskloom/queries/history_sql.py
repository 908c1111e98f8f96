"""Reference SQL for the history queries."""

from riskloom.queries.common_sql import (
    DISTINCT_HISTORY,
    FEATURED_UPLOADS,
    QUALITY_VERDICT,
    INFINITE_FEATURE_COUNT,
    MEASURE_LIST,
    MISSING_FEATURE_COUNT,
    PREPARED_HISTORY,
    derive_features,
    evaluate,
    nan_to_null,
    split_by_time,
)
from riskloom.schema import CONTENT_COLUMNS, FEATURES, MEASURES

HISTORY_PROFILE = f"""
WITH {DISTINCT_HISTORY}
SELECT row_count, {len(CONTENT_COLUMNS)} AS column_count, missing_cells,
    row_count - kept_rows AS duplicate_rows, kept_rows, labelled_rows, fraud_share
FROM (SELECT count(*) AS row_count,
          {" + ".join(f"count(*) - count({name})" for name in CONTENT_COLUMNS)} AS missing_cells
      FROM history),
     (SELECT count(*) AS kept_rows, count(is_fraud) AS labelled_rows,
          avg((is_fraud = 1)::INTEGER) AS fraud_share
      FROM firsts)"""

DEDUPLICATED_TRANSACTIONS = f"WITH {DISTINCT_HISTORY} SELECT * FROM firsts"

LABEL_DISTRIBUTION = f"""
WITH {DISTINCT_HISTORY}
SELECT is_fraud, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share,
    (row_number() OVER (ORDER BY count(*) DESC, is_fraud))::INTEGER AS position
FROM firsts WHERE is_fraud IS NOT NULL GROUP BY is_fraud"""

COLUMN_PROFILES = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
    count(*) - count(cell) AS missing_cells, count(*) FILTER (isinf(cell)) AS infinite_cells,
    min(cell) FILTER (isfinite(cell)) AS min_value, max(cell) FILTER (isfinite(cell)) AS max_value
FROM (SELECT {nan_to_null(f"{name}::DOUBLE")} AS cell FROM {table})"""
    for table in ("card_transactions", "upload_rows")
    for name in CONTENT_COLUMNS
)

QUARANTINED_ROWS = f"""
WITH {DISTINCT_HISTORY},
    checked AS (
        SELECT row_id, amount, is_fraud,
            nullif(min(row_id) OVER (PARTITION BY {MEASURE_LIST}, is_fraud), row_id) AS duplicate_of,
            CASE {" ".join(f"WHEN {name} IS NULL THEN '{name}'" for name in MEASURES)} END AS missing,
            CASE {" ".join(f"WHEN isinf({name}) THEN '{name}'" for name in MEASURES)} END AS infinite
        FROM history)
SELECT row_id,
    CASE WHEN duplicate_of IS NOT NULL THEN 'duplicate'
        WHEN (is_fraud IN (0, 1)) IS NOT TRUE THEN 'bad_label'
        WHEN missing IS NOT NULL THEN 'missing_value'
        WHEN infinite IS NOT NULL THEN 'infinite_value'
        WHEN amount <= -1 THEN 'bad_amount' END AS reason,
    CASE reason WHEN 'bad_label' THEN 'is_fraud' WHEN 'missing_value' THEN missing
        WHEN 'infinite_value' THEN infinite WHEN 'bad_amount' THEN 'amount' END AS column_name,
    duplicate_of
FROM checked WHERE reason IS NOT NULL"""

SPLIT_VERDICTS = f"""
WITH {DISTINCT_HISTORY},
    divided AS ({split_by_time("firsts")}),
    featured AS ({derive_features("divided", "split", "position")}),
    cells AS (SELECT split, {MISSING_FEATURE_COUNT} AS missing, {INFINITE_FEATURE_COUNT} AS infinite FROM featured)
SELECT split, count(missing) AS row_count, coalesce(sum(missing), 0)::BIGINT AS missing_cells,
    coalesce(sum(infinite), 0)::BIGINT AS infinite_cells, {QUALITY_VERDICT} AS verdict
FROM (VALUES ('train'), ('test')) AS splits(split) LEFT JOIN cells USING (split) GROUP BY split"""

TRAINING_SET = f"""
WITH {PREPARED_HISTORY} SELECT row_id, split, {", ".join(FEATURES)}, is_fraud FROM prepared"""

MERGED_TRAINING_TABLE = f"""
WITH {DISTINCT_HISTORY}, {FEATURED_UPLOADS}
SELECT * FROM (
    SELECT 'history' AS origin, * FROM history
    UNION ALL
    SELECT 'upload', row_id, {MEASURE_LIST}, is_fraud FROM uploaded WHERE is_fraud IN (0, 1))
QUALIFY row_number() OVER (PARTITION BY {MEASURE_LIST}, is_fraud ORDER BY origin, row_id) = 1"""

TIME_POSITIONS = f"""
WITH {DISTINCT_HISTORY} SELECT row_id, time_s, position, split FROM ({split_by_time("history")})"""

SPLIT_BALANCE = f"""
WITH {PREPARED_HISTORY}
SELECT split, count(*) AS row_count, count(*) FILTER (is_fraud = 0) AS negatives,
    count(*) FILTER (is_fraud = 1) AS positives, min(time_s) AS first_time, max(time_s) AS last_time,
    negatives / nullif(positives, 0) AS raw_weight,
    if(raw_weight > 100, 100, raw_weight) AS class_weight
FROM divided GROUP BY split"""

FOLD_ASSIGNMENTS = f"""
WITH {PREPARED_HISTORY},
    placed AS (
        SELECT row_id, is_fraud, is_fraud = first(is_fraud) OVER (ORDER BY position) AS leads,
            row_number() OVER (PARTITION BY is_fraud ORDER BY position) AS place
        FROM divided WHERE split = 'train'),
    sized AS (
        SELECT *, count(*) OVER () AS t, count(*) FILTER (leads) OVER () AS m,
            if(leads, ceil(m / 3), ceil(t / 3) - ceil(m / 3)) AS size_0,
            if(leads, ceil((m - 1) / 3), ceil((t - 1) / 3) - ceil((m - 1) / 3)) AS size_1
        FROM placed)
SELECT row_id, is_fraud, (place > size_0)::INTEGER + (place > size_0 + size_1)::INTEGER AS fold
FROM sized"""

FEATURE_SEPARATION = f"""
WITH {PREPARED_HISTORY},
    cells AS (
        UNPIVOT (SELECT * FROM prepared WHERE split = 'train') ON {", ".join(FEATURES)}
        INTO NAME feature VALUE probability),
    {evaluate("cells", "feature", "row_id")}
SELECT feature, roc_auc, ks_grouped
FROM unnest({list(FEATURES)}) AS features(feature) LEFT JOIN figures ON grp = feature"""
