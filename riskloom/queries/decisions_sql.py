"""Reference SQL for the decision queries."""

from riskloom.queries.common_sql import (
    DECISIONS,
    FEATURED_UPLOADS,
    decisions_cte,
    finite_sum,
    predict,
)

TRANSACTION_DECISIONS = f"""
WITH {FEATURED_UPLOADS}, {DECISIONS}
SELECT * EXCLUDE (scored_at) FROM uploaded LEFT JOIN decisions USING (row_id)"""

MODEL_DECISIONS = f"""
WITH RECURSIVE {FEATURED_UPLOADS}, {predict("batches")},
    {decisions_cte("(SELECT row_id, probability, NULL AS scored_at FROM batches_predictions)")}
SELECT * EXCLUDE (scored_at) FROM uploaded JOIN decisions USING (row_id)"""

DECISION_TOTALS = f"""
WITH {DECISIONS}
SELECT upload_id, count(*) FILTER (status = 'Blocked') AS blocked_rows,
    count(*) FILTER (status = 'Review') AS review_rows,
    count(*) FILTER (status = 'Safe') AS safe_rows,
    count(*) FILTER (status IS NULL) AS unscored_rows,
    {finite_sum("status = 'Blocked'")} AS blocked_amount,
    {finite_sum("status = 'Review'")} AS review_amount
FROM upload_rows LEFT JOIN decisions USING (row_id) GROUP BY upload_id"""

RECONCILIATION_ISSUES = """
WITH sent AS (SELECT row_id, count(*) AS times FROM outside_scores GROUP BY row_id),
    latest AS (
        SELECT * FROM outside_scores WHERE probability BETWEEN 0 AND 1
        QUALIFY scored_at = max(scored_at) OVER (PARTITION BY row_id)),
    variety AS (SELECT row_id, count(DISTINCT probability) AS kinds FROM latest GROUP BY row_id)
SELECT row_id,
    CASE WHEN upload_id IS NULL THEN 'unknown_row' WHEN times IS NULL THEN 'no_score'
        WHEN kinds IS NULL THEN 'invalid_score' WHEN kinds > 1 THEN 'conflict' END AS problem,
    coalesce(times, 0) AS deliveries
FROM upload_rows FULL JOIN sent USING (row_id) LEFT JOIN variety USING (row_id)
WHERE problem IS NOT NULL"""
