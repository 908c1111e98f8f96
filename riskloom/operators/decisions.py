"""Block, review or pass decisions based on probabilities from an upstream system.

A delivery is a record with a ``row_id``, a ``probability`` and a ``scored_at`` time. Deliveries can
be duplicated, corrected, late or invalid. The latest valid one is used, and ties on ``scored_at``
are resolved conservatively by taking the highest probability.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import scores
from riskloom.functions.values import is_probability, sum_finite

PRECEDENCE_COLUMNS = ("scored_at", "fraud_probability")


def get_latest_scores(deliveries_df: DataFrame) -> DataFrame:
    """Return the latest valid score for each ``row_id``, breaking ties by highest probability."""
    return (
        deliveries_df.filter(is_probability())
        .withColumnRenamed("probability", "fraud_probability")
        .groupBy("row_id")
        .agg(F.max(F.struct(*PRECEDENCE_COLUMNS)).alias("current"))
        .select("row_id", "current.*")
    )


def with_decisions(scored_df: DataFrame) -> DataFrame:
    """Add fraud percentage, log-odds score, risk level, status and recommendation columns."""
    probability = F.col("fraud_probability")
    return scored_df.withColumns(
        {
            "fraud_percent": scores.fraud_percent(probability),
            "log_odds_score": scores.log_odds_score(probability),
            "risk_level": scores.risk_level(probability),
            "status": scores.status(probability),
            "recommendation": scores.recommendation(probability),
        }
    )


def build_transaction_decisions(
    transactions_df: DataFrame, deliveries_df: DataFrame
) -> DataFrame:
    """Add each transaction's latest probability and decision, or nulls if it has no valid score."""
    latest_scores_df = get_latest_scores(deliveries_df).drop("scored_at")
    return with_decisions(transactions_df.join(latest_scores_df, "row_id", "left"))


def aggregate_decisions(
    decisions_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count each group's rows by status and sum the amounts blocked or held for review."""
    is_blocked, needs_review, is_safe = (
        F.col("status") == name for name in scores.STATUSES
    )
    return decisions_df.groupBy(*group_cols).agg(
        F.count_if(is_blocked).alias("blocked_rows"),
        F.count_if(needs_review).alias("review_rows"),
        F.count_if(is_safe).alias("safe_rows"),
        F.count_if(F.isnull("status")).alias("unscored_rows"),
        sum_finite("amount", is_blocked).alias("blocked_amount"),
        sum_finite("amount", needs_review).alias("review_amount"),
    )


def find_reconciliation_errors(
    transactions_df: DataFrame, deliveries_df: DataFrame
) -> DataFrame:
    """Return the ids that are unknown or have missing, invalid or conflicting scores, with the reason."""
    probability = F.col("probability")

    def latest_valid(value):
        return F.max(
            F.when(is_probability(), F.struct("scored_at", value.alias("value")))
        )["value"]

    delivery_stats_df = deliveries_df.groupBy("row_id").agg(
        F.count("*").alias("deliveries"),
        latest_valid(probability).alias("highest"),
        (-latest_valid(-probability)).alias("lowest"),
    )
    error_type = (
        F.when(F.isnull("known"), "unknown_row")
        .when(F.isnull("deliveries"), "no_score")
        .when(F.isnull("highest"), "invalid_score")
        .when(F.col("highest") != F.col("lowest"), "conflict")
    )
    return (
        transactions_df.select("row_id", F.lit(True).alias("known"))
        .join(delivery_stats_df, "row_id", "full")
        .select("row_id", error_type.alias("problem"), "deliveries")
        .filter(F.isnotnull("problem"))
        .fillna(0, ["deliveries"])
    )
