"""Drift of each batch's probability distribution relative to a baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ordering import RunningSum, Total, with_ordered_columns
from riskloom.sources.scratch import materialize

_BELOW, _BASELINE, _THROUGH = 0, 1, 2


def compute_baseline_drift(
    scored_df: DataFrame, baseline_df: DataFrame, batch_col: str
) -> DataFrame:
    """Compute each batch's size, mean probability and exact two-sample KS statistic vs. the baseline.

    The CDF distance peaks at or just below one of the batch's values, so each distinct value yields
    two probe rows holding the batch's empirical CDF just below and at that value. Probes are sorted
    together with the baseline, and a running count gives the baseline CDF at each probe. This avoids
    joining batches to baseline rows, so the cost scales with the sum of their sizes.
    """
    value = F.col("fraud_probability").alias("value")
    counts_df = materialize(
        scored_df.groupBy(batch_col, value).agg(F.count("*").alias("ties"))
    )
    cumulative_df = with_ordered_columns(
        counts_df,
        ["value"],
        {"through": RunningSum(F.col("ties")), "size": Total(F.col("ties"))},
        [batch_col],
    )
    probes_df = cumulative_df.selectExpr(
        batch_col,
        "value",
        f"stack(2, {_BELOW}, (through - ties) / size, 0L, {_THROUGH}, through / size, ties)"
        " AS (side, share, ties)",
    )
    baseline_counts_df = baseline_df.groupBy(value).agg(
        F.lit(_BASELINE).alias("side"), F.count("*").alias("step")
    )
    combined_df = materialize(
        probes_df.unionByName(baseline_counts_df, allowMissingColumns=True).fillna(
            0, ["step"]
        )
    )
    cdf_df = with_ordered_columns(
        combined_df,
        ["value", "side", batch_col],
        {"passed": RunningSum(F.col("step")), "baseline_size": Total(F.col("step"))},
    )
    return (
        cdf_df.filter(F.col("side") != _BASELINE)
        .groupBy(batch_col)
        .agg(
            F.expr("sum(ties) AS row_count"),
            F.expr("sum(ties * value) / sum(ties) AS mean_probability"),
            F.expr("max(abs(share - try_divide(passed, baseline_size))) AS ks_gap"),
        )
    )
