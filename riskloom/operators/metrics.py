"""Exact curves, AUCs, KS statistics and thresholds for labelled scores, without binning.

Inputs have a numeric score column without missing values and an ``is_fraud`` of 0 or 1. All
metrics derive from *operating points*: one per group and distinct score (``threshold``), with

- ``frauds`` and ``others``: the class counts at exactly that score,
- ``frauds_through`` and ``others_through``: the cumulative class counts at or below that score,
- ``tp`` and ``fp``: the class counts at or above that score, which the threshold would flag,
- ``all_frauds`` and ``all_others``: the group's class totals.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.scores import DEFAULT_THRESHOLD
from riskloom.functions.search import name_at
from riskloom.functions.values import to_double_array, is_labelled, is_probability
from riskloom.operators.joins import fill_missing_keys
from riskloom.operators.ordering import (
    Analytic,
    RunningSum,
    Total,
    group_size,
    row_number,
    with_ordered_columns,
)
from riskloom.sources.scratch import materialize

CONFUSION_CELLS = ("tn", "fp", "fn", "tp")


def filter_valid_labelled_scores(scores_df: DataFrame) -> DataFrame:
    """Keep the rows with a probability in [0, 1] and a label of 0 or 1."""
    return scores_df.filter(is_probability() & is_labelled())


def class_counts() -> list[Column]:
    """Return aggregates counting the rows labelled 1 (``frauds``) and 0 (``others``)."""
    return [
        F.count_if(F.col("is_fraud") == 1).alias("frauds"),
        F.count_if(F.col("is_fraud") == 0).alias("others"),
    ]


def confusion_counts(is_flagged: Column) -> list[Column]:
    """Return aggregates for the four confusion matrix counts, with 0 for an empty cell."""
    is_fraud = F.col("is_fraud") == 1
    conditions = (
        ~is_fraud & ~is_flagged,
        ~is_fraud & is_flagged,
        is_fraud & ~is_flagged,
        is_fraud & is_flagged,
    )
    return [
        F.count_if(condition).alias(name)
        for name, condition in zip(CONFUSION_CELLS, conditions)
    ]


def _cumulative_class_counts(
    positives: Column, negatives: Column
) -> dict[str, Analytic]:
    return {
        "frauds_through": RunningSum(positives),
        "others_through": RunningSum(negatives),
        "all_frauds": Total(positives),
        "all_others": Total(negatives),
    }


def _with_tp_fp_counts(points_df: DataFrame) -> DataFrame:
    return points_df.withColumns(
        {
            "tp": F.expr("all_frauds - frauds_through + frauds"),
            "fp": F.expr("all_others - others_through + others"),
        }
    )


def operating_points(
    scores_df: DataFrame, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build the operating points. Equal scores are aggregated before any shuffle."""
    counts_df = materialize(
        scores_df.groupBy(*group_cols, F.col(score_col).alias("threshold")).agg(
            *class_counts()
        )
    )
    cumulative_counts = _cumulative_class_counts(F.col("frauds"), F.col("others"))
    return _with_tp_fp_counts(
        with_ordered_columns(counts_df, ["threshold"], cumulative_counts, group_cols)
    )


def _ks_distance() -> Column:
    return F.expr(
        "abs(try_divide(frauds_through, all_frauds) - try_divide(others_through, all_others))"
    )


def _max_youden_point() -> Column:
    """Return an aggregate selecting the point with the largest positive TPR - FPR.

    Ties go to the highest threshold. The rates are cross-multiplied as decimals, since doubles
    would not detect ties reliably and 64-bit integers would overflow.
    """
    scaled_youden_j = F.expr(
        "CAST(tp AS decimal(18)) * CAST(all_others AS decimal(18))"
        " - CAST(fp AS decimal(18)) * CAST(all_frauds AS decimal(18))"
    )
    candidate = F.struct(
        scaled_youden_j.alias("lead"),
        "threshold",
        "tp",
        "fp",
        "all_frauds",
        "all_others",
    )
    return F.max(F.when((F.col("frauds") > 0) & (scaled_youden_j > 0), candidate))


def _curve_metric_aggregates() -> list[Column]:
    positives, negatives = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("frauds", "others")
    )
    has_both_classes = (positives > 0) & (negatives > 0)
    concordant_pairs = F.expr("sum(others * (tp - frauds / 2))")
    # Decimal sums are order-independent, so identical curves tie exactly regardless of partitioning.
    precision_sum = F.expr(
        "double(sum(CAST(frauds * (try_divide(tp, tp + fp)"
        " + coalesce(try_divide(tp - frauds, tp + fp - frauds - others), 1D)) / 2 AS decimal(38, 20))))"
    )
    return [
        (positives + negatives).alias("row_count"),
        positives.alias("frauds"),
        F.when(
            has_both_classes, concordant_pairs / (positives.cast("double") * negatives)
        ).alias("roc_auc"),
        F.when(has_both_classes, precision_sum / positives).alias("pr_auc"),
        F.max(F.when(F.expr("frauds + others > 0"), _ks_distance())).alias(
            "ks_grouped"
        ),
        F.coalesce(_max_youden_point()["threshold"], F.lit(math.inf)).alias(
            "threshold"
        ),
    ]


def curve_metrics(
    scores_df: DataFrame, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's ``roc_auc``, ``pr_auc``, ``ks_grouped`` and best ``threshold``.

    Tied pairs count as 0.5 in ROC-AUC. PR-AUC uses the trapezoidal rule from recall 0, precision 1.
    If a class is missing, all three metrics are null and the threshold is +Infinity, flagging no rows.
    """
    return (
        operating_points(scores_df, score_col, group_cols)
        .groupBy(*group_cols)
        .agg(*_curve_metric_aggregates())
    )


def univariate_feature_metrics(
    df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Compute ``roc_auc`` and ``ks_grouped`` for each ``feature``, using its value as the score."""
    unpivoted_df = df.select(
        "is_fraud", F.posexplode(to_double_array(feature_names)).alias("index", "value")
    )
    metrics_df = curve_metrics(unpivoted_df, "value", ["index"]).select(
        name_at(feature_names, F.col("index")).alias("feature"), "roc_auc", "ks_grouped"
    )
    return fill_missing_keys(metrics_df, "feature", feature_names)


def evaluate(
    scores_df: DataFrame,
    score_col: str,
    tiebreak_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    decision_threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute the ``curve_metrics`` columns, the confusion matrix at ``decision_threshold``, and ``ks``.

    ``ks`` compares the class CDFs after every row, including tied scores ordered by
    ``tiebreak_cols``, so it can exceed ``ks_grouped``. All metrics share one sort: the last row of
    each tie acts as the operating point, and the other rows have counts of 0.
    """
    label = F.col("is_fraud")
    selected_df = scores_df.select(
        *group_cols, F.col(score_col).alias("threshold"), *tiebreak_cols, "is_fraud"
    )
    tie_stats = {
        "_tie_number": row_number(among_ties=True),
        "_tie_size": group_size(among_ties=True),
        "_tie_frauds": Total(label, among_ties=True),
    }
    cumulative_df = with_ordered_columns(
        selected_df,
        ["threshold", *tiebreak_cols],
        _cumulative_class_counts(label, 1 - label) | tie_stats,
        group_cols,
    )
    points_df = cumulative_df.withColumns(
        {
            "frauds": F.expr("IF(_tie_number = _tie_size, _tie_frauds, 0)"),
            "others": F.expr("IF(_tie_number = _tie_size, _tie_size - _tie_frauds, 0)"),
        }
    )
    return (
        _with_tp_fp_counts(points_df)
        .groupBy(*group_cols)
        .agg(
            *_curve_metric_aggregates(),
            F.max(_ks_distance()).alias("ks"),
            *confusion_counts(F.col("threshold") >= decision_threshold),
        )
    )


def best_operating_point(scores_df: DataFrame, score_col: str) -> DataFrame:
    """Find the threshold with the largest TPR - FPR (Youden's J), with its counts and rates.

    If J is never positive, the threshold is +Infinity, which flags no rows.
    """
    best_point_df = (
        operating_points(scores_df, score_col)
        .agg(_max_youden_point().alias("best"))
        .select("best.*")
    )
    return best_point_df.selectExpr(
        "threshold",
        "tp",
        "fp",
        "tp / all_frauds AS tpr",
        "fp / all_others AS fpr",
        "tp / all_frauds - fp / all_others AS youden_j",
    ).fillna(
        {
            "threshold": math.inf,
            "tp": 0,
            "fp": 0,
            "tpr": 0.0,
            "fpr": 0.0,
            "youden_j": 0.0,
        }
    )


def best_threshold(scores_df: DataFrame, score_col: str) -> float:
    """Return the threshold from ``best_operating_point`` as a float."""
    return best_operating_point(scores_df, score_col).first().threshold


def _operating_points_with_origin(scores_df: DataFrame, score_col: str) -> DataFrame:
    """Return the operating points plus the origin at threshold +Infinity, where no rows are flagged."""
    origin_df = scores_df.agg(*class_counts()).selectExpr(
        "double('inf') AS threshold",
        "0L AS tp",
        "0L AS fp",
        "frauds AS all_frauds",
        "others AS all_others",
    )
    return (
        operating_points(scores_df, score_col)
        .select(*origin_df.columns)
        .union(origin_df)
    )


def roc_points(scores_df: DataFrame, score_col: str) -> DataFrame:
    """Compute the ROC curve: true and false positive counts and rates at every distinct score."""
    return _operating_points_with_origin(scores_df, score_col).selectExpr(
        "threshold",
        "tp",
        "fp",
        "try_divide(tp, all_frauds) AS tpr",
        "try_divide(fp, all_others) AS fpr",
    )


def precision_recall_points(scores_df: DataFrame, score_col: str) -> DataFrame:
    """Compute the precision-recall curve at every distinct score, starting at recall 0, precision 1."""
    return _operating_points_with_origin(scores_df, score_col).selectExpr(
        "threshold",
        "tp + fp AS flagged",
        "tp",
        "IF(tp + fp = 0, 1D, tp / (tp + fp)) AS precision",
        "IF(tp + fp = 0, 0D, try_divide(tp, all_frauds)) AS recall",
    )
