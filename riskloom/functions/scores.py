"""Map fraud probabilities to scores, risk bands, labels and recommendations. Nulls propagate."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score range (higher is safer) and the minimum score for each category.
BEST_SCORE = 850
WORST_SCORE = 300
SCORE_SPAN = BEST_SCORE - WORST_SCORE
RISK_CATEGORIES = ("Excellent", "Very Good", "Good", "Fair", "High Risk")
CATEGORY_THRESHOLDS = (800, 740, 670, 580)

# The three decision bands in descending order of risk, and their minimum probabilities.
DECISION_THRESHOLDS = (0.8, 0.4)
RISK_LEVELS = ("High Risk", "Medium Risk", "Low Risk")
STATUSES = ("Blocked", "Review", "Safe")
RECOMMENDATIONS = (
    "Block transaction immediately",
    "Manual review required",
    "No action needed",
)

DEFAULT_THRESHOLD = 0.5
POINTS_PER_LOG_ODDS = 50
ODDS_EPSILON = 1e-10


def _bucketize(
    value: Column, thresholds: Sequence[float], labels: Sequence[str]
) -> Column:
    bucket = F.when(value.isNull(), F.lit(None))
    for threshold, label in zip(thresholds, labels):
        bucket = bucket.when(value >= threshold, label)
    return bucket.otherwise(labels[-1])


def logistic(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(-margin))


def rank_score(rank: Column, batch_size: Column) -> Column:
    """Map a 0-based rank by ascending probability linearly to a score from 850 down towards 300."""
    return (BEST_SCORE - (rank / batch_size) * SCORE_SPAN).cast("int")


def count_rows_with_min_score(batch_size: Column, min_score: int) -> Column:
    """Count the rows of a non-empty batch whose rank score is at least ``min_score``.

    The count depends only on the batch size, so no sort is needed. Floating-point error can only
    affect the last rank that qualifies in exact arithmetic, so that rank is checked explicitly.
    """
    boundary_rank = F.call_function(
        "div", batch_size * (BEST_SCORE - min_score), F.lit(SCORE_SPAN)
    )
    return boundary_rank + (rank_score(boundary_rank, batch_size) >= min_score).cast(
        "long"
    )


def risk_category(score: Column) -> Column:
    """Map a rank score to its category, from 'Excellent' down to 'High Risk'."""
    return _bucketize(score, CATEGORY_THRESHOLDS, RISK_CATEGORIES)


def prediction(probability: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Return 1 if the probability is at or above the threshold, otherwise 0."""
    return (probability >= threshold).cast("int")


def fraud_label(probability: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Return 'Fraud' if the probability is at or above the threshold, otherwise 'Safe'."""
    return _bucketize(probability, (threshold,), ("Fraud", "Safe"))


def log_odds_score(probability: Column) -> Column:
    """Compute a batch-independent score: 850 - 50 * log-odds, clipped to [300, 850]."""
    log_odds = F.log(probability / (1.0 - probability + ODDS_EPSILON) + ODDS_EPSILON)
    score = BEST_SCORE - POINTS_PER_LOG_ODDS * log_odds
    clipped = F.greatest(F.least(score, F.lit(BEST_SCORE)), F.lit(WORST_SCORE))
    return F.when(probability.isNotNull(), clipped.cast("int"))


def fraud_percent(probability: Column) -> Column:
    """Convert a probability to a percentage, rounded half to even at two decimal places."""
    return F.rint((probability * 100) * 100) / 100


def risk_level(probability: Column) -> Column:
    """Map a probability to 'High Risk', 'Medium Risk' or 'Low Risk'."""
    return _bucketize(probability, DECISION_THRESHOLDS, RISK_LEVELS)


def status(probability: Column) -> Column:
    """Map a probability to 'Blocked', 'Review' or 'Safe'."""
    return _bucketize(probability, DECISION_THRESHOLDS, STATUSES)


def recommendation(probability: Column) -> Column:
    """Return the recommended operator action for the transaction."""
    return _bucketize(probability, DECISION_THRESHOLDS, RECOMMENDATIONS)


def probability_bin(probability: Column, num_bins: int) -> Column:
    """Return the probability's equal-width bin index over [0, 1]. The last bin includes 1."""
    index = F.least(F.floor(probability * num_bins), F.lit(num_bins - 1))
    return F.when(probability.isNotNull(), index.cast("int"))


def log_loss(margin: Column, label: Column) -> Column:
    """Compute per-row log loss from the margin, so it stays finite for confident misclassifications."""
    error_margin = F.when(label == 1, -margin).otherwise(margin)
    return F.greatest(error_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(error_margin)))
