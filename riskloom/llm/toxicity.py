"""Grade text toxicity with cumulative-link ordinal regression (McCullagh, 1980).

Each text is scored using one weight per word, and ascending thresholds map the score to grades:
P(grade <= j) = logistic(threshold j - score). Weights are shared across grades, which pools rare
severe examples with common mild ones and keeps the cumulative probabilities monotonic.

Spark selects the vocabulary from a bounded sample of labelled texts, and the model is fitted to their
sparse word counts on the driver. Grading scans each full text once, without a shuffle.
"""

import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.scores import logistic
from riskloom.llm.documents import prepare_udf_text
from riskloom.llm.optimize import minimize
from riskloom.sources.scratch import materialize, scratch_scope

WORD = re.compile(r"\w+")
# Counts are divided by sqrt(word count + LENGTH_PRIOR), so one word can't dominate a short text's score.
LENGTH_PRIOR = 50
MIN_WORD_TEXTS = 2
MIN_WORD_Z_SCORE = 3.0
PRIOR_PSEUDOCOUNT = 4
ABUSIVE_WORD_SHARE = 0.9


class SeverityModel(NamedTuple):
    """Word ``weights``, ascending ``grades``, and a threshold between each pair of adjacent grades."""

    weights: dict[str, float]
    grades: tuple[int, ...]
    thresholds: tuple[float, ...]


class SparseFeatures(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@scratch_scope()
def train_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    refine_into: int = 1,
    max_examples: int = 40_000,
    max_words: int = 4096,
    l2: float = 1e-3,
) -> SeverityModel:
    """Fit a model to the documents listed in ``labels`` (``doc_id``, integer ``grade``, 0 for non-toxic).

    Uses up to ``max_examples`` labelled ids, sampled by hash, and up to ``max_words`` of the words most
    associated with toxicity. To refine binary labels, set ``refine_into`` above 1: toxic examples are
    then bucketed into that many equal-frequency grades by their density of words that rarely occur in
    non-toxic texts.

    Labels with nulls or no matching document are skipped. Duplicate ids and texts count once, with their
    highest grade. Unless both toxic and non-toxic examples are present, the model always predicts grade 0.
    """
    doc_grades = (
        labels.select("doc_id", "grade")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
    )
    sampled = doc_grades.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    texts = docs.select(
        "doc_id", prepare_udf_text(docs.sparkSession).alias("text")
    ).join(F.broadcast(sampled), "doc_id")
    examples = materialize(
        texts.groupBy("text").agg(F.max("grade").cast("int").alias("grade"))
    )

    base_rate = examples.agg(_toxic_rate()).first()[0]
    if base_rate in (None, 0, 1):
        return SeverityModel({}, (0,), ())
    vocabulary = _select_toxic_words(examples, base_rate, max_words)
    features, grades = _collect_features(examples, vocabulary, max_examples)
    if refine_into > 1:
        grades = _assign_grades_by_density(features, grades > 0, refine_into)

    # Scale features by their log-odds ratios so chance associations are regularised more strongly.
    log_ratios = _log_odds_ratios(features, grades > 0, base_rate, len(vocabulary))
    scaled = features._replace(values=features.values * log_ratios[features.columns])
    distinct_grades, levels = np.unique(grades, return_inverse=True)
    weights, thresholds = fit_cumulative_link(scaled, levels, len(vocabulary), l2)
    word_weights = dict(zip(vocabulary, (weights * log_ratios).tolist()))
    return SeverityModel(
        word_weights, tuple(distinct_grades.tolist()), tuple(thresholds.tolist())
    )


def grade_toxicity(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id`` and toxicity predictions for each row of ``docs``.

    ``grade_probabilities`` is the distribution over ``model.grades``, ``expected_severity`` is its mean
    and ``grade`` its median. ``toxic_probability`` is the probability of any grade above the lowest, and
    ``toxic`` is true when it exceeds ``threshold``. Null and empty texts are scored as having no
    vocabulary words. Null ids and duplicate ids or rows are processed normally, extra columns are
    ignored, and empty input returns an empty result.
    """
    tail_probs = [
        F.lit(1.0),
        *(logistic(F.col("score") - cutpoint) for cutpoint in model.thresholds),
        F.lit(0.0),
    ]
    grade_probs = [
        p_at_least - p_above for p_at_least, p_above in zip(tail_probs, tail_probs[1:])
    ]
    median_index = sum((prob > 0.5).cast("int") for prob in tail_probs[1:])
    return docs.select("doc_id", _score(docs, model).alias("score")).select(
        "doc_id",
        sum(grade * prob for grade, prob in zip(model.grades, grade_probs)).alias(
            "expected_severity"
        ),
        F.lit(list(model.grades))[median_index].alias("grade"),
        F.array(*grade_probs).alias("grade_probabilities"),
        tail_probs[1].alias("toxic_probability"),
        (tail_probs[1] > threshold).alias("toxic"),
    )


def drop_toxic(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Drop the rows that ``grade_toxicity`` flags as toxic, preserving all columns."""
    if not model.thresholds:
        return docs
    return docs.filter(logistic(_score(docs, model) - model.thresholds[0]) <= threshold)


def fit_cumulative_link(
    features: SparseFeatures, levels: np.ndarray, num_features: int, l2: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by penalised maximum likelihood. All levels 0, 1, ... must be present."""
    rows, columns, values = features
    num_levels = levels.max() + 1

    def unpack_thresholds(params: np.ndarray) -> np.ndarray:
        # The first threshold is unconstrained; exponentiating the gaps keeps the thresholds ascending.
        return (
            params[num_features]
            + np.r_[0.0, np.exp(params[num_features + 1 :]).cumsum()]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        cutpoints = np.r_[-np.inf, unpack_thresholds(params), np.inf]
        scores = np.bincount(rows, values * weights[columns], len(levels))
        gaps = np.diff(cutpoints)[levels]
        upper_loss = np.logaddexp(0, scores - cutpoints[levels + 1])
        lower_loss = np.logaddexp(0, cutpoints[levels] - scores)
        loss = (
            np.sum(upper_loss + lower_loss - np.log(-np.expm1(-gaps)))
            + l2 * weights @ weights / 2
        )

        gap_term = np.exp(-gaps) / -np.expm1(-gaps)
        grad_upper = np.expm1(-upper_loss) - gap_term
        grad_lower = gap_term - np.expm1(-lower_loss)
        grad_weights = l2 * weights - np.bincount(
            columns, values * (grad_upper + grad_lower)[rows], num_features
        )
        grad_cutpoints = (
            np.bincount(levels, grad_upper)[:-1] + np.bincount(levels, grad_lower)[1:]
        )
        grad_threshold_params = (
            grad_cutpoints[::-1].cumsum()[::-1]
            * np.r_[1.0, np.exp(params[num_features + 1 :])]
        )
        return loss, np.r_[grad_weights, grad_threshold_params]

    params = minimize(
        objective,
        np.zeros(num_features + num_levels - 1),
        max_passes=1000,
        tolerance=1e-9,
    )
    return params[:num_features], unpack_thresholds(params)


def _tokenize(text: pa.Scalar) -> list[str]:
    return WORD.findall(text.as_py().decode(errors="replace").casefold())


def _length_norm(words: Sequence[str]) -> float:
    return (len(words) + LENGTH_PRIOR) ** -0.5


def _score(docs: DataFrame, model: SeverityModel) -> Column:
    weights = model.weights

    @F.arrow_udf("double")
    def severity_score(texts: pa.Array) -> pa.Array:
        scores = [
            sum(filter(None, map(weights.get, words))) * _length_norm(words)
            for words in map(_tokenize, texts)
        ]
        return pa.array(scores, pa.float64())

    return severity_score(prepare_udf_text(docs.sparkSession))


def _toxic_rate() -> Column:
    return F.avg((F.col("grade") > 0).cast("int"))


def _select_toxic_words(
    examples: DataFrame, base_rate: float, max_words: int
) -> list[str]:
    """Select the words whose documents have a toxic rate significantly above the base rate, ranked by z-score."""

    @F.arrow_udf("string")
    def distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            [" ".join(set(words)) for words in map(_tokenize, texts)], pa.string()
        )

    z_score = (_toxic_rate() - base_rate) * F.sqrt(
        F.count("*") / (base_rate * (1 - base_rate))
    )
    candidates = (
        examples.select(
            "grade", F.explode(F.split(distinct_words("text"), " ")).alias("word")
        )
        .groupBy("word")
        .agg(F.count("*").alias("texts"), z_score.alias("z_score"))
        .filter(
            (F.col("texts") >= MIN_WORD_TEXTS) & (F.col("z_score") >= MIN_WORD_Z_SCORE)
        )
    )
    return [
        row.word
        for row in candidates.orderBy(F.desc("z_score"), "word")
        .limit(max_words)
        .collect()
    ]


def _collect_features(
    examples: DataFrame, vocabulary: Sequence[str], max_examples: int
) -> tuple[SparseFeatures, np.ndarray]:
    word_to_index = {word: index for index, word in enumerate(vocabulary)}

    @F.arrow_udf("array<struct<column: int, value: float>>")
    def vectorize(texts: pa.Array) -> pa.Array:
        def to_sparse_entries(words: list[str]) -> list[tuple[int, float]]:
            counts = Counter(filter(word_to_index.__contains__, words))
            return [
                (word_to_index[word], count * _length_norm(words))
                for word, count in counts.items()
            ]

        entry_type = pa.struct([("column", pa.int32()), ("value", pa.float32())])
        return pa.array(
            map(to_sparse_entries, map(_tokenize, texts)), pa.list_(entry_type)
        )

    vectorized = examples.select(
        F.xxhash64("text").alias("draw"), "grade", vectorize("text").alias("cells")
    )
    table = materialize(vectorized).orderBy("draw").limit(max_examples).toArrow()
    sparse_rows = table["cells"].combine_chunks()
    columns, values = (field.to_numpy() for field in sparse_rows.flatten().flatten())
    features = SparseFeatures(
        sparse_rows.value_parent_indices().to_numpy(), columns.astype(np.intp), values
    )
    return features, table["grade"].to_numpy()


def _log_odds_ratios(
    features: SparseFeatures, is_toxic: np.ndarray, base_rate: float, num_features: int
) -> np.ndarray:
    """Compute each word's smoothed log-odds ratio of toxicity (Wang and Manning, 2012)."""
    pos_counts, neg_counts = (
        np.bincount(features.columns, mask[features.rows], num_features)
        for mask in (is_toxic, ~is_toxic)
    )
    return np.log(
        (pos_counts / base_rate + PRIOR_PSEUDOCOUNT)
        / (neg_counts / (1 - base_rate) + PRIOR_PSEUDOCOUNT)
    )


def _assign_grades_by_density(
    features: SparseFeatures, is_toxic: np.ndarray, num_grades: int
) -> np.ndarray:
    rows, columns, values = features
    is_abusive = np.bincount(
        columns, is_toxic[rows]
    ) >= ABUSIVE_WORD_SHARE * np.bincount(columns)
    density = np.bincount(rows, values * is_abusive[columns], len(is_toxic))
    cutpoints = np.quantile(density[is_toxic], np.arange(1, num_grades) / num_grades)
    return np.where(is_toxic, 1 + np.searchsorted(cutpoints, density), 0)
