"""Quality filter that rejects text whose compression ratio is too low or too high for prose.

The ratio of Zstandard's output size to its input size is low for repetitive text and high for noise. It
also falls with length, so the band of acceptable ratios is a function of length. A separate band for
fixed-size chunks catches texts with low-quality sections but a normal overall ratio. Wide default bands
suit prose in any script; ``fit_bands`` narrows them using a corpus's trusted documents.

Texts are scanned once, without a shuffle. Fitting and classification need only the metrics, and fitting
collects only histograms of them, whose size is bounded regardless of the document count.
"""

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from riskloom.functions.search import array_literal
from riskloom.llm.documents import prepare_udf_text

COMPRESSION_LEVEL = 3
CHUNK_BYTES = 1024

# Limits are defined at the knots and interpolated between them. Lengths are on a log scale: log2 of bytes.
KNOTS_PER_DOUBLING = 4
KNOTS = np.arange(32 * KNOTS_PER_DOUBLING + 1) / KNOTS_PER_DOUBLING
# A document's kernel weight decays by a factor of e over this distance in log length.
SMOOTHING_BANDWIDTH = 0.5

# Heuristic rules: the symbol characters, the minimum word count, and the repetition limits.
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
REPEAT_WINDOW_WORDS = 5
MAX_REPEAT_PERCENT = 20

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SIZE_COLUMNS = ("n_bytes", "compressed_bytes")
_SPACES_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


class QualityBands(NamedTuple):
    """Ratio limits and maximum outlier chunk fraction at each of the ``KNOTS``, plus the ratio limits for chunks."""

    low: tuple[float, ...]
    high: tuple[float, ...]
    odd_share: tuple[float, ...]
    chunk_band: tuple[float, float]


def default_bands() -> QualityBands:
    """Return wide bands around the expected compression ratio of prose, about 0.36 + 5.5 / sqrt(bytes).

    The variation within a corpus's good texts is unknown, so up to 40% of chunks may be outliers.
    """
    expected = _expected_ratio(KNOTS)
    low = tuple((0.55 * expected).tolist())
    high = tuple((expected + 0.22).tolist())
    return QualityBands(
        low, high, (0.4,) * len(KNOTS), _interpolate_at_chunk_length(low, high)
    )


def measure_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_COLUMNS`` of the full text, and compressed sizes for each row of ``docs``.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` counts words in n-grams that occur more than once. Null text is treated as
    empty. Null ids, duplicate ids and duplicate rows are processed normally, other columns are
    ignored, and empty input gives an empty result. Identical texts have the same ``text_hash``.
    """
    metric_columns = (*COUNT_COLUMNS, *_SIZE_COLUMNS)
    arrow_type = pa.struct(
        [
            *((name, pa.int64()) for name in metric_columns),
            ("chunk_sizes", pa.list_(pa.int32())),
        ]
    )

    @F.arrow_udf(
        ", ".join(f"{name} bigint" for name in metric_columns)
        + ", chunk_sizes array<int>"
    )
    def measure(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(
            level=COMPRESSION_LEVEL, write_content_size=False
        ).compress

        def measure_text(text: bytes) -> tuple:
            chunk_sizes = [
                len(compress(text[start : start + CHUNK_BYTES]))
                for start in _chunk_starts(len(text))
            ]
            return (
                *compute_text_counts(text),
                len(text),
                len(compress(text)),
                chunk_sizes,
            )

        return pa.array([measure_text(text.as_py()) for text in texts], arrow_type)

    metrics_struct = measure(prepare_udf_text(docs.sparkSession))
    metrics = docs.select(
        "doc_id",
        metrics_struct.alias("measures"),
        F.xxhash64("text").alias("text_hash"),
    )
    return metrics.select("doc_id", "measures.*", "text_hash")


def compute_text_counts(text: bytes) -> tuple[int, ...]:
    """Compute the ``COUNT_COLUMNS`` values for one UTF-8 encoded text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _SPACES_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def fit_bands(
    trusted_metrics: DataFrame, tail: float = 0.002, margin: float = 0.03
) -> QualityBands:
    """Fit one smooth compression ratio band to the rows of ``trusted_metrics`` that pass the heuristic rules.

    The centre and width at each length are kernel-weighted over all documents, favouring similar lengths.
    The band excludes the fraction ``tail`` on each side, then widens by ``margin`` below and three times that
    above, where prose varies more. The widening is reapplied per doubling from the nearest trusted length.
    With n distinct texts the default bands keep a weight of 1/n, so duplicates alone can't narrow them.

    The chunk band is fitted similarly to those documents' chunks, and the maximum outlier chunk fraction
    to their observed outlier fractions.
    """
    distinct_texts = (
        trusted_metrics.filter(~_fails_heuristic_rules())
        .select("text_hash", *_SIZE_COLUMNS, "chunk_sizes")
        .distinct()
    )
    histogram = _collect_histogram(
        distinct_texts,
        _rounded_log_length(F.col("n_bytes")),
        F.round(_compression_ratio(), 3),
    )
    if not histogram.size:
        return default_bands()
    log_lengths, ratios, counts = histogram
    low, high = _fit_ratio_band(log_lengths, ratios, counts, tail, margin)

    chunked = distinct_texts.filter(F.size("chunk_sizes") > 0)
    chunk_band = _fit_chunk_band(
        chunked, _interpolate_at_chunk_length(low, high), tail, margin
    )
    return QualityBands(
        low, high, _fit_outlier_fraction(chunked, chunk_band, tail), chunk_band
    )


def classify_quality(
    metrics: DataFrame, bands: QualityBands | None = None
) -> DataFrame:
    """Classify each row of ``measure_documents``: it is ``kept`` unless it has a rejection ``reason``.

    ``base_failed`` flags rows that fail a heuristic rule, including all null and empty texts. Other rows are
    rejected if their ``ratio`` is outside the band, or if they have more outlier chunks than the bands
    allow at their length. Limits are inclusive.
    """
    low, high, max_outlier_fractions, chunk_band = bands or default_bands()
    max_outliers = F.col("n_chunks") * _interpolate_limit(
        max_outlier_fractions, _chunked_bytes()
    )
    reason = (
        F.when(F.col("n_words") < MIN_WORDS, "too_short")
        .when(F.col("base_failed"), "repeated_words")
        .when(F.col("ratio") < _interpolate_limit(low, F.col("n_bytes")), "repetitive")
        .when(
            F.col("ratio") > _interpolate_limit(high, F.col("n_bytes")),
            "incompressible",
        )
        .when(F.col("n_odd_chunks") > max_outliers, "odd_chunks")
    )
    diagnostics = {
        "ratio": _compression_ratio(),
        "n_chunks": F.size("chunk_sizes"),
        "n_odd_chunks": _count_outlier_chunks(chunk_band),
    }
    return (
        metrics.withColumns({"base_failed": _fails_heuristic_rules(), **diagnostics})
        .withColumn("reason", reason)
        .select(
            "doc_id",
            *COUNT_COLUMNS,
            "base_failed",
            F.isnull("reason").alias("kept"),
            "reason",
            *diagnostics,
        )
    )


def _compression_ratio() -> Column:
    return F.try_divide("compressed_bytes", "n_bytes")


def _count_outlier_chunks(chunk_band: tuple[float, float]) -> Column:
    return F.size(
        F.filter("chunk_sizes", lambda size: ~(size / CHUNK_BYTES).between(*chunk_band))
    )


def _chunked_bytes() -> Column:
    return F.size("chunk_sizes").cast("bigint") * CHUNK_BYTES


def _rounded_log_length(n_bytes: Column) -> Column:
    return F.round(F.log2(n_bytes) * 16) / 16


def _interpolate_at_chunk_length(*curves: tuple[float, ...]) -> tuple[float, ...]:
    return tuple(
        float(np.interp(np.log2(CHUNK_BYTES), KNOTS, limits)) for limits in curves
    )


def _expected_ratio(log_lengths: np.ndarray) -> np.ndarray:
    return 0.36 + 5.5 / np.sqrt(2**log_lengths)


def _interpolate_limit(limits: tuple[float, ...], n_bytes: Column) -> Column:
    """Linearly interpolate the limit for ``n_bytes`` between the two adjacent knots."""
    knot_limits = array_literal(limits, DoubleType())
    position = F.log2(F.greatest(n_bytes, F.lit(1))) * KNOTS_PER_DOUBLING
    knot_idx = F.floor(position).cast("int")
    return knot_limits[knot_idx] + (position - knot_idx) * (
        knot_limits[knot_idx + 1] - knot_limits[knot_idx]
    )


def _collect_histogram(df: DataFrame, *keys: Column) -> np.ndarray:
    """Collect one array per key and one of counts, sorted so that the order is independent of partitioning."""
    return np.array(sorted(df.groupBy(*keys).count().collect()), float).T


def _fit_ratio_band(
    log_lengths: np.ndarray,
    ratios: np.ndarray,
    counts: np.ndarray,
    tail: float,
    margin: float,
) -> list[tuple[float, ...]]:
    """Fit the lower and upper limits relative to the expected ratio, so that they extrapolate to any length."""

    def smooth(values: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.average(values, weights=_kernel_weights(knot, log_lengths, counts))
                for knot in KNOTS
            ]
        )

    relative_ratios = ratios / _expected_ratio(log_lengths)
    centre = smooth(relative_ratios)
    residuals = relative_ratios - np.interp(log_lengths, KNOTS, centre)
    spread = np.maximum(smooth(np.abs(residuals)), np.finfo(float).eps)
    scaled_residuals = residuals / np.interp(log_lengths, KNOTS, spread)
    margin_exponents = 1 + np.abs(KNOTS[:, None] - np.unique(log_lengths)).min(axis=1)

    band = []
    for q, margin_factor, default in zip(
        (tail, 1 - tail), (1 - margin, 1 + 3 * margin), default_bands()
    ):
        fitted = (
            _expected_ratio(KNOTS)
            * (centre + spread * _quantile(scaled_residuals, counts, q))
            * margin_factor**margin_exponents
        )
        band.append(tuple(_shrink_to_default(fitted, default, counts.sum()).tolist()))
    return band


def _fit_chunk_band(
    chunked: DataFrame, prior_band: tuple[float, float], tail: float, margin: float
) -> tuple[float, float]:
    """Fit the chunk band, shrinking it towards ``prior_band``, the band for documents one chunk long."""
    histogram = _collect_histogram(
        chunked.select(F.explode("chunk_sizes").alias("size")),
        F.col("size") / CHUNK_BYTES,
    )
    if not histogram.size:
        return prior_band
    fitted = _quantile(*histogram, tail) * (1 - margin), _quantile(
        *histogram, 1 - tail
    ) * (1 + 3 * margin)
    return tuple(_shrink_to_default(fitted, prior_band, chunked.count()).tolist())


def _fit_outlier_fraction(
    chunked: DataFrame, chunk_band: tuple[float, float], tail: float
) -> tuple[float, ...]:
    """Fit the ``1 - tail`` quantile of the outlier chunk fraction among texts of similar length.

    Long texts are more likely to contain outliers by chance, so the Poisson quantile at the overall
    outlier rate acts as a floor. The rate is Laplace-smoothed to stay positive even with no outliers.
    """
    n_chunks = F.size("chunk_sizes")
    n_outliers = _count_outlier_chunks(chunk_band)
    default = default_bands().odd_share
    histogram = _collect_histogram(
        chunked,
        _rounded_log_length(_chunked_bytes()),
        F.ceil(1000 * n_outliers / n_chunks) / 1000,
    )
    if not histogram.size:
        return default
    log_lengths, fractions, counts = histogram
    outlier_rate = chunked.agg((F.sum(n_outliers) + 1) / (F.sum(n_chunks) + 2)).first()[
        0
    ]

    def fit_at_knot(knot: float) -> float:
        chunk_count = max(2**knot / CHUNK_BYTES, 1)
        empirical_limit = chunk_count * _quantile(
            fractions, _kernel_weights(knot, log_lengths, counts), 1 - tail
        )
        # Adding 0.5 puts the limit between two counts, so interpolation error can't flip the comparison.
        return (
            max(
                empirical_limit, _poisson_quantile(outlier_rate * chunk_count, 1 - tail)
            )
            + 0.5
        ) / chunk_count

    return tuple(
        _shrink_to_default(
            [fit_at_knot(knot) for knot in KNOTS], default, counts.sum()
        ).tolist()
    )


def _poisson_quantile(mean: float, q: float) -> float:
    event_counts = np.arange(int(mean + 10 * np.sqrt(mean)) + 20)
    log_weights = event_counts * np.log(mean) - np.cumsum(
        np.log(np.maximum(event_counts, 1))
    )
    return _quantile(event_counts, np.exp(log_weights - log_weights.max()), q)


def _kernel_weights(
    knot: float, log_lengths: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    return counts * np.exp(-np.abs(log_lengths - knot) / SMOOTHING_BANDWIDTH)


def _quantile(values: np.ndarray, weights: np.ndarray, q: float) -> float:
    order = np.argsort(values)
    cumulative_weights = np.cumsum(weights[order])
    return float(
        values[order[cumulative_weights.searchsorted(q * cumulative_weights[-1])]]
    )


def _shrink_to_default(
    fitted: ArrayLike, default: ArrayLike, n_texts: float
) -> np.ndarray:
    """Shrink the fit towards the default with weight ``1 / n_texts``, since small samples understate variation."""
    return np.add(default, np.subtract(fitted, default) * (1 - 1 / n_texts))


def _fails_heuristic_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _chunk_starts(n_bytes: int) -> list[int]:
    """Return chunk offsets covering a text longer than one chunk; the last chunk overlaps to stay full size."""
    return (
        [*range(0, n_bytes - CHUNK_BYTES, CHUNK_BYTES), n_bytes - CHUNK_BYTES]
        if n_bytes > CHUNK_BYTES
        else []
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW_WORDS))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    starts = np.flatnonzero(np.fromiter(map(counts.__getitem__, ngrams), np.int32) > 1)
    return (
        int(np.minimum(np.diff(starts), REPEAT_WINDOW_WORDS).sum())
        + REPEAT_WINDOW_WORDS
    )
