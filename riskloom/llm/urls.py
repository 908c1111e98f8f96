"""Allow or block pages by URL, applying explicit rules first and falling back to a trained classifier.

The classifier is a logistic regression on hashed character n-grams of the host and path, so it
generalises to unlisted sites. Gradients and predictions are computed in Spark SQL. The fixed-size
model is embedded in the query plan, so classification takes one scan and no shuffle.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from riskloom.functions.scores import logistic
from riskloom.functions.search import array_literal
from riskloom.llm.arrays import bind, to_code_points, slice_code_points
from riskloom.llm.optimize import minimize
from riskloom.sources.scratch import materialize, scratch_scope

ALLOW, BLOCK = "allow", "block"
URL_PARTS = r"://([^/?#]*)([^?#]*)"
NGRAM_SIZES = (3, 4, 5)

_EXAMPLES_PER_TASK = 5_000


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class UrlModel(NamedTuple):
    """A linear model where block log-odds = ``bias`` + sum(n-gram ``weights``) / sqrt(n-gram count)."""

    weights: tuple[float, ...]
    bias: float


@scratch_scope()
def train_url_model(
    labelled: DataFrame,
    max_examples: int = 100_000,
    buckets: int = 1 << 15,
    l2: float = 0.02,
    max_passes: int = 25,
) -> UrlModel:
    """Fit the classifier to at most ``max_examples`` distinct rows of (``url``, boolean ``blocked``).

    Larger inputs are sampled by hash. Rows with a null in either column are skipped. If no rows
    remain, returns an all-zero model, which blocks nothing at the default threshold.
    """
    valid_rows = (
        labelled.select("url", F.col("blocked").cast("int").alias("label"))
        .dropna()
        .distinct()
    )
    sampled = valid_rows.orderBy(F.xxhash64("url"), "url", "label").limit(max_examples)
    examples = sampled.select(
        "label",
        _hash_ngrams(*_parse_host_and_path(F.col("url")), buckets).alias("grams"),
    )
    num_examples = sampled.count()
    if not num_examples:
        return UrlModel((0.0,) * buckets, 0.0)
    num_tasks = -(-num_examples // _EXAMPLES_PER_TASK)
    examples = materialize(examples.repartition(num_tasks)).coalesce(num_tasks)

    def to_model(params: np.ndarray) -> UrlModel:
        return UrlModel(tuple(params[:-1].round(6).tolist()), float(params[-1]))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = _loss_and_gradient(examples, to_model(params))
        return loss + l2 * params @ params / 2, gradient + l2 * params

    return to_model(
        minimize(objective, np.zeros(buckets + 1), max_passes, tolerance=1e-2)
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` per (``page_id``, ``url``) row.

    The longest matching rule applies, with ties going to the first listed. If none matches, ``rule`` is
    null and the page is blocked if its probability exceeds ``threshold``. A null URL, or one without
    ``://``, has an empty host and path and is scored by the bias alone. Null ids and duplicate ids or rows
    are processed normally, extra columns are ignored, and empty input returns an empty result.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    margin = bind(
        _hash_ngrams(host, path, len(model.weights)),
        lambda ngrams: _margin(ngrams, model),
    )
    scored = pages.select("page_id", *_parse_host_and_path(F.col("url"))).withColumns(
        {
            "ruling": F.coalesce(*rule_matches, F.lit(None).cast("array<string>")),
            "block_probability": logistic(margin),
        }
    )
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored.select(
        "page_id",
        "host",
        "path",
        F.col("ruling")[0].alias("rule"),
        F.coalesce(F.col("ruling")[1], model_verdict).alias("verdict"),
        "block_probability",
    )


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, group)
        for group in (1, 2)
    )
    return F.translate(host, ascii_uppercase, ascii_lowercase).alias(
        "host"
    ), path.alias("path")


def _hash_ngrams(host: Column, path: Column, buckets: int) -> Column:
    """Return the distinct hash buckets of the host and path n-grams. Digits map to 0 to mask page numbers."""

    def hash_url_part(name: str, part: Column) -> Column:
        def hash_ngrams_of_size(code_points: Column, size: int) -> Column:
            last_start = (F.length(code_points) / 4).cast("int") - size
            starts = F.when(
                last_start >= 0, F.sequence(F.lit(0), last_start)
            ).otherwise(F.array())
            return F.transform(
                starts,
                lambda start: F.pmod(
                    F.hash(
                        F.lit(name), slice_code_points(code_points, start, F.lit(size))
                    ),
                    buckets,
                ),
            )

        padded = F.concat(
            F.lit("^"), F.translate(F.lower(part), digits, "0" * 10), F.lit("$")
        )
        return bind(
            to_code_points(padded),
            lambda code_points: F.concat(
                *(hash_ngrams_of_size(code_points, n) for n in NGRAM_SIZES)
            ),
        )

    return F.array_union(hash_url_part("host", host), hash_url_part("path", path))


def _ngram_norm(ngrams: Column) -> Column:
    return 1 / F.sqrt(F.greatest(F.size(ngrams), F.lit(1)))


def _margin(ngrams: Column, model: UrlModel) -> Column:
    weight_sum = bind(
        array_literal(model.weights, DoubleType()),
        lambda weights: F.aggregate(
            ngrams, F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
        ),
    )
    return model.bias + weight_sum * _ngram_norm(ngrams)


def _loss_and_gradient(
    examples: DataFrame, model: UrlModel
) -> tuple[float, np.ndarray]:
    """Sum the logistic loss and its gradient, treating the bias as an extra bucket present in every row."""
    bias_bucket = len(model.weights)
    ngrams, margin = F.col("grams"), F.col("margin")
    terms = examples.withColumn("margin", _margin(ngrams, model)).select(
        F.explode(F.array_append(ngrams, bias_bucket)).alias("bucket"),
        _ngram_norm(ngrams).alias("value"),
        (logistic(margin) - F.col("label")).alias("error"),
        F.expr(
            "greatest(margin, 0) + log1p(exp(-abs(margin))) - label * margin AS loss"
        ),
    )
    gradient = F.col("error") * F.when(F.col("bucket") == bias_bucket, 1.0).otherwise(
        F.col("value")
    )
    sums = np.zeros((bias_bucket + 1, 2))
    for bucket, *values in (
        terms.groupBy("bucket").agg(F.sum(gradient), F.sum("loss")).collect()
    ):
        sums[bucket] = values
    return sums[bias_bucket, 1], sums[:, 0]
