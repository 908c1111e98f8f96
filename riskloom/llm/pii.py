"""Detect and mask personal data (PII), using bootstrapping to find formats that no rule covers.

Identifiers that pass a rule are the seeds. Their surrounding words form lexical patterns, and patterns
and identifiers form a bipartite graph whose sides are scored alternately (based on Snowball; Agichtein and
Gravano, 2000). A pattern is trusted if most of its matches are known identifiers of one kind. Its other
matches then become known too, are masked wherever they appear, and provide support for further patterns.

The graph is deduplicated on (pattern, identifier), so duplicate texts add no evidence. Everything runs in
Spark SQL. Texts are scanned twice: once to extract mentions and once to attach spans. Looking up
user-supplied seeds takes one more scan.

A value that follows a secret prefix or equals a supplied seed is detected in any format. Elsewhere a value
must have a candidate's format and length, so that ``token: the`` doesn't mask every "the".
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    from_code_points,
    bind,
    to_code_points,
    slice_code_points,
    prefix_scan,
)
from riskloom.llm.documents import ROW_KEY, join_decisions, row_key, text_or_empty
from riskloom.llm.pii_rules import (
    RULES,
    trim_context,
    hash_identifier,
    mention,
    extract_mentions,
    extract_ngrams,
    count_tokens,
    find_rule_spans,
)
from riskloom.operators.joins import join_lookup
from riskloom.sources.scratch import materialize


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and limits for pattern bootstrapping.

    A pattern needs ``min_support`` known identifiers of one kind, and their total confidence divided by
    (all matched identifiers + 1) must reach ``min_confidence``. ``damping`` caps a learned identifier's
    confidence relative to a seed, and ``iterations`` caps the hops from a seed; both limit semantic drift.
    """

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.6
    damping: float = 0.9


class BootstrapResult(NamedTuple):
    """Bootstrap output: each trusted ``pattern`` and known ``instance``, with ``kind`` and ``confidence``."""

    patterns: DataFrame
    instances: DataFrame


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each row of ``docs``, with spans ordered by start and then by rule.

    A span has a ``kind``, ``start`` and exclusive ``end`` character offsets, and is ``learned`` unless
    a rule found it. All rule spans are kept, even if they overlap; a learned span contained in another is
    dropped. ``seeds`` (``kind``, ``value``) supplies additional known identifiers of any kind.

    Null and empty texts have no spans. Null ids, duplicate ids and duplicate rows are processed normally,
    other columns are ignored, and empty input gives an empty result.
    """
    rule_spans = docs.select(
        "doc_id", *row_key("text"), find_rule_spans(text_or_empty()).alias("by_rules")
    )
    joined = rule_spans.join(
        _find_known_mentions(docs, seeds, settings), ROW_KEY, "left"
    )
    return joined.select(
        "doc_id", _merge_spans(F.col("by_rules"), F.col("known")).alias("spans")
    )


def mask_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return all rows and columns of ``docs``, with each PII span in ``text`` replaced by a tag like ``[EMAIL]``.

    Overlapping spans share the first span's tag. Texts without spans, including nulls, are unchanged.
    """
    joined = join_decisions(
        docs, row_key("text"), _find_known_mentions(docs, seeds, settings), "left"
    )
    text = F.col("doc.text")
    spans = _merge_spans(find_rule_spans(text), F.col("known"))
    masked = bind(
        spans,
        lambda merged: F.when(F.size(merged) > 0, _mask_spans(text, merged)).otherwise(
            text
        ),
    )
    return joined.select(F.col("doc").withField("text", masked).alias("doc")).select(
        "doc.*"
    )


def collect_mentions(docs: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
    """Materialize mentions of candidate identifiers and ``seeds``, storing hashes and contexts, not raw values."""
    mentions = docs.select(
        *row_key("text"), F.inline(extract_mentions(text_or_empty()))
    )
    return materialize(
        mentions
        if seeds is None
        else mentions.unionByName(_find_seed_mentions(docs, seeds))
    )


def bootstrap_identifiers(
    mentions: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> BootstrapResult:
    """Alternately score patterns and identifiers from ``collect_mentions`` until convergence or the iteration limit."""
    seed_instances = mentions.selectExpr("instance", "seed_kind AS kind")
    if seeds is not None:
        seed_instances = seed_instances.union(
            seeds.select(hash_identifier(F.col("value")), "kind")
        )
    seed_instances = materialize(
        _select_most_likely_kinds(
            seed_instances.dropna().withColumn("confidence", F.lit(1.0))
        )
    )
    edges = materialize(
        mentions.select("instance", F.explode("patterns").alias("pattern")).distinct()
    )

    instances = seed_instances
    instance_count = seed_instances.count()
    for _ in range(max(settings.iterations, 1)):
        patterns = materialize(_select_trusted_patterns(edges, instances, settings))
        instances = materialize(
            _select_most_likely_kinds(
                seed_instances.unionByName(_score_instances(edges, patterns, settings))
            )
        )
        previous_count = instance_count
        instance_count = instances.count()
        if instance_count == previous_count:
            break
    return BootstrapResult(patterns, instances)


def _find_seed_mentions(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Find every n-gram that matches a seed. Uses a join, so it scales to any number of seeds."""
    value = F.col("value")
    seed_hashes = materialize(
        seeds.select(
            hash_identifier(value).alias("instance"),
            count_tokens(value).alias("pieces"),
        )
    )
    ngram_sizes = {
        1,
        *(
            row.pieces
            for row in seed_hashes.select("pieces")
            .filter("pieces > 0")
            .distinct()
            .collect()
        ),
    }
    ngrams = docs.select(
        *row_key("text"),
        F.explode(extract_ngrams(text_or_empty(), sorted(ngram_sizes))).alias("match")
    )
    keys = {
        "instance": hash_identifier(F.col("match.value")),
        "place": F.xxhash64(*ROW_KEY, "match.start"),
    }
    matched = join_lookup(
        ngrams.withColumns(keys),
        seed_hashes.select("instance").distinct(),
        ["instance"],
        "place",
    )
    return matched.select(
        *ROW_KEY, F.inline(F.transform(F.array(trim_context(F.col("match"))), mention))
    )


def _select_trusted_patterns(
    edges: DataFrame, instances: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    stats_by_kind = (
        join_lookup(edges, instances, ["instance"], "pattern", "left")
        .groupBy("pattern", "kind")
        .agg(F.sum("confidence").alias("mass"), F.count("*").alias("support"))
    )
    return (
        stats_by_kind.groupBy("pattern")
        .agg(
            F.max(F.struct("mass", "kind", "support")).alias("best"),
            F.sum("support").alias("enclosed"),
        )
        .filter(F.col("best.support") >= settings.min_support)
        .selectExpr(
            "pattern", "best.kind", "round(best.mass / (enclosed + 1), 9) AS confidence"
        )
        .filter(F.col("confidence") >= settings.min_confidence)
    )


def _score_instances(
    edges: DataFrame, patterns: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Score each (identifier, kind) as the damped noisy-OR of the confidences of its trusted patterns."""
    error_probability = F.product(1 - F.col("confidence"))
    return (
        join_lookup(edges, patterns, ["pattern"], "instance")
        .groupBy("instance", "kind")
        .agg(F.round(settings.damping * (1 - error_probability), 9).alias("confidence"))
    )


def _select_most_likely_kinds(instances: DataFrame) -> DataFrame:
    best = instances.groupBy("instance").agg(
        F.max(F.struct("confidence", "kind")).alias("best")
    )
    return best.select("instance", "best.kind", "best.confidence")


def _find_known_mentions(
    docs: DataFrame, seeds: DataFrame | None, settings: BootstrapConfig
) -> DataFrame:
    """Return the spans of known identifiers for each document that mentions any."""
    mentions = collect_mentions(docs, seeds)
    spans = mentions.select(
        *ROW_KEY,
        "instance",
        "start",
        "end",
        F.xxhash64(*ROW_KEY, "start").alias("place")
    )
    known_spans = join_lookup(
        spans,
        bootstrap_identifiers(mentions, seeds, settings).instances,
        ["instance"],
        "place",
    )
    return materialize(
        known_spans.groupBy(*ROW_KEY).agg(
            F.collect_set(F.struct("start", "end", "kind")).alias("known")
        )
    )


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum end offset before each of the sorted spans, and after the last."""
    return prefix_scan(spans.end, lambda max_end, end: F.greatest(max_end, end))


def _merge_spans(rule_spans: Column, known_spans: Column) -> Column:
    """Combine all rule spans with the known mentions that end after every preceding span."""
    rule_kinds = F.lit([rule.kind for rule in RULES])

    def tag_spans(spans: Column, learned: bool) -> Column:
        return F.transform(
            F.coalesce(spans, F.array()),
            lambda span: F.struct(
                span.start.alias("start"),
                F.lit(learned).alias("learned"),
                (-span.end).alias("longest_first"),
                span.alias("span"),
            ),
        )

    def drop_contained_spans(entries: Column) -> Column:
        return bind(
            _running_max_end(entries.span),
            lambda max_ends: F.filter(
                entries,
                lambda entry, i: ~entry.learned | (entry.span.end > max_ends[i]),
            ),
        )

    def add_sort_key(entry: Column) -> Column:
        rule_idx = F.array_position(
            F.array_append(rule_kinds, entry.span.kind), entry.span.kind
        )
        return F.struct(
            entry.start,
            rule_idx,
            entry.span.withField("learned", entry.learned).alias("span"),
        )

    merged = bind(
        F.sort_array(
            F.concat(tag_spans(rule_spans, False), tag_spans(known_spans, True))
        ),
        drop_contained_spans,
    )
    return F.sort_array(F.transform(merged, add_sort_key)).span


def _mask_spans(text: Column, spans: Column) -> Column:
    def build_masked_text(code_points: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return from_code_points(slice_code_points(code_points, start, end - start))

        def build_segment(span: Column, i: Column) -> Column:
            tag = F.format_string("[%s]", F.upper(span.kind))
            return F.when(
                span.start >= max_ends[i],
                F.concat(slice_text(max_ends[i], span.start), tag),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    ends = _running_max_end(spans)
    return bind(
        to_code_points(text),
        lambda code_points: bind(
            ends, lambda max_ends: build_masked_text(code_points, max_ends)
        ),
    )
