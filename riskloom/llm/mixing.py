"""Interleave sources so that every contiguous range of the output matches their target weights.

Each source is shuffled and split into fixed-size blocks. As in Pfair scheduling (Baruah et al.,
1996), block j of a source with weight w is released at slot floor(j / w) and due before slot
ceil((j + 1) / w), and each slot is assigned the released block with the earliest deadline. After any
number of slots, every source is less than one block away from its exact share.

The schedule repeats once every source has received its full share, so one period is precomputed and
each document's slot is derived arithmetically. No source is ever collected into a single task.
"""

import heapq
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from riskloom.errors import InputError
from riskloom.functions.search import array_literal
from riskloom.llm.documents import ROW_KEY, join_decisions, row_key, text_or_empty
from riskloom.operators.ordering import RunningSum, with_ordered_columns
from riskloom.sources.scratch import materialize

Weights = Mapping[str | None, int | float | Fraction]

BLOCK_CHARS = 8192
MAX_PERIOD = 100_000
MAX_SOURCES = 50_000
TEMPERED_WEIGHT_SCALE = 10_000
TEMPERED_EXPONENT = 0.5
MIN_MIXED_FRACTION = 1 / 3

_SOURCE_WEIGHTS_SCHEMA = "source string, parts bigint, first_part int"


def find_limiting_source_size(
    sizes: Mapping[str | None, int], exponent: float = TEMPERED_EXPONENT
) -> int:
    """Return the size of the smallest source that lasts until a tempered mix has ``MIN_MIXED_FRACTION`` of all text.

    Stopping as soon as any source is exhausted would let a single outlier row truncate a corpus of any size.
    """
    min_chars = MIN_MIXED_FRACTION * sum(sizes.values())
    exhausted_chars = 0
    remaining_weight = sum(size**exponent for size in sizes.values())
    for size in sorted(sizes.values()):
        if exhausted_chars + remaining_weight * size ** (1 - exponent) >= min_chars:
            return size
        exhausted_chars = exhausted_chars + size
        remaining_weight = remaining_weight - size**exponent
    return 0


def compute_tempered_weights(
    sizes: Mapping[str | None, int], exponent: float = TEMPERED_EXPONENT
) -> Weights:
    """Compute integer weights proportional to ``size ** exponent``: 1 keeps the original shares, 0 is uniform.

    A source smaller than ``find_limiting_source_size`` can't fill that share, so it is capped at its own size.
    """
    limiting_size = find_limiting_source_size(sizes, exponent)
    quotas = {
        source: min(size, size**exponent * limiting_size ** (1 - exponent))
        for source, size in sizes.items()
    }
    total = sum(quotas.values())
    return {
        source: max(1, round(TEMPERED_WEIGHT_SCALE * chars / total))
        for source, chars in quotas.items()
    }


def allocate_period_slots(slot_counts: Sequence[int]) -> list[list[int]]:
    """Return each source's slots in one period, given its slot count. Ties are broken by source order."""
    period = sum(slot_counts)
    slots = [[] for _ in slot_counts]
    unreleased = [(0, source) for source in range(len(slot_counts))]
    released = []
    for slot in range(period):
        while unreleased and unreleased[0][0] <= slot:
            _, source = heapq.heappop(unreleased)
            deadline = -(-(len(slots[source]) + 1) * period // slot_counts[source])
            heapq.heappush(released, (deadline, source))
        _, source = heapq.heappop(released)
        slots[source].append(slot)
        heapq.heappush(
            unreleased, (len(slots[source]) * period // slot_counts[source], source)
        )
    return slots


def schedule_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    block_chars: int = BLOCK_CHARS,
    seed: int = 0,
) -> DataFrame:
    """Assign each document (``doc_id``, ``source``, ``text``) a position in the mix.

    ``weights`` are relative shares of the character count and default to ``compute_tempered_weights``.
    A document starts at ``offset`` within its source and belongs to the ``block`` containing its first
    character; ``release``, ``deadline`` and ``slot`` refer to that block. The mix ends at the first slot whose
    source is exhausted, since the shares can't be maintained past it, and ``in_mix`` flags the documents before
    that slot. With the default weights, a source smaller than ``find_limiting_source_size`` doesn't end the
    mix: if it is exhausted early, its remaining slots stay empty and the other sources keep their ratios.

    A source without a positive weight has a ``target_share`` of 0 and no slots, and weights for sources with
    no documents are ignored. Null is treated as a regular source. Null and empty texts count as one
    character. Rows that are duplicates on all three columns are scheduled as one, with their count in
    ``copies`` and their ``chars`` summed. Other columns are ignored, and empty input gives empty output.
    Raises InputError for more than ``MAX_SOURCES`` sources or weights finer than 1 / ``MAX_PERIOD``.
    """
    return _build_schedule(docs, weights, block_chars, seed).drop(*ROW_KEY)


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    block_chars: int = BLOCK_CHARS,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that ``schedule_sources`` includes in the mix, with all columns and in schedule order.

    Each partition is a contiguous range of the schedule, roughly ``spark.sql.files.maxPartitionBytes`` in
    size, so every output file is balanced on its own.
    """
    schedule = _build_schedule(docs, weights, block_chars, seed)
    positions = materialize(
        schedule.filter("in_mix").select(*ROW_KEY, "slot", "offset")
    )
    num_slots = (positions.agg(F.max("slot")).first()[0] or 0) + 1
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    max_partition_bytes = (
        docs.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    num_partitions = min(
        num_slots, max(parallelism, -(-num_slots * block_chars // max_partition_bytes))
    )
    # Slots are equal in size, so they can be range-partitioned without a sampling pass over the text.
    return (
        join_decisions(docs, row_key("source", "text"), positions)
        .repartitionById(
            num_partitions, F.expr(f"int(slot * {num_partitions} DIV {num_slots})")
        )
        .sortWithinPartitions("slot", "offset")
        .select("doc.*")
    )


def _build_schedule(
    docs: DataFrame, weights: Weights | None, block_chars: int, seed: int
) -> DataFrame:
    char_count = F.greatest(F.length(text_or_empty()), F.lit(1))
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            F.col("source").cast("string"),
            *row_key("source", "text"),
            char_count.alias("chars"),
        )
        .groupBy("doc_id", "source", *ROW_KEY)
        .agg(F.count("*").alias("copies"), F.sum("chars").alias("chars"))
    )
    sizes = _collect_source_sizes(doc_sizes, weights)
    slot_counts = _to_integer_weights(
        compute_tempered_weights(sizes)
        if weights is None
        else {name: weights[name] for name in sizes}
    )
    period = sum(slot_counts.values())
    source_slots = allocate_period_slots(list(slot_counts.values()))
    limiting_size = find_limiting_source_size(sizes) if weights is None else 0
    limiting_sources = [
        (-(-sizes[source] // block_chars), slots)
        for source, slots in zip(slot_counts, source_slots)
        if sizes[source] >= limiting_size
    ]
    end_slot = min(
        (
            num_blocks // len(slots) * period + slots[num_blocks % len(slots)]
            for num_blocks, slots in limiting_sources
        ),
        default=0,
    )

    offsets = accumulate(slot_counts.values(), initial=0)
    weight_rows = [
        dict(source=name, parts=count, first_part=offset)
        for (name, count), offset in zip(slot_counts.items(), offsets)
    ]
    weight_lookup = docs.sparkSession.range(1, numPartitions=1).select(
        F.explode(
            array_literal(weight_rows, StructType.fromDDL(_SOURCE_WEIGHTS_SCHEMA))
        ).alias("share")
    )
    slot_in_period = array_literal(
        [slot for slots in source_slots for slot in slots], IntegerType()
    )

    with_sort_key = doc_sizes.withColumn("draw", F.xxhash64(F.lit(seed), *ROW_KEY))
    return (
        with_ordered_columns(
            with_sort_key,
            ["draw", *ROW_KEY],
            {"through": RunningSum(F.col("chars"))},
            ["source"],
        )
        .join(F.broadcast(weight_lookup), F.expr("source <=> share.source"), "left")
        .withColumn("offset", F.col("through") - F.col("chars"))
        .withColumn("block", F.expr(f"offset DIV {block_chars}"))
        .withColumn(
            "in_period",
            slot_in_period[F.expr("int(share.first_part + block % share.parts)")],
        )
        .withColumn("slot", F.expr(f"block DIV share.parts * {period} + in_period"))
        .selectExpr(
            *doc_sizes.columns,
            f"coalesce(try_divide(share.parts, {period}), 0) AS target_share",
            "offset",
            "block",
            f"block * {period} DIV share.parts AS release",
            f"((block + 1) * {period} + share.parts - 1) DIV share.parts AS deadline",
            "slot",
            f"coalesce(slot < {end_slot}, false) AS in_mix",
        )
    )


def _collect_source_sizes(
    doc_sizes: DataFrame, weights: Weights | None
) -> dict[str | None, int]:
    """Collect the total character count of each source to be mixed, ordered by source name."""
    if weights is not None:
        included_sources = [source for source, weight in weights.items() if weight > 0]
        is_included = F.array_contains(
            array_literal(included_sources, StringType()), F.col("source")
        )
        doc_sizes = doc_sizes.filter(
            is_included | (F.isnull("source") & F.lit(None in included_sources))
        )
    sizes = (
        doc_sizes.groupBy("source")
        .agg(F.sum("chars"))
        .orderBy("source")
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise InputError(
            f"There are more than {MAX_SOURCES} sources; group them before mixing"
        )
    return dict(sizes)


def _to_integer_weights(weights: Weights) -> dict[str | None, int]:
    """Convert weights to the smallest integers with the same ratios. Decimals are parsed exactly: 0.3 is 3/10."""
    total = sum(Fraction(str(weight)) for weight in weights.values())
    shares = {
        source: Fraction(str(weight)) / total for source, weight in weights.items()
    }
    period = math.lcm(*(share.denominator for share in shares.values()))
    if period > MAX_PERIOD:
        raise InputError(
            f"These weights repeat only after {period} blocks; round them to fewer digits"
        )
    return {source: int(share * period) for source, share in shares.items()}
