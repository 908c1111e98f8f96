"""Exact row numbers, running sums and lags that never put a whole group in one task.

A plain window sends each group, or the whole table if there are no groups, to a single task. Here
the rows are instead range-partitioned into similarly sized slices by the full sort key (group,
order), using sampled boundaries. Windows run within each slice, and a small carry table supplies
the aggregates from preceding slices. A group can only span slices at a boundary, so the carry
table has at most two rows per slice, regardless of group count or skew.

Sampling affects only partition balance, never results. The input is scanned several times, mostly
for its key columns alone: pass a materialized table or a cheap view of one. Keys sort ascending,
with null first and NaN last. They must uniquely identify a row, and if there is only one order
column it must be non-null.
"""

import math
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.functions.search import array_literal, key_at, with_bucket_index
from riskloom.functions.values import hash_fraction

ROWS_PER_TASK_SETTING = "spark.riskloom.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 2_000_000
MIN_ROWS_PER_TASK = 500
MAX_SLICES = 65_536
SAMPLED_KEYS_PER_SLICE = 100
MAX_SAMPLED_KEYS = 1_000_000
SAMPLE_SEED = 0
MAX_SKEW_FACTOR = 2

_SLICE = "_slice"


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the target task count: one per core, unless tasks would be too small or too large."""
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_ROWS_PER_TASK
    )
    return min(max(2, parallelism, math.ceil(row_count / rows_per_task)), MAX_SLICES)


def repartition_if_skewed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a materialized table by ``keys`` if skewed, to avoid stragglers in expensive per-row work."""
    partition_sizes = df.groupBy(F.spark_partition_id()).count()
    row_count, max_size = (
        partition_sizes.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    num_tasks = task_count(df.sparkSession, row_count)
    return (
        df.repartition(num_tasks, *keys)
        if max_size * num_tasks > MAX_SKEW_FACTOR * row_count
        else df
    )


def _spark_sort_key(key: tuple) -> list[tuple]:
    """Return a Python sort key that orders values as Spark does: null first and NaN last."""
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in key
    ]


class _SlicedTable:
    """A table whose rows are tagged with a slice (range partition) id, non-decreasing in key order."""

    def __init__(self, df: DataFrame, keys: Sequence[str], row_count: int):
        keys_df = df.select(*keys)
        target_slices = task_count(df.sparkSession, row_count)
        sample_size = min(target_slices * SAMPLED_KEYS_PER_SLICE, MAX_SAMPLED_KEYS)
        fraction = min(1.0, sample_size / max(row_count, 1))
        sample_df = keys_df.filter(hash_fraction(SAMPLE_SEED, *keys) < fraction)
        sample = sorted(sample_df.collect(), key=_spark_sort_key)

        self.count = max(1, min(target_slices, len(sample)))
        self.key_type = keys_df.schema
        self.boundaries = [
            sample[index * len(sample) // self.count] for index in range(1, self.count)
        ]
        self.rows = with_bucket_index(df, _SLICE, keys, self.boundaries)

    def shuffled(self) -> DataFrame:
        """Repartition the rows so that partition i holds slice i."""
        return self.rows.repartitionById(self.count, _SLICE)

    def rows_of_cut_groups(self, group_by: Sequence[str]) -> DataFrame:
        """Filter to the groups that contain a slice boundary; only these can span multiple slices."""
        if not group_by:
            return self.rows

        def in_boundary_group(boundary_index: Column) -> Column:
            values = key_at(
                self.boundaries, self.key_type[: len(group_by)], boundary_index
            )
            return reduce(
                and_,
                (
                    F.col(name).eqNullSafe(value)
                    for name, value in zip(group_by, values)
                ),
            )

        return self.rows.filter(
            in_boundary_group(F.col(_SLICE) - 1) | in_boundary_group(F.col(_SLICE))
        )


def repartition_by_key_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by ascending ``keys``. Unlike ``repartitionByRange``, this samples only the key columns."""
    return _SlicedTable(df, keys, df.count()).shuffled().drop(_SLICE)


@dataclass(frozen=True, eq=False)
class RunningSum:
    """The cumulative sum of a non-null value within a group, including the current row.

    With ``among_ties`` the first order column is added to the grouping key.
    """

    value: Column
    among_ties: bool = False

    def per_slice(self, order_by: Sequence[str]) -> Column:
        return F.sum(self.value)

    def across_slices(self, partial_agg: Column, window: WindowSpec) -> Column:
        return F.sum(partial_agg).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def inside_slice(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(window.rowsBetween(Window.unboundedPreceding, 0))

    def combine(self, local: Column, carry: Column) -> Column:
        return local + F.coalesce(carry, F.lit(0))


@dataclass(frozen=True, eq=False)
class Total:
    """The sum of a value over the whole group, or with ``among_ties`` over the row's ties."""

    value: Column
    among_ties: bool = False

    def per_slice(self, order_by: Sequence[str]) -> Column:
        return F.sum(self.value)

    def across_slices(self, partial_agg: Column, window: WindowSpec) -> Column:
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(partial_agg).over(unbounded_window)

    def inside_slice(self, window: WindowSpec) -> Column:
        return self.across_slices(self.value, window)

    def combine(self, local: Column, carry: Column) -> Column:
        return F.coalesce(carry, local)


@dataclass(frozen=True, eq=False)
class Previous:
    """A column lagged by one row within its group; null for the group's first row."""

    name: str
    among_ties: bool = False

    def per_slice(self, order_by: Sequence[str]) -> Column:
        # max and single-column max_by use a fixed-width buffer, which avoids a sort-based aggregate.
        if self.name == order_by[0]:
            return F.struct(F.max(self.name).alias("value"))
        key = F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
        return F.struct(F.max_by(self.name, key).alias("value"))

    def across_slices(self, partial_agg: Column, window: WindowSpec) -> Column:
        return F.lag(partial_agg).over(window)

    def inside_slice(self, window: WindowSpec) -> Column:
        # The struct distinguishes "no previous row in this slice" from "the previous value is null".
        return F.lag(F.struct(F.col(self.name).alias("value"))).over(window)

    def combine(self, local: Column, carry: Column) -> Column:
        return F.coalesce(local, carry)["value"]


# Each analytic defines a partial aggregate per group and slice, how to carry those aggregates
# across slices, a local window expression, and how to combine the local and carried values.
Analytic = RunningSum | Total | Previous


def row_number(among_ties: bool = False) -> RunningSum:
    """Return an analytic for the 1-based row number within a group, as a 64-bit integer."""
    return RunningSum(F.lit(1), among_ties)


def group_size(among_ties: bool = False) -> Total:
    """Return an analytic for the number of rows in a group."""
    return Total(F.lit(1), among_ties)


def with_ordered_columns(
    df: DataFrame,
    order_by: Sequence[str],
    analytics: dict[str, Analytic],
    partition_by: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Add ``analytics`` as if over a window partitioned by ``partition_by`` and ordered by ``order_by``.

    The rows are shuffled and sorted once, into similarly sized partitions. Pass ``row_count``, if
    known, to save a scan.
    """
    slices = _SlicedTable(df, [*partition_by, *order_by], row_count or df.count())
    result = slices.shuffled()
    for among_ties in (0, 1):
        selected = {
            name: analytic
            for name, analytic in analytics.items()
            if analytic.among_ties == among_ties
        }
        if selected:
            group_by = [*partition_by, *order_by[:among_ties]]
            result = _add_analytics(
                result, slices, group_by, order_by[among_ties:], selected
            )
    return result.drop(_SLICE)


def _add_analytics(
    df: DataFrame,
    slices: _SlicedTable,
    group_by: Sequence[str],
    order_by: Sequence[str],
    analytics: dict[str, Analytic],
) -> DataFrame:
    partition_keys = [_SLICE, *group_by]
    partial_aggs = [
        analytic.per_slice(order_by).alias(name) for name, analytic in analytics.items()
    ]
    partials_df = (
        slices.rows_of_cut_groups(group_by)
        .groupBy(*partition_keys)
        .agg(*partial_aggs, F.max(F.lit(0)).alias("_only_group"))
    )
    # There are at most 2 * MAX_SLICES aggregate rows, which bounds this window and the broadcast below.
    # Without groups a single partition is intended; the constant key avoids Spark's warning about it.
    carry_window = Window.partitionBy(*(group_by or ["_only_group"])).orderBy(_SLICE)
    carry_df = partials_df.select(
        *(F.col(name).alias(f"_carry_{name}") for name in partition_keys),
        *(
            analytic.across_slices(F.col(name), carry_window).alias(f"_carry_{name}")
            for name, analytic in analytics.items()
        ),
    )
    local_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_carry_{name}")) for name in partition_keys
    ]
    combined_columns = {
        name: analytic.combine(F.col(name), F.col(f"_carry_{name}"))
        for name, analytic in analytics.items()
    }
    return (
        df.withColumns(
            {
                name: analytic.inside_slice(local_window)
                for name, analytic in analytics.items()
            }
        )
        .join(F.broadcast(carry_df), join_condition, "left")
        .withColumns(combined_columns)
        .drop(*carry_df.columns)
    )


def left_join_sorted(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Left-join on a key that is unique in both tables, and return the rows sorted by that key.

    A join followed by a sort would shuffle twice. Here both tables are shuffled once into the same
    slices, which co-locates matching rows. The slices are balanced over both tables, so even a
    large number of unmatched right rows does not cause skew.
    """
    right_columns = [name for name in right_df.columns if name != key]
    union_df = left_df.withColumn("_own", F.lit(True)).unionByName(
        right_df, allowMissingColumns=True
    )
    partitioned_df = _SlicedTable(union_df, [key], union_df.count()).shuffled()
    key_window = Window.partitionBy(_SLICE, key)
    return (
        partitioned_df.withColumns(
            {name: F.max(name).over(key_window) for name in right_columns}
        )
        .filter("_own")
        .sortWithinPartitions(_SLICE, key)
        .drop(_SLICE, "_own")
    )


def segment_number(
    df: DataFrame,
    order_by: Sequence[str],
    get_starts: Callable[[int], Sequence[int]],
    row_count: int | None = None,
) -> Column:
    """Return each row's segment index, splitting at exact positions without a full sort or shuffle.

    ``get_starts`` maps the row count to the 0-based positions at which segments 1, 2, ... begin.
    Rows are counted per slice, and only slices containing a split point are sorted to find its key.
    The result compares a row's key with those few boundary keys, so it is as cheap as a filter.
    """
    row_count = row_count or df.count()
    positions = [position for position in get_starts(row_count) if position < row_count]
    if not positions:
        return F.lit(0)
    slices = _SlicedTable(df, order_by, row_count)
    slice_sizes = dict(slices.rows.groupBy(_SLICE).count().collect())
    offsets = [
        0,
        *accumulate(slice_sizes.get(slice_id, 0) for slice_id in range(slices.count)),
    ]
    boundary_slices = {bisect_right(offsets, position) - 1 for position in positions}

    offset_map = F.create_map(
        *(
            F.lit(value).cast("long")
            for slice_id in boundary_slices
            for value in (slice_id, offsets[slice_id])
        )
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(_SLICE).orderBy(*order_by)
    )
    keys_by_position = dict(
        slices.rows.filter(F.col(_SLICE).isin(*boundary_slices))
        .select(
            (offset_map[F.col(_SLICE)] + local_row_number - 1).alias("position"),
            F.struct(*order_by),
        )
        .filter(F.col("position").isin(*positions))
        .collect()
    )
    boundaries = array_literal(
        [keys_by_position[position].asDict() for position in positions], slices.key_type
    )
    key = F.struct(*order_by)
    return sum(
        (key >= boundaries[index]).cast("int") for index in range(len(positions))
    )
