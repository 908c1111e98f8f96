"""Array and string expressions that run in near-linear time on very long texts."""

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK = 256


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, avoiding re-evaluation at each use inside a lambda."""
    return F.transform(F.array(value), func)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the n + 1 prefix aggregates of n integers, where entry i combines the first i values.

    Appending to an array copies it, so the scan runs in small blocks, each seeded with the aggregate
    of the preceding blocks. ``combine`` must be associative, with 0 as its identity.
    """

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, item: F.concat(
                acc, F.array(combine(F.element_at(acc, -1), item))
            ),
        )

    def split_into_blocks(items: Column) -> Column:
        offsets = F.sequence(F.lit(0), F.size(items), F.lit(_SCAN_BLOCK))
        return F.transform(
            offsets, lambda offset: F.slice(items, offset + 1, _SCAN_BLOCK)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), combine)
        )
        prefixes = F.slice(scan(totals, F.lit(0)), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                prefixes,
                lambda block, prefix: F.slice(scan(block, prefix), 1, _SCAN_BLOCK),
            )
        )

    return bind(bind(values, split_into_blocks), scan_blocks)


def to_code_points(text: Column) -> Column:
    """Encode text as fixed-width UTF-32 so it can be sliced without scanning from the start."""
    return F.encode(text, "UTF-32")


def slice_code_points(code_points: Column, start: Column, length: Column) -> Column:
    """Slice ``length`` characters from ``to_code_points`` output, beginning at the 0-based ``start``."""
    return F.substring(code_points, start * 4 + 1, length * 4)


def from_code_points(code_points: Column) -> Column:
    """Decode ``to_code_points`` output. A byte-order mark is prepended because decoding strips a leading one."""
    return F.decode(F.concat(F.lit(BOM_UTF32_BE), code_points), "UTF-32")
