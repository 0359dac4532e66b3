"""Window functions over groups that may be too large for one task.

A standard window sorts each group in a single task. Here the caller splits each ordered group into blocks, such as
the days of a timestamp. Each block is sorted in its own task and gets the state it needs from other blocks through
a second window over one summary row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lotgauge.sources.scratch import materialize

_BLOCK_COLUMN = "_block"


class _WindowFrames:
    """Window frames that share the same partition keys and ordering."""

    def __init__(self, keys: Sequence[str], order_by: Sequence[Column]):
        window = Window.partitionBy(*keys)
        self.in_order: WindowSpec = window.orderBy(*order_by)
        self.before = self.in_order.rowsBetween(Window.unboundedPreceding, -1)
        self.whole = self.in_order.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        # Spark rescans an unbounded-following frame for every row, so use a preceding frame in reverse order instead.
        self.after = window.orderBy(
            *(column.desc() for column in order_by)
        ).rowsBetween(Window.unboundedPreceding, -1)


class Scan(NamedTuple):
    """A window function split into three stages for block-wise evaluation."""

    summarise: Callable[[Column], Column]
    """Build the aggregate that summarises a block, given the row sort key."""
    carry: Callable[[Column, _WindowFrames], Column]
    """Compute the value carried into a block from the block summaries."""
    finish: Callable[[Column, _WindowFrames], Column]
    """Compute each row's result from the carried value and the rows in its block."""


def rank() -> Scan:
    """Return a scan for each row's rank: 1 plus the number of rows that sort strictly before it."""
    return Scan(
        lambda sort_key: F.count("*"),
        lambda block_count, block_frames: _sum_or_zero(
            block_count, block_frames.before
        ),
        lambda offset, row_frames: offset + F.rank().over(row_frames.in_order),
    )


def sum_before(value: Column) -> Scan:
    """Return a scan that sums ``value`` over all preceding rows."""
    return Scan(
        lambda sort_key: F.sum(value),
        lambda block_sum, block_frames: _sum_or_zero(block_sum, block_frames.before),
        lambda offset, row_frames: offset + _sum_or_zero(value, row_frames.before),
    )


def group_sum(value: Column) -> Scan:
    """Return a scan that sums ``value`` over the whole group."""
    return Scan(
        lambda sort_key: F.sum(value),
        lambda block_sum, block_frames: F.sum(block_sum).over(block_frames.whole),
        lambda total, row_frames: total,
    )


def previous(value: Column) -> Scan:
    """Return a scan that finds the last non-null value in the preceding rows."""
    return Scan(
        lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        lambda block_last, block_frames: _nearest(block_last, block_frames.before),
        lambda carried, row_frames: F.coalesce(
            _nearest(value, row_frames.before), carried
        ),
    )


def following(value: Column) -> Scan:
    """Return a scan that finds the first non-null value in the following rows."""
    return Scan(
        lambda sort_key: F.min_by(value, F.when(value.isNotNull(), sort_key)),
        lambda block_first, block_frames: _nearest(block_first, block_frames.after),
        lambda carried, row_frames: F.coalesce(
            _nearest(value, row_frames.after), carried
        ),
    )


def scan_in_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    block: Column,
    **scans: Scan,
) -> DataFrame:
    """Add one column per scan, partitioned by ``keys`` and sorted ascending by ``order_by``.

    ``block`` must be non-decreasing in that order, and both it and the keys must be non-null. The input is
    materialized once to a scratch table that both windows read.
    """
    blocked_df = materialize(rows.withColumn(_BLOCK_COLUMN, block))
    block_keys = [*keys, _BLOCK_COLUMN]
    sort_key = F.struct(*order_by)
    block_summaries = blocked_df.groupBy(*block_keys).agg(
        *(scan.summarise(sort_key).alias(name) for name, scan in scans.items())
    )
    block_frames = _WindowFrames(keys, [F.col(_BLOCK_COLUMN)])
    row_frames = _WindowFrames(block_keys, order_by)
    carry_df = block_summaries.withColumns(
        {name: scan.carry(F.col(name), block_frames) for name, scan in scans.items()}
    )
    joined_df = blocked_df.join(carry_df, block_keys)
    return joined_df.withColumns(
        {name: scan.finish(F.col(name), row_frames) for name, scan in scans.items()}
    ).drop(_BLOCK_COLUMN)


def scan_in_ranges(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column], **scans: Scan
) -> DataFrame:
    """Run ``scan_in_blocks`` over evenly sized range partitions, for orderings with no natural blocks.

    Spark samples the input to find the range boundaries, so it should be a stored table or cheap to compute.
    """
    return scan_in_blocks(
        rows.repartitionByRange(*keys, *order_by),
        keys,
        order_by,
        F.spark_partition_id(),
        **scans,
    )


def _sum_or_zero(value: Column, frame: WindowSpec) -> Column:
    return F.coalesce(F.sum(value).over(frame), F.lit(0))


def _nearest(value: Column, frame: WindowSpec) -> Column:
    return F.last(value, ignorenulls=True).over(frame)
