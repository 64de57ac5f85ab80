"""Top-k, row numbering and running aggregates for groups of any size.

A plain window processes each group in a single task. Here a group is split into consecutive blocks
that are processed independently, and only one summary row per block is sorted across the group.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from linkloom.plans.scratch import materialize, pin_partitions
from linkloom.plans.skew import lookup_join

BLOCK = "_block"
BORROWED = "_borrowed"
SEQUENCE = "_sequence"
ROWS_PER_BLOCK = 16_384

# Summaries have one row per file split or block, so broadcasting them is far cheaper than a shuffle.
_MAX_SUMMARY_BYTES = 256 << 20

SortKeys = Sequence[Column | str]

# Takes rows in scan order, their grouping columns and their position column. It may drop rows,
# but must keep the first and last row of every run of consecutive positions.
Prefilter = Callable[[DataFrame, Sequence[str], str], DataFrame]


def take_top_k(
    rows: DataFrame, order: SortKeys, k: int, name: str = "position"
) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1. Each task emits only its local top ``k``."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(k).select(row_number.alias(name), "*")


def take_top_k_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortKeys,
    k: int,
    name: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1.

    Spark pushes the limit below the shuffle, so each task emits at most ``k`` rows per group.
    That optimization does not apply to a large ``k``, in which case rows are numbered in blocks.
    """
    if k <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        numbered = rows.withColumn(name, row_number)
    else:
        numbered = number_rows(rows, order, name, keys)
    return numbered.where(col(name) <= k).withColumn(name, col(name).cast("int"))


def number_rows(
    rows: DataFrame, order: SortKeys, name: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Number rows consecutively from 1, globally or per group, using one distributed sort."""
    blocks = _sort_into_blocks(rows, keys, order)
    offsets = _compute_block_offsets(blocks, keys)
    joined = (
        blocks.join(offsets, [*keys, BLOCK])
        if keys
        else lookup_join(blocks, offsets, [BLOCK])
    )
    return _apply_block_offsets(joined, name)


def number_scanned_rows(
    scan: DataFrame,
    split_key: Column,
    name: str,
    keys: Sequence[str] = (),
    thin: Prefilter | None = None,
    reader: SparkSession | None = None,
) -> DataFrame:
    """Number the rows of a file scan in file order; ``split_key`` orders the file splits.

    Counting each split's rows takes an extra scan. With a ``thin`` prefilter, the files are scanned
    only once, and the filtered rows are materialized and read back, using ``reader`` if given.
    """
    indexed = scan.withColumns(
        {BLOCK: split_key, SEQUENCE: monotonically_increasing_id()}
    )
    rows = (
        materialize(thin(indexed, [*keys, BLOCK], SEQUENCE), reader)
        if thin
        else pin_partitions(indexed)
    )
    offsets = _compute_block_offsets(rows, keys)
    joined = lookup_join(
        rows, offsets, [*keys, BLOCK], broadcast_bytes=_MAX_SUMMARY_BYTES
    )
    return _apply_block_offsets(joined, name)


@dataclass(frozen=True)
class OrderedBlocks:
    """Grouped rows split into bounded blocks by ``position``, a number unique within each group."""

    rows: DataFrame
    keys: Sequence[str]
    position: str

    @classmethod
    def by_sorting(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Self:
        """Build blocks with a distributed sort, which works for any value distribution."""
        return cls(_sort_into_blocks(rows, keys, order), keys, SEQUENCE)

    @classmethod
    def by_position(cls, rows: DataFrame, keys: Sequence[str], position: str) -> Self:
        """Build blocks from an existing ``position``, such as a line number, without a shuffle."""
        return cls(rows.withColumn(BLOCK, _block_of(position)), keys, position)

    @property
    def in_order(self) -> WindowSpec:
        """The window over the current row's block, ordered by position."""
        return Window.partitionBy(*self.keys, BLOCK).orderBy(self.position)

    @property
    def so_far(self) -> WindowSpec:
        """The cumulative window from the start of the block to the current row."""
        return self.in_order.rowsBetween(Window.unboundedPreceding, 0)

    def with_predecessor(self, condition: Column) -> DataFrame:
        """Add to each block a ``BORROWED`` copy of the last preceding row matching ``condition``.

        A window over one block then has all the context it needs from earlier blocks. Only
        positions are propagated between blocks; the few rows they refer to are joined afterwards.
        """
        position = self.position
        predecessor_positions = (
            self.rows.groupBy(*self.keys, BLOCK)
            .agg(F.max(when(condition, col(position))).alias(position))
            .withColumn(
                position,
                F.max(position).over(_cumulative_window(self.keys, [BLOCK], -1)),
            )
            .dropna(subset=position)
        )
        join_keys = [*self.keys, position]
        predecessors = lookup_join(
            self.rows.drop(BLOCK),
            predecessor_positions,
            join_keys,
            broadcast_bytes=_MAX_SUMMARY_BYTES,
        )
        original_rows = self.rows.withColumn(BORROWED, lit(False))
        return original_rows.unionByName(predecessors.withColumn(BORROWED, lit(True)))

    def numbered(self, name: str) -> DataFrame:
        """Return the rows numbered from 1 within each group."""
        sizes = self.rows.groupBy(*self.keys, BLOCK).agg(count("*").alias("_shift"))
        offset = F.sum("_shift").over(_cumulative_window(self.keys, [BLOCK], 0)) - col(
            "_shift"
        )
        joined = self.rows.join(sizes.withColumn("_shift", offset), [*self.keys, BLOCK])
        return _apply_block_offsets(
            joined.withColumn(SEQUENCE, F.row_number().over(self.so_far)), name
        )


def _sort_into_blocks(
    rows: DataFrame, keys: Sequence[str], order: SortKeys
) -> DataFrame:
    sorted_rows = rows.sort(*keys, *order).withColumn(
        SEQUENCE, monotonically_increasing_id()
    )
    return materialize(sorted_rows).withColumn(BLOCK, _block_of(SEQUENCE))


def _block_of(position: str) -> Column:
    return expr(f"{position} div {ROWS_PER_BLOCK}")


def _compute_block_offsets(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the offsets that turn ``SEQUENCE``, consecutive within a block, into row numbers."""
    sizes = blocks.groupBy(*keys, BLOCK).agg(
        (F.max(SEQUENCE) - F.min(SEQUENCE) + 1).alias("size"),
        F.max(SEQUENCE).alias("last"),
    )
    offset = F.sum("size").over(_cumulative_window(keys, [BLOCK], 0)) - col("last")
    return sizes.select(*keys, BLOCK, offset.alias("_shift"))


def _apply_block_offsets(rows: DataFrame, name: str) -> DataFrame:
    return rows.withColumn(name, col(SEQUENCE) + col("_shift")).drop(
        BLOCK, SEQUENCE, "_shift"
    )


def _cumulative_window(keys: Sequence[str], order: SortKeys, last: int) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, last)
    )
