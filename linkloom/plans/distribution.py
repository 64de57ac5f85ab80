"""Exact quantiles, box plots and histograms per group, for groups of any size.

Spark's ``percentile`` collects a group's distinct values in one task. Here they stay distributed
across sorted blocks, and only the few blocks that contain a target position are searched.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from linkloom.plans.ordering import BLOCK, OrderedBlocks
from linkloom.plans.skew import lookup_join

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Whiskers extend at most 1.5 * IQR; the tolerance prevents false outliers from rounding errors.
WHISKER_IQR_MULTIPLIER = 1.5
WHISKER_TOLERANCE = 1e-9


class Distribution:
    """Per-group counts of a column's non-null values, materialized once for all statistics."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], column: str):
        self._keys = list(keys)
        counts = (
            rows.where(col(column).isNotNull())
            .groupBy(*keys, col(column).alias("value"))
            .agg(F.count("*").alias("times"))
        )
        self._counts = OrderedBlocks.by_sorting(counts, keys, ["value"]).rows

    def moments(self) -> DataFrame:
        """Return the count ``n``, ``mean``, ``least`` and ``greatest`` value of each group."""
        return self._counts.groupBy(*self._keys).agg(
            *_count_and_mean(),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )

    def quantiles(self, fractions: Mapping[str, float]) -> DataFrame:
        """Return the quantiles of each group, with one column per fraction p.

        Values are linearly interpolated at the zero-based position (n - 1) * p.
        """
        keys = self._keys
        positions = {
            name: (col("n") - 1) * fraction for name, fraction in fractions.items()
        }

        def contains_position(pos: Column, size_col: str) -> Column:
            return (col("before") <= pos) & (pos < col("before") + col(size_col))

        def value_at(pos: Column) -> Column:
            return F.max(when(contains_position(pos, "times"), col("value")))

        def interpolate(pos: Column) -> Column:
            lower = value_at(floor(pos))
            upper = value_at(ceil(pos))
            return lower + (upper - lower) * (pos - floor(pos))

        window = Window.partitionBy(*keys)
        target_positions = (
            round_fn(pos) for pos in positions.values() for round_fn in (floor, ceil)
        )
        target_blocks = (
            self._counts.groupBy(*keys, BLOCK)
            .agg(F.sum("times").alias("size"))
            .withColumn(
                "before", F.sum("size").over(window.orderBy(BLOCK)) - col("size")
            )
            .withColumn("n", F.sum("size").over(window))
            .where(
                reduce(
                    or_, (contains_position(pos, "size") for pos in target_positions)
                )
            )
        )
        running_count = F.sum("times").over(
            Window.partitionBy(*keys, BLOCK).orderBy("value")
        )
        return (
            self._counts.join(target_blocks, [*keys, BLOCK])
            .withColumn("before", col("before") + running_count - col("times"))
            .groupBy(*keys, "n")
            .agg(*(interpolate(pos).alias(name) for name, pos in positions.items()))
            .drop("n")
        )

    def box_stats(self) -> DataFrame:
        """Return the count, mean, quartiles, whiskers and outlier count of each group.

        Whiskers are clamped so that they never end inside the box.
        """
        value = col("value")
        q1 = col("q1")
        q3 = col("q3")
        max_whisker_length = (q3 - q1) * WHISKER_IQR_MULTIPLIER + WHISKER_TOLERANCE
        is_outlier = (q1 - value > max_whisker_length) | (
            value - q3 > max_whisker_length
        )
        inlier = when(~is_outlier, value)
        return (
            lookup_join(self._counts, self.quantiles(QUARTILES), self._keys)
            .groupBy(*self._keys, *QUARTILES)
            .agg(
                *_count_and_mean(),
                least(q1, F.min(inlier)).alias("whisker_low"),
                greatest(q3, F.max(inlier)).alias("whisker_high"),
                F.sum(when(is_outlier, col("times")).otherwise(0)).alias("outliers"),
            )
            .select(
                *self._keys,
                "n",
                "mean",
                *QUARTILES,
                "whisker_low",
                "whisker_high",
                "outliers",
            )
        )

    def histogram(self, bins: int) -> DataFrame:
        """Return ``bins`` equal-width bins over each group's value range, as ``bin, lo, hi, n``.

        Each bin includes its lower edge, and the last one also includes its upper edge. A group
        with a constant value v spans v - 0.5 to v + 0.5.
        """
        if bins < 1:
            raise ValueError(f"a histogram needs at least one bin, got {bins}")
        value, index = col("value"), col("index")
        is_constant = col("least") == col("greatest")
        margin = when(is_constant, 0.5).otherwise(0.0)
        ranges = self.moments().select(
            *self._keys,
            is_constant.alias("constant"),
            (col("least") - margin).alias("start"),
            (col("greatest") + margin).alias("end"),
        )
        width = (col("end") - col("start")) / bins

        def bin_edge(edge_index: Column) -> Column:
            return when(edge_index >= bins, col("end")).otherwise(
                col("start") + edge_index * width
            )

        # Division can be off by one near a bin edge, so correct the index to match the reported edges.
        corrected_index = (
            when(col("constant"), bins // 2)
            .when(value < bin_edge(index), index - 1)
            .when(value >= bin_edge(index + 1), index + 1)
            .otherwise(index)
        )
        counts = (
            lookup_join(self._counts, ranges, self._keys)
            .withColumn("index", floor(try_divide(value - col("start"), width)))
            .groupBy(
                *self._keys,
                least(corrected_index, lit(bins - 1)).cast("int").alias("index"),
            )
            .agg(F.sum("times").alias("n"))
        )
        return (
            ranges.withColumn("index", explode(sequence(lit(0), lit(bins - 1))))
            .join(counts, [*self._keys, "index"], "left")
            .select(
                *self._keys,
                (index + 1).alias("bin"),
                bin_edge(index).alias("lo"),
                bin_edge(index + 1).alias("hi"),
                coalesce("n", lit(0)).alias("n"),
            )
        )


def _count_and_mean() -> tuple[Column, Column]:
    count = F.sum("times")
    return count.alias("n"), (F.sum(col("value") * col("times")) / count).alias("mean")
