"""Session, cache and checkpoint management for iterative algorithms."""

import itertools
import math
from collections.abc import Callable
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession

from linkloom.plans.scratch import (
    SCRATCH_CODEC,
    Metrics,
    ScratchFolder,
    materialize,
    run_with_metrics,
)
from linkloom.session import create_isolated_session

MIN_PARTITION_ROWS = 25_000
MAX_PARTITION_ROWS = 8_000_000
STEPS_PER_CHECKPOINT = 5

_LOOP_SETTINGS = {
    # AQE coalesces partitions, and checkpoints of adaptive plans lose their output partitioning.
    # Either would reshuffle the graph in every iteration.
    "spark.sql.adaptive.enabled": "false",
    # Co-partitioned, sorted tables need no shuffle, and a sort-merge join spills instead of failing.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # Lets identical iterations generate identical code, which is compiled only once.
    "spark.sql.codegen.useIdInClassName": "false",
    # A small first-level hash table only adds overhead when there are as many groups as nodes.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Join keys are never null, and inferring that constraint along a chain of joins is slow.
    "spark.sql.constraintPropagation.enabled": "false",
    # A runtime filter would compute the loop state twice, to prune edges that are never shuffled.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    # Every action produces a stored table or a metric, so its shuffle files are never reused.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

IterationStep = Callable[[DataFrame], DataFrame]


class Workspace:
    """An isolated session with a fixed partition count, plus one loop's caches and scratch tables.

    Exiting the ``with`` block releases all of them, so results must go through ``publish``.
    Cached data derives from the shared checkpoint directory and can be recomputed from there.
    """

    def __init__(self, owner: SparkSession):
        self.owner = owner
        self._folder = ScratchFolder(owner, "loop")
        self.spark = create_isolated_session(owner, _LOOP_SETTINGS)
        self._table_numbers = itertools.count()
        self._cached: list[DataFrame] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for rows in reversed(self._cached):
            rows.unpersist()
        self._folder.discard()

    @property
    def partitions(self) -> int:
        """The number of shuffle partitions in this workspace."""
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def size_for(self, rows: int, width: int = 1) -> None:
        """Set the shuffle and scan partition counts for the row count ``rows``.

        Uses as many cores as the data can keep busy, and adds partitions if they get too large.
        ``width`` is a row's memory footprint relative to an edge. Scans get at least as many
        partitions, because a split of highly compressed files holds more rows than a task can
        aggregate without spilling.
        """
        cores = self.spark.sparkContext.defaultParallelism
        usable_cores = min(cores, math.ceil(rows / MIN_PARTITION_ROWS))
        partitions = max(2, usable_cores, math.ceil(rows * width / MAX_PARTITION_ROWS))
        self.spark.conf.set("spark.sql.shuffle.partitions", partitions)
        self.spark.conf.set("spark.sql.files.minPartitionNum", max(cores, partitions))

    def lay_out(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Repartition and sort by ``keys`` to prepare for a sort-merge join on them."""
        return rows.repartition(self.partitions, *keys).sortWithinPartitions(*keys)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Cache a table that every iteration reads."""
        self._cached.append(rows.persist())
        return rows

    def store(
        self, rows: DataFrame, /, **aggregates: Column
    ) -> tuple[DataFrame, Metrics]:
        """Materialize ``rows`` from any session in this one, computing ``aggregates`` on write."""
        path = f"{self._folder.path}/{next(self._table_numbers)}"
        _, metrics = run_with_metrics(
            rows,
            lambda df: df.write.parquet(path, compression=SCRATCH_CODEC),
            aggregates,
        )
        return self.spark.read.schema(rows.schema).parquet(path), metrics

    def publish(self, rows: DataFrame) -> DataFrame:
        """Materialize a result in the ``owner`` session so that it outlives the workspace."""
        return materialize(rows, self.owner)


def repeat(step: IterationStep, state: DataFrame, iterations: int) -> DataFrame:
    """Apply ``step`` to ``state`` for the given number of ``iterations``.

    Periodic checkpoints limit recomputation after executor loss to the last few steps.
    """
    if iterations < 0:
        raise ValueError(
            f"the number of iterations cannot be negative, got {iterations}"
        )
    for iteration in range(iterations):
        if iteration and iteration % STEPS_PER_CHECKPOINT == 0:
            state = state.checkpoint()
        state = step(state)
    return state
