"""Arcs partitioned by destination, for aggregations that gain little from a map-side combine.

Nodes are hash-partitioned, and each partition holds its nodes' incoming arcs. A node's state is
sent once to every partition that needs it. Grouping by destination then needs no further shuffle.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, explode, sort_array

from linkloom.functions.hashing import hash_bucket
from linkloom.plans.skew import HotKeys
from linkloom.plans.workspace import Workspace

PARTITION_COLUMN = "_part"
MAX_ARCS_PER_PARTITION = 4_000_000


class Neighbourhoods:
    """Cached, partitioned ``src, dst`` arcs, where ``size`` is the arc count.

    Arcs into ``hubs`` are partitioned by source instead of destination to avoid skew.
    """

    def __init__(self, workspace: Workspace, arcs: DataFrame, size: int, hubs: HotKeys):
        self._parts = max(
            workspace.partitions, math.ceil(size / MAX_ARCS_PER_PARTITION)
        )

        def partition_and_cache(rows: DataFrame, node_col: str) -> DataFrame:
            return workspace.keep(
                self._lay_out(
                    rows.withColumn(PARTITION_COLUMN, self._part_of(node_col)), "src"
                )
            )

        self._ordinary = partition_and_cache(arcs.where(~hubs.holds(["dst"])), "dst")
        self._into_hubs = (
            partition_and_cache(arcs.where(hubs.holds(["dst"])), "src")
            if hubs
            else None
        )
        all_arcs = self._ordinary.union(self._into_hubs) if hubs else self._ordinary
        routes = all_arcs.groupBy(col("src").alias("id")).agg(
            collect_set(PARTITION_COLUMN).alias("parts")
        )
        routes = routes.withColumn("parts", sort_array("parts"))
        self._routes = workspace.keep(routes.sortWithinPartitions("id"))

    def addressed(self, state: DataFrame) -> DataFrame:
        """Join the ``state`` of each source ``id`` with its target partitions, ``parts``."""
        return state.join(self._routes, "id")

    def placed(self, state: DataFrame) -> DataFrame:
        """Add ``PARTITION_COLUMN`` from ``id`` and co-partition ``state`` for joins in ``gather``."""
        return self._lay_out(
            state.withColumn(PARTITION_COLUMN, self._part_of("id")), "id"
        )

    def gather(
        self, routed_state: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Join each arc with its source's state and apply ``aggregate`` to the result.

        ``routed_state`` is the output of ``addressed``. The joined rows also have the destination's
        ``PARTITION_COLUMN`` and ``id``, which all grouping, window and join keys should include.
        """
        value_cols = routed_state.drop("id", "parts").columns
        # Sort so that equal values are adjacent and compress well in the shuffle.
        replicas = routed_state.sortWithinPartitions(*value_cols).select(
            explode("parts").alias(PARTITION_COLUMN),
            col("id").alias("src"),
            *value_cols,
        )
        replicas = self._lay_out(replicas, "src")

        def join_source_state(arcs: DataFrame) -> DataFrame:
            return arcs.join(replicas, [PARTITION_COLUMN, "src"]).withColumn(
                "id", col("dst")
            )

        aggregated = aggregate(join_source_state(self._ordinary))
        if self._into_hubs is None:
            return aggregated
        hub_messages = join_source_state(self._into_hubs).withColumn(
            PARTITION_COLUMN, self._part_of("id")
        )
        return aggregated.unionByName(aggregate(hub_messages))

    def _part_of(self, node_col: str) -> Column:
        return hash_bucket(self._parts, node_col).cast("int")

    def _lay_out(self, rows: DataFrame, sort_key: str) -> DataFrame:
        return rows.repartitionById(self._parts, PARTITION_COLUMN).sortWithinPartitions(
            PARTITION_COLUMN, sort_key
        )
