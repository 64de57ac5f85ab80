"""PageRank with a fixed number of iterations, in two interchangeable strategies.

Ranks start at 1. An iteration sets every rank to ``1 - damping`` plus ``damping`` times the sum,
over the page's in-edges, of the source's rank divided by its out-degree. Ranks are not normalised:
the rank of dangling nodes is not redistributed, so ranks sum to at most the number of pages.

``pagerank`` leaves partitioning to Spark. ``pagerank_copartitioned`` partitions the graph once and
shuffles only partial sums; the jobs use it by default.
"""

import time
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from linkloom.functions.hashing import hash_bucket
from linkloom.functions.numbers import is_finite
from linkloom.functions.ranks import (
    DAMPING,
    INITIAL_RANK,
    ITERATIONS,
    rank_sort_keys,
    apply_damping,
)
from linkloom.operators.edges import compute_node_degrees
from linkloom.operators.graph import Graph, open_graph, receiver
from linkloom.plans.ordering import take_top_k
from linkloom.plans.scratch import materialize, ensure_checkpointed
from linkloom.plans.skew import HotKeys
from linkloom.plans.workspace import IterationStep, repeat
from linkloom.session import create_isolated_session

# Adjacency lists are split into chunks of roughly this many targets at most.
TARGETS_PER_LIST = 1000

# Memory per edge, as a multiple of the edge size: a task may hold a partial sum for each edge.
RANKING_WIDTH = 4

_PLANNED_SETTINGS = {
    # Upstream shuffle files are no longer needed once the ranks are materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Both join sides grow with the graph; a broadcast would go through the driver every iteration.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def sanitize_rank(rank: str = "rank") -> Column:
    """Replace a null or non-finite rank with the initial rank."""
    return when(is_finite(rank), col(rank)).otherwise(INITIAL_RANK)


def init_ranks(nodes: DataFrame, previous_ranks: DataFrame | None = None) -> DataFrame:
    """Add a starting ``rank`` to ``nodes``: a finite value from ``previous_ranks``, otherwise 1."""
    if previous_ranks is None:
        return nodes.withColumn("rank", lit(INITIAL_RANK))
    joined = nodes.join(previous_ranks.select("node", "rank"), "node", "left")
    return joined.withColumn("rank", sanitize_rank())


def attach_source_rank(
    edges: DataFrame, ranks: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Join each edge to the ``out_degree`` and ``rank`` of its source, salting hot keys."""
    if hot_keys is None:
        hot_keys = HotKeys.from_sizes(ranks, ["node"], "out_degree")
    sources = ranks.select(col("node").alias("src"), "out_degree", "rank")
    return hot_keys.join(edges.select("src", "dst"), sources, ["src"])


def compute_contributions(ranked_edges: DataFrame) -> DataFrame:
    """Return ``src, dst, contrib``, splitting each source's rank evenly across its out-edges."""
    return ranked_edges.select(
        "src", "dst", (col("rank") / col("out_degree")).alias("contrib")
    )


def sum_contributions(contributions: DataFrame) -> DataFrame:
    """Sum contributions per target as ``node, mass``, with map-side partial aggregation."""
    return contributions.groupBy(col("dst").alias("node")).agg(
        F.sum("contrib").alias("mass")
    )


def restore_unlinked_nodes(nodes: DataFrame, incoming_mass: DataFrame) -> DataFrame:
    """Return all ``nodes`` with their ``mass``, which is 0 for nodes without in-edges."""
    return nodes.join(incoming_mass, "node", "left").withColumn(
        "mass", coalesce("mass", lit(0.0))
    )


def run_pagerank_step(
    edges: DataFrame, previous_ranks: DataFrame | None = None, damping: float = DAMPING
) -> DataFrame:
    """Run one iteration, from ``previous_ranks`` if set; return ``node, old_rank, mass, rank``."""
    edges = materialize(edges)
    ranks = materialize(init_ranks(compute_node_degrees(edges), previous_ranks))
    incoming_mass = sum_contributions(
        compute_contributions(attach_source_rank(edges, ranks))
    )
    nodes = ranks.select("node", col("rank").alias("old_rank"))
    return restore_unlinked_nodes(nodes, incoming_mass).withColumn(
        "rank", apply_damping(col("mass"), damping)
    )


def build_target_lists(graph: Graph) -> DataFrame:
    """Group edges into ``src`` and a bounded adjacency list ``dst``, storing one id per edge."""
    edges_with_degree = graph.attach(
        graph.edges, "src", graph.nodes.select("id", "out_degree")
    )
    bucket = hash_bucket(ceil(col("src_out_degree") / TARGETS_PER_LIST), "dst").alias(
        "piece"
    )
    return (
        edges_with_degree.groupBy("src", bucket)
        .agg(collect_list("dst").alias("dst"))
        .drop("piece")
    )


def build_power_iteration_step(
    graph: Graph,
    updates: Mapping[str, Column],
    nodes: DataFrame | None = None,
    weight: Column | None = None,
    onward_only: bool = False,
) -> IterationStep:
    """Build a step that updates several rankings on a partitioned graph with a single shuffle.

    The state holds ``id``, ``out_degree`` and a rank column for each key of ``updates``. Each
    update computes the new rank from the columns of ``nodes`` and the incoming mass, which is
    exposed under the rank column's name. With an edge ``weight``, ``out_degree`` must be its sum.
    ``onward_only`` excludes dangling nodes, since no other rank depends on them.
    """
    target = receiver()
    has_out_edges = col("out_degree") > 0
    nodes = graph.nodes if nodes is None else nodes
    nodes = nodes.where(has_out_edges) if onward_only else nodes
    contributions = [try_divide(name, "out_degree").alias(name) for name in updates]
    sums = [
        F.sum(name if weight is None else col(name) * weight).alias(name)
        for name in updates
    ]
    new_ranks = [update.alias(name) for name, update in updates.items()]

    def step(state: DataFrame) -> DataFrame:
        arcs = graph.onward if onward_only else graph.forward
        sources = (
            (ensure_checkpointed(state) if arcs.hubs else state)
            .where(has_out_edges)
            .select("id", *contributions)
        )
        incoming_mass = arcs.send_in_place(sources).groupBy(target).agg(*sums)
        return nodes.join(incoming_mass, "id", "left").select(
            "id", "out_degree", *new_ranks
        )

    return step


@dataclass(frozen=True)
class RankLoop:
    """A PageRank strategy: the initial state, the iteration step and the conversion to a result.

    ``early_step`` may replace ``step`` in any iteration that is neither the last nor timed.
    """

    start: DataFrame
    step: IterationStep
    early_step: IterationStep
    finish: IterationStep

    @classmethod
    def planned(cls, graph: Graph, damping: float = DAMPING) -> "RankLoop":
        """Build a loop over materialized tables; Spark plans each iteration's joins by size."""
        spark = create_isolated_session(graph.workspace.owner, _PLANNED_SETTINGS)
        nodes = materialize(graph.nodes.selectExpr("id AS node", "out_degree"), spark)
        adjacency_lists = materialize(build_target_lists(graph), spark)
        hot_keys = HotKeys.from_sizes(nodes, ["node"], "out_degree")
        new_rank = apply_damping(col("mass"), damping).alias("rank")

        def step(ranks: DataFrame) -> DataFrame:
            edges = attach_source_rank(adjacency_lists, ranks, hot_keys).withColumn(
                "dst", explode("dst")
            )
            incoming_mass = sum_contributions(compute_contributions(edges))
            return restore_unlinked_nodes(nodes, incoming_mass).select(
                "node", "out_degree", new_rank
            )

        def finish(ranks: DataFrame) -> DataFrame:
            stored_ranks, _ = graph.workspace.store(
                ranks.selectExpr("node AS id", "rank")
            )
            return graph.publish(stored_ranks, "rank")

        return cls(init_ranks(nodes), step, step, finish)

    @classmethod
    def copartitioned(
        cls, graph: Graph, damping: float = DAMPING, defer_dead_ends: bool = False
    ) -> "RankLoop":
        """Build a loop that reuses the graph's partitioning and shuffles only partial sums.

        In a sampled graph most edges point to dangling nodes, whose out-links were not sampled.
        ``defer_dead_ends`` processes those edges only in the last iteration, at the cost of one
        extra shuffle of the edges. The resulting ranks are the same.
        """
        updates = {"rank": apply_damping(col("rank"), damping)}
        return cls(
            init_ranks(graph.nodes.select("id", "out_degree")),
            build_power_iteration_step(graph, updates),
            build_power_iteration_step(graph, updates, onward_only=defer_dead_ends),
            lambda state: graph.publish(state, "rank"),
        )

    def state_after(self, iterations: int = ITERATIONS) -> DataFrame:
        """Return the state after the given number of iterations."""
        if iterations == 0:
            return self.start
        return self.step(repeat(self.early_step, self.start, iterations - 1))

    def run(self, iterations: int = ITERATIONS) -> DataFrame:
        """Return ``node, rank`` after the given number of iterations."""
        return self.finish(self.state_after(iterations))

    def run_timed(self, iterations: int = ITERATIONS) -> tuple[DataFrame, list[float]]:
        """Return ``node, rank`` and each iteration's duration in seconds, checkpoint included."""
        state, durations = self.start, []
        for _ in range(iterations):
            start_time = time.perf_counter()
            state = self.step(state).checkpoint()
            durations.append(time.perf_counter() - start_time)
        return self.finish(state), durations


def pagerank(
    edges: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute ``node, rank`` for every page, leaving join planning to Spark."""
    with open_graph(edges, width=RANKING_WIDTH) as graph:
        return RankLoop.planned(graph, damping).run(iterations)


def pagerank_copartitioned(
    edges: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    defer_dead_ends: bool = False,
) -> DataFrame:
    """Compute ``node, rank`` for every page, partitioning the graph once."""
    with open_graph(edges, width=RANKING_WIDTH) as graph:
        return RankLoop.copartitioned(graph, damping, defer_dead_ends).run(iterations)


def pagerank_by_group(
    edges: DataFrame,
    group_col: str,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Rank each group as a separate graph in a single loop; return ``<group_col>, node, rank``."""
    endpoints = (
        struct(group_col, col(endpoint).alias("node")).alias(endpoint)
        for endpoint in ("src", "dst")
    )
    return pagerank_copartitioned(edges.select(*endpoints), iterations, damping).select(
        "node.*", "rank"
    )


def find_top_ranked_pages(
    edges: DataFrame, k: int, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return ``position, node, rank`` for the top ``k`` pages without storing the other ranks."""
    with open_graph(edges, width=RANKING_WIDTH) as graph:
        ranks = graph.named(
            RankLoop.copartitioned(graph, damping).state_after(iterations)
        )
        return graph.workspace.publish(top_k(ranks.select("node", "rank"), k))


def sort_ranks(ranks: DataFrame) -> DataFrame:
    """Sort pages by descending rank, breaking ties by name."""
    return ranks.sort(*rank_sort_keys())


def top_k(ranks: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` pages by rank with their ``position``, avoiding a full sort."""
    return take_top_k(ranks, rank_sort_keys(), k)
