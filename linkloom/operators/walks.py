"""Monte Carlo PageRank estimation using random walks (Avrachenkov et al., 2007)."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from linkloom.functions.hashing import hash_bucket, hash_fraction
from linkloom.functions.numbers import total
from linkloom.functions.ranks import DAMPING, base_rank
from linkloom.operators.graph import Graph, open_graph
from linkloom.plans.ordering import number_rows
from linkloom.plans.scratch import checkpoint
from linkloom.plans.skew import explode_range
from linkloom.plans.workspace import STEPS_PER_CHECKPOINT


def rank_by_random_walks(
    edges: DataFrame, walks_per_node: int = 10, damping: float = DAMPING, seed: int = 0
) -> DataFrame:
    """Run ``walks_per_node`` walks from each page to termination and return ``node, visits, rank``.

    A walk continues with probability ``damping`` along a uniformly chosen out-edge. The expected
    rank is the converged PageRank, and the relative error is smallest for the most central pages.
    Random draws are hash-based, so reruns and task retries are deterministic. Walkers on the same
    page are aggregated into a count, and pages without walkers are pruned at each checkpoint.
    """
    with open_graph(edges) as graph:
        walk = _RandomWalk(graph, damping, seed)
        state = graph.nodes.selectExpr(
            "id", "out_degree", f"{walks_per_node}L AS walkers"
        )
        visit_dfs = [state.selectExpr("id", "walkers AS visits")]
        active_walkers = walks_per_node * graph.num_nodes
        while active_walkers:
            state = state.where("walkers > 0 AND out_degree > 0").withColumn(
                "visits", lit(0)
            )
            for _ in range(STEPS_PER_CHECKPOINT):
                state = walk.step(state, active_walkers)
            state, metrics = checkpoint(state, walkers=total("walkers"))
            active_walkers = metrics["walkers"]
            visit_dfs.append(state.select("id", "visits"))
        visit_counts = (
            reduce(DataFrame.union, visit_dfs)
            .groupBy("id")
            .agg(F.sum("visits").alias("visits"))
        )
        rank = col("visits") * (base_rank(damping) / walks_per_node)
        return graph.publish(visit_counts, "visits", rank.alias("rank"))


class _RandomWalk:
    """Advances walkers along each page's out-edges, indexed by the ``exit`` column.

    Index 0 is a self-loop used only by walker 0, a sentinel that does not represent a real walk
    and carries the page's accumulated visit count to the next step.
    """

    def __init__(self, graph: Graph, damping: float, seed: int):
        indexed_edges = number_rows(graph.edges, ["dst"], "exit", ["src"])
        transitions = indexed_edges.unionByName(
            graph.self_arcs().withColumn("exit", lit(0))
        )
        transitions = graph.attach(
            transitions, "dst", graph.nodes.select("id", "out_degree")
        )
        self._exits = graph.workspace.keep(
            graph.workspace.lay_out(transitions, "src", "exit")
        )
        self._turns = (f"{seed}/{step_index}" for step_index in count())

        hash_cols = ("id", "walker", "turn")
        random_edge = 1 + hash_bucket(col("out_degree"), *hash_cols, lit("exit"))
        edge_index = when(col("walker") == 0, 0).when(
            hash_fraction(*hash_cols) < damping, random_edge
        )
        self._route = (col("id").alias("src"), edge_index.alias("exit"))

    def step(self, state: DataFrame, active_walkers: int) -> DataFrame:
        pages = state.withColumn("turn", lit(next(self._turns)))
        walker_count_expr = "1 + IF(out_degree > 0, walkers, 0)"
        walkers = explode_range(
            pages, "walker", walker_count_expr, ["id"], max_rows=active_walkers
        )
        transition_counts = walkers.groupBy(*self._route).agg(
            expr("count_if(walker > 0) AS walkers"),
            expr("sum(IF(walker > 0, 1, visits)) AS visits"),
        )
        return (
            self._exits.join(transition_counts, ["src", "exit"])
            .groupBy(expr("dst AS id"))
            .agg(
                expr("max(dst_out_degree) AS out_degree"),
                expr("sum(walkers) AS walkers"),
                expr("sum(visits) AS visits"),
            )
        )
