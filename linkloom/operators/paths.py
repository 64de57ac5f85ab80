"""Shortest paths from the highest-ranked page of a wiki."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from linkloom.functions.ranks import rank_sort_keys
from linkloom.operators.graph import PartitionedArcs, Graph, open_graph, receiver
from linkloom.operators.pagerank import RANKING_WIDTH, RankLoop
from linkloom.operators.propagation import PLAIN_SWEEPS, MinPropagation
from linkloom.plans.skew import HotKeys, lookup_join


def compute_hops_from_top_page(edges: DataFrame) -> DataFrame:
    """Return ``node, hops, parent``: the distance from the top-ranked page, null if unreachable.

    ``parent`` is the page's predecessor on a shortest path, with ties broken by smallest name.
    """
    with open_graph(edges, width=RANKING_WIDTH) as graph:
        ranks = graph.named(RankLoop.copartitioned(graph).state_after())
        distances = compute_hop_counts(
            graph, ranks.sort(*rank_sort_keys()).limit(1).checkpoint()
        )
        reachable = graph.nodes.select("id", "node").join(distances, "id")
        nearest_predecessor = F.min(struct("hops", "node"))["node"].alias("parent")
        parents = (
            graph.forward.send(reachable).groupBy(receiver()).agg(nearest_predecessor)
        )
        parent = when(col("hops") > 0, col("parent")).alias("parent")
        return graph.publish(distances.join(parents, "id", "left"), "hops", parent)


def compute_hop_counts(graph: Graph, sources: DataFrame) -> DataFrame:
    """Return ``id, hops`` for the nodes reachable from any ``id`` in ``sources``.

    Starts with breadth-first search. On deep graphs it continues on the unvisited subgraph with
    shortcut edges that double in length, so a long chain does not need one iteration per edge.
    """
    propagation = _build_distance_propagation(graph, graph.hubs("out_degree"))
    state = sources.selectExpr("id", "0 AS hops", "true AS changed")
    for _ in range(PLAIN_SWEEPS):
        state, converged = propagation.sweep(state)
        if converged:
            return state.drop("changed")

    unvisited = graph.nodes.select("id").join(state, "id", "anti")
    subgraph = graph.derive(graph.attach(graph.edges, "dst", unvisited))
    subgraph_distances = _search_with_shortcuts(
        subgraph, subgraph.nodes.select("id").join(state, "id")
    )
    graph.workspace.size_for(graph.num_edges)
    return (
        state.unionByName(subgraph_distances)
        .groupBy("id")
        .agg(F.min("hops").alias("hops"))
        .checkpoint()
    )


def _search_with_shortcuts(graph: Graph, state: DataFrame) -> DataFrame:
    """Propagate distances until convergence, using shortcut edges to skip along chains.

    The result is exact because shortcuts represent real paths and the original edges are kept.
    """
    shortcuts = _generate_doubling_shortcuts(graph)
    converged = False
    propagation = _build_distance_propagation(graph, graph.hubs("out_degree"))
    while not converged:
        if (shortcut_edges := next(shortcuts, None)) is not None:
            hot_keys = HotKeys.find(
                shortcut_edges.select("src").union(graph.edges.select("src")), ["src"]
            )
            propagation = _build_distance_propagation(graph, hot_keys, shortcut_edges)
            state = state.withColumn("changed", lit(True))
        state, converged = propagation.sweep(state)
    return state


def _generate_doubling_shortcuts(graph: Graph) -> Iterator[DataFrame]:
    """Yield ``src, dst, length`` DataFrames of successively longer paths ending in each edge.

    Each edge is assigned one predecessor edge other than its own reverse. Pointer jumping over
    these predecessors handles both one-way and bidirectional chains.
    """
    predecessors = graph.edges.groupBy(receiver()).agg(
        F.min("src").alias("a"), F.max("src").alias("b")
    )
    pointers = (
        graph.attach(graph.edges, "src", predecessors)
        .selectExpr(
            "src", "dst", "IF(src_a = dst, src_b, src_a) AS far_src", "src AS far_dst"
        )
        .where("far_src != dst")
    )
    span = 1
    while span < graph.num_nodes:
        next_pointers = pointers.selectExpr(
            "src AS far_src", "dst AS far_dst", "(far_src, far_dst) AS next"
        )
        doubled = lookup_join(
            pointers, next_pointers, ["far_src", "far_dst"], max_rows=graph.num_edges
        )
        pointers, metrics = graph.workspace.store(
            doubled.select("src", "dst", "next.*"), n=count("*")
        )
        if not metrics["n"]:
            return
        span *= 2
        yield pointers.selectExpr("far_src AS src", "dst", f"{span + 1} AS length")


def _build_distance_propagation(
    graph: Graph, hot_keys: HotKeys, shortcuts: DataFrame | None = None
) -> MinPropagation:
    arcs = graph.edges.withColumn("length", lit(1))
    arcs = arcs.unionByName(graph.self_arcs().withColumn("length", lit(0)))
    if shortcuts is not None:
        arcs = arcs.unionByName(shortcuts)
    return MinPropagation(
        PartitionedArcs(graph.workspace, arcs, hot_keys),
        {"hops": expr("hops + length")},
    )
