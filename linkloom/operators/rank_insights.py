"""PageRank diagnostics: convergence, top contributors and rank sinks."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    lit,
    posexplode,
    try_divide,
    when,
)

from linkloom.functions.numbers import total
from linkloom.functions.ranks import DAMPING, ITERATIONS, rank_sort_keys
from linkloom.operators.components import label_strong_components
from linkloom.operators.graph import open_graph
from linkloom.operators.pagerank import RANKING_WIDTH, RankLoop, pagerank_by_group
from linkloom.plans.ordering import take_top_k_per_group, take_top_k

CATEGORY_PREFIX = "Category:"


def trace_convergence(
    edges: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return the rank sum, total and maximum change, and dangling-node rank for each iteration."""
    if iterations < 1:
        raise ValueError(f"at least one iteration is needed, got {iterations}")
    change = F.abs(col("rank") - col("previous"))
    with open_graph(edges, width=RANKING_WIDTH) as graph:
        loop = RankLoop.copartitioned(graph, damping)
        state, history = loop.start, []
        for iteration in range(1, iterations + 1):
            previous = state.selectExpr(
                "id", "rank AS previous", f"{iteration} AS iteration"
            )
            state = loop.step(state).checkpoint()
            history.append(state.join(previous, "id"))
        return graph.workspace.publish(
            reduce(DataFrame.unionByName, history)
            .groupBy("iteration")
            .agg(
                F.sum("rank").alias("rank_sum"),
                F.sum(change).alias("total_change"),
                F.max(change).alias("max_change"),
                total("previous", col("out_degree") == 0).alias("dangling_rank"),
            )
        )


def rank_contributors(
    edges: DataFrame,
    num_pages: int = 100,
    links_per_page: int = 5,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Return the in-links that contributed most to each top page in the last iteration."""
    with open_graph(edges, width=RANKING_WIDTH) as graph:
        loop = RankLoop.copartitioned(graph, damping)
        previous = loop.state_after(iterations - 1).checkpoint()
        top_pages = (
            graph.named(loop.step(previous))
            .sort(*rank_sort_keys())
            .limit(num_pages)
            .checkpoint()
        )
        contribution = try_divide(col("rank") * damping, "out_degree").alias(
            "contribution"
        )
        sources = graph.named(previous).select(
            "id", col("node").alias("giver"), contribution
        )
        targets = broadcast(top_pages.select(col("id").alias("dst"), "node", "rank"))
        contributions = graph.forward.send(sources).join(targets, "dst")
        sort_keys = rank_sort_keys("contribution", "giver")
        return graph.workspace.publish(
            take_top_k_per_group(
                contributions, ["node"], sort_keys, links_per_page, "place"
            ).select(
                "node",
                "place",
                col("giver").alias("src"),
                "contribution",
                (col("contribution") / col("rank")).alias("share"),
            )
        )


def category_top_pages(
    edges: DataFrame, k: int = 3, prefix: str = CATEGORY_PREFIX
) -> DataFrame:
    """Return the top ``k`` members of each category, with its member count and total rank.

    A category's name starts with ``prefix``; its members are the non-category pages linking to it.
    """
    is_category = col("node").startswith(prefix)
    with open_graph(edges, width=RANKING_WIDTH) as graph:
        ranks = graph.named(RankLoop.copartitioned(graph).state_after())
        ranked_edges = graph.forward.send(
            ranks.where(~is_category).select("id", "node", "rank")
        )
        categories = graph.nodes.where(is_category).select("id", "node")
        ranked_edges = graph.attach(ranked_edges, "dst", categories)
        members = graph.workspace.publish(
            ranked_edges.selectExpr("dst_node AS category", "node", "rank")
        )
    totals = members.groupBy("category").agg(
        count("*").alias("members"), F.sum("rank").alias("total_rank")
    )
    top_members = take_top_k_per_group(members, ["category"], rank_sort_keys(), k)
    return top_members.select("category", "position", "node", "rank").join(
        totals, "category"
    )


def rank_traps(edges: DataFrame) -> DataFrame:
    """Find spider traps (rank sinks) and return ``trap, size, entering, total_rank``.

    A trap is a strongly connected component with at least one internal edge and no outgoing edges.
    It is identified by its smallest node name.
    """
    with open_graph(edges, width=RANKING_WIDTH) as graph:
        ranks = RankLoop.copartitioned(graph).state_after().checkpoint()
        labels = label_strong_components(graph)
        is_cross_component = col("src_label") != col("dst_label")
        is_source = col("end") == 0
        traps = (
            graph.attach_both(graph.edges, labels)
            .select(
                "*", posexplode(array("src_label", "dst_label")).alias("end", "label")
            )
            .groupBy("label")
            .agg(
                count_if(~is_cross_component).alias("inside"),
                count_if(is_cross_component & is_source).alias("leaving"),
                count_if(is_cross_component & ~is_source).alias("entering"),
            )
            .where("inside > 0 AND leaving = 0")
        )
        components = (
            graph.named(ranks)
            .join(labels, "id")
            .groupBy("label")
            .agg(
                F.min("node").alias("trap"),
                count("*").alias("size"),
                F.sum("rank").alias("total_rank"),
            )
        )
        trap_stats = components.join(traps, "label").select(
            "trap", "size", "entering", "total_rank"
        )
        return graph.workspace.publish(trap_stats)


def rank_movers(old_edges: DataFrame, new_edges: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` pages whose rank differs most between two graphs; a missing rank is 0."""
    is_new = col("is_new")
    combined_edges = old_edges.select(
        "src", "dst", lit(False).alias("is_new")
    ).unionByName(new_edges.select("src", "dst", lit(True).alias("is_new")))
    rank_changes = (
        pagerank_by_group(combined_edges, "is_new")
        .groupBy("node")
        .agg(
            F.max(when(~is_new, col("rank"))).alias("old_rank"),
            F.max(when(is_new, col("rank"))).alias("new_rank"),
            (total("rank", is_new) - total("rank", ~is_new)).alias("change"),
        )
    )
    return take_top_k(rank_changes, rank_sort_keys(F.abs("change")), k)
