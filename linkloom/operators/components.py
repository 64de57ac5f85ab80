"""Weakly and strongly connected components."""

from collections.abc import Callable, Mapping
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    max_by,
    struct,
    when,
)

from linkloom.operators.graph import PartitionedArcs, Graph, open_graph, reverse_edges
from linkloom.operators.propagation import PLAIN_SWEEPS, MinPropagation
from linkloom.plans.skew import lookup_join

_OPPOSITE_DIRECTION = {"ancestor": "descendant", "descendant": "ancestor"}


def find_weak_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component, size`` for the weakly connected components.

    Each component is identified by its smallest node name.
    """
    with open_graph(edges) as graph:
        return name_groups(graph, label_weak_components(graph), "component")


def label_weak_components(graph: Graph) -> DataFrame:
    """Return ``id, label`` for every node, where the label is the minimum id in its component."""
    arcs = graph.edges.union(reverse_edges(graph.edges)).union(graph.self_arcs())
    propagation = MinPropagation(
        PartitionedArcs(graph.workspace, arcs, graph.all_hubs), {"label": col("label")}
    )
    return _propagate_min_ids(graph, propagation, {"label": "label"})


def find_strong_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component, size`` for the strongly connected components."""
    with open_graph(edges) as graph:
        return name_groups(graph, label_strong_components(graph), "component")


def label_strong_components(graph: Graph) -> DataFrame:
    """Return ``id, label`` for every node, with a unique label per strongly connected component.

    Each pass finds every node's minimum ancestor and descendant ids. If they match, the node
    belongs to that id's component. An edge cannot be on a cycle if its endpoints differ in either
    value, or if an endpoint has no in-edges or no out-edges. Pruning those edges leaves a smaller
    graph for the next pass. The best-connected node is given the minimum id so that the giant
    component is resolved in the first pass.
    """
    label_batches = [graph.nodes.select("id", col("id").alias("label")).limit(0)]
    swap_ids = _build_hub_id_swap(graph)
    subgraph = graph.derive(
        graph.edges.where("src != dst").select(swap_ids("src"), swap_ids("dst"))
    )
    while subgraph.num_edges:
        min_ids = _propagate_min_ids(
            subgraph, _build_bidirectional_propagation(subgraph), _OPPOSITE_DIRECTION
        )
        resolved = min_ids.where("ancestor = descendant")
        label_batches.append(
            resolved.select(swap_ids("id"), swap_ids("ancestor").alias("label"))
        )
        unresolved = (
            subgraph.nodes.where("in_degree > 0 AND out_degree > 0")
            .join(min_ids.where("ancestor != descendant"), "id")
            .select("id", *_OPPOSITE_DIRECTION)
        )
        remaining_edges = subgraph.attach_both(subgraph.edges, unresolved).where(
            "src_ancestor = dst_ancestor AND src_descendant = dst_descendant"
        )
        subgraph = subgraph.derive(remaining_edges.select("src", "dst"))
    graph.workspace.size_for(graph.num_edges)
    labels = graph.nodes.join(
        reduce(DataFrame.unionByName, label_batches), "id", "left"
    )
    return labels.select("id", coalesce("label", "id").alias("label")).checkpoint()


def name_groups(graph: Graph, labels: DataFrame, group_col: str) -> DataFrame:
    """Publish ``node, <group_col>, size``, naming each ``label`` group after its smallest node."""
    members, _ = graph.workspace.store(graph.named(labels).select("node", "label"))
    groups = members.groupBy("label").agg(
        F.min("node").alias(group_col), F.count("*").alias("size")
    )
    assignments = lookup_join(members, groups, ["label"], max_rows=graph.num_nodes)
    return graph.workspace.publish(assignments.select("node", group_col, "size"))


def _build_hub_id_swap(graph: Graph) -> Callable[[str], Column]:
    """Build a self-inverse mapping that swaps the best-connected node's id with the minimum id."""
    connectivity = struct(least("in_degree", "out_degree"), "id")
    hub_id, min_id = graph.nodes.agg(max_by("id", connectivity), F.min("id")).first()

    def swap_ids(col_name: str) -> Column:
        node_id = col(col_name)
        return (
            when(node_id == hub_id, min_id)
            .when(node_id == min_id, hub_id)
            .otherwise(node_id)
            .alias(col_name)
        )

    return swap_ids


def _build_bidirectional_propagation(graph: Graph) -> MinPropagation:
    """Build a propagation that sends ancestors forward and descendants backward.

    Both directions share the same shuffles.
    """
    arcs = (
        graph.edges.withColumn("along", lit(True))
        .unionByName(reverse_edges(graph.edges).withColumn("along", lit(False)))
        .unionByName(graph.self_arcs(), allowMissingColumns=True)
    )
    messages = {
        "ancestor": when(expr("along IS NOT FALSE"), col("ancestor")),
        "descendant": when(expr("along IS NOT TRUE"), col("descendant")),
    }
    return MinPropagation(
        PartitionedArcs(graph.workspace, arcs, graph.all_hubs), messages
    )


def _propagate_min_ids(
    graph: Graph, propagation: MinPropagation, opposite_cols: Mapping[str, str]
) -> DataFrame:
    """Find the minimum id that can reach each node, for each label column.

    ``opposite_cols`` maps each label column to the one propagated in the opposite direction.
    """
    state = graph.nodes.selectExpr(
        "id", *(f"id AS {col_name}" for col_name in opposite_cols), "true AS changed"
    )
    for iteration in count(1):
        next_state, converged = propagation.sweep(state)
        if converged:
            return next_state.drop("changed")
        state = (
            next_state
            if iteration < PLAIN_SWEEPS
            else _hook_and_shortcut(graph, state, next_state, opposite_cols)
        )


def _hook_and_shortcut(
    graph: Graph,
    prev_state: DataFrame,
    next_state: DataFrame,
    opposite_cols: Mapping[str, str],
) -> DataFrame:
    """Speed up convergence on long paths with Shiloach-Vishkin hooking and pointer jumping.

    Reachability is transitive, so hooking forwards each node's label to the node it was already
    known to reach. Pointer jumping then replaces each label with the minimum received at that id.
    """
    prev_labels = prev_state.selectExpr(
        "id", *(f"{col_name} AS old_{col_name}" for col_name in opposite_cols)
    )
    joined, _ = graph.workspace.store(next_state.join(prev_labels, "id"))
    state = joined.select("id", *opposite_cols, "changed")
    for col_name, opposite_col in opposite_cols.items():
        min_labels = (
            joined.select(
                explode(array("id", f"old_{opposite_col}")).alias("at"), col_name
            )
            .groupBy("at")
            .agg(F.min(col_name).alias("best"))
            .withColumnRenamed("at", col_name)
        )
        updates = {
            "changed": expr(f"changed OR best < {col_name}"),
            col_name: col("best"),
        }
        with_min_labels = lookup_join(
            state, min_labels, [col_name], max_rows=graph.num_nodes
        )
        state = with_min_labels.withColumns(updates).drop("best")
    return graph.workspace.store(state)[0]
