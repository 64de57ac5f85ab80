"""K-core decomposition of the link graph.

For each ``id``, the iteration state holds an upper bound on the core number (``core``), the
previous estimate (``old``), whether it just decreased (``fell``), and the surplus of supporting
neighbours (``spare``). A neighbour supports a node if its estimate is at least as high.
"""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count_if, expr, struct

from linkloom.operators.components import label_weak_components
from linkloom.operators.graph import Graph, open_graph, receiver
from linkloom.plans.neighbourhoods import PARTITION_COLUMN
from linkloom.plans.scratch import checkpoint
from linkloom.plans.skew import lookup_join

# Recomputing only the affected nodes adds stages. It is worthwhile on graphs with at least this
# many edges, once less than this fraction of the estimates decreases in an iteration.
SPARSE_FROM_EDGES = 5_000_000
SPARSE_BELOW_SHARE = 0.05

# Not converging within this many iterations usually means updates are cascading along long chains.
ITERATIONS_PER_COLLAPSE = 50


def compute_core_numbers(edges: DataFrame) -> DataFrame:
    """Return ``node, degree, core``, where ``core`` is the largest k with the node in a k-core.

    Edge direction is ignored. Estimates start at the degree and decrease to the h-index of the
    neighbours' estimates until convergence (Montresor, De Pellegrini and Miorandi, 2011).
    """
    with open_graph(edges) as graph:
        undirected = graph.undirected()
        degrees = undirected.nodes.selectExpr("id", "out_degree - 1 AS degree")
        state, num_decreased = (
            degrees.withColumnRenamed("degree", "core"),
            graph.num_nodes,
        )
        is_large, sparse_updates = undirected.num_edges >= SPARSE_FROM_EDGES, None
        for iteration in count(1):
            if iteration % ITERATIONS_PER_COLLAPSE == 0:
                state, num_decreased = _recompute_all_estimates(
                    undirected, _collapse_chains(undirected, state)
                )
                sparse_updates = None
            elif is_large and num_decreased < SPARSE_BELOW_SHARE * graph.num_nodes:
                sparse_updates = sparse_updates or _recompute_affected_estimates(
                    undirected, state
                )
                state, num_decreased = next(sparse_updates)
            else:
                state, num_decreased = _recompute_all_estimates(undirected, state)
                sparse_updates = None
            if not num_decreased:
                return graph.publish(
                    degrees.join(state, "id"), "degree", col("core").cast("int")
                )


def _recompute_all_estimates(graph: Graph, state: DataFrame) -> tuple[DataFrame, int]:
    """Recompute every estimate and return the new state and the number that decreased."""
    neighbourhoods = graph.around
    estimate_expr = "IF(src = dst, -core, core) AS offer"
    state = neighbourhoods.gather(
        neighbourhoods.addressed(state.select("id", "core")),
        lambda messages: _h_index(
            messages.selectExpr(PARTITION_COLUMN, "id", estimate_expr)
        ),
    )
    state = graph.workspace.lay_out(state, "id")
    state, metrics = checkpoint(state, fallen=count_if("fell"))
    return state, metrics["fallen"]


def _recompute_affected_estimates(
    graph: Graph, state: DataFrame
) -> Iterator[tuple[DataFrame, int]]:
    """Yield iterations that recompute only the nodes left with too few supporting neighbours.

    The stored ``state`` is not shuffled. Changes are kept as a delta on top of it until the
    cumulative cost of the deltas exceeds that of checkpointing the full state again.
    """
    workspace, base = graph.workspace, state
    delta, total_delta_rows = state.where("fell"), 0
    unchanged_exprs = ["id", "core", "spare", "core AS old", "false AS fell"]
    while True:
        affected, _ = workspace.store(
            _find_affected_nodes(graph, state, delta.where("fell"))
        )
        estimates = _gather_neighbour_estimates(
            graph, affected.where("spare < 0"), state
        )
        merged_delta = (
            delta.join(affected, "id", "anti").select(affected.columns).union(affected)
        )
        delta, metrics = workspace.store(
            merged_delta.where("spare >= 0")
            .selectExpr(*unchanged_exprs)
            .unionByName(_h_index(estimates)),
            rows=F.count("*"),
            fallen=count_if("fell"),
        )
        updates = delta.select("id", struct(*base.columns).alias("newer"))
        latest_cols = (
            coalesce(f"newer.{name}", name).alias(name) for name in base.columns[1:]
        )
        state = base.join(updates, "id", "left").select("id", *latest_cols)
        total_delta_rows += metrics["rows"]
        if total_delta_rows > graph.num_nodes:
            base = state = state.checkpoint()
            delta, total_delta_rows = delta.where("fell"), 0
        yield state, metrics["fallen"]


def _find_affected_nodes(
    graph: Graph, state: DataFrame, fallen: DataFrame
) -> DataFrame:
    """Return ``id, core, spare`` for nodes that lost the support of a neighbour in ``fallen``."""
    decreases = graph.forward.send(
        fallen.selectExpr("id", "old AS high", "core AS low")
    )
    return (
        decreases.groupBy(receiver(), "high", "low")
        .count()
        .join(state, "id")
        .where("low < core AND core <= high")
        .groupBy("id", "core")
        .agg(expr("max(spare) - sum(count) AS spare"))
    )


def _gather_neighbour_estimates(
    graph: Graph, nodes: DataFrame, state: DataFrame
) -> DataFrame:
    """Return the neighbour estimates of ``nodes`` as ``id, offer``.

    Hub rows of ``state`` are broadcast; the rest are not shuffled.
    """
    arcs = graph.forward
    estimates = state.selectExpr("id AS dst", "core")
    out_edges = arcs.send(nodes.select("id"))
    is_hub = arcs.hubs.holds(["dst"])
    joined = out_edges.where(~is_hub).join(estimates, "dst")
    if arcs.hubs:
        joined = joined.union(out_edges.join(broadcast(estimates.where(is_hub)), "dst"))
    return joined.selectExpr("src AS id", "IF(src = dst, -core, core) AS offer")


def _collapse_chains(graph: Graph, state: DataFrame) -> DataFrame:
    """Decrement in one step the estimates that would otherwise decrease in a cascade.

    A node with no surplus support decreases as soon as a neighbour with the same estimate does.
    So if one node in a connected component of such nodes decreases, they all do.
    """
    prev_state, _ = _recompute_all_estimates(graph, state)
    next_state, _ = _recompute_all_estimates(graph, prev_state)
    zero_surplus_edges = graph.attach_both(graph.edges, prev_state.where("spare = 0"))
    same_core_edges = zero_surplus_edges.where("src_core = dst_core AND src < dst")
    chains = graph.derive(same_core_edges.select("src", "dst"))
    labels = label_weak_components(chains)
    affected_labels = (
        labels.join(next_state.where("fell"), "id").select("label").distinct()
    )
    members = lookup_join(labels, affected_labels, ["label"], max_rows=chains.num_nodes)
    graph.workspace.size_for(graph.num_edges)
    updated_state = next_state.join(members, "id", "left").selectExpr(
        "id", "IF(label IS NULL OR fell, core, core - 1) AS core"
    )
    return graph.workspace.store(updated_state)[0]


def _h_index(offers: DataFrame) -> DataFrame:
    """Return the state with ``core`` set to the h-index of each node's neighbour estimates.

    The h-index is the largest h such that at least h estimates are h or more. A node's own previous
    estimate is negated in ``offers`` so it does not count as support. The window runs over one row
    per distinct estimate (at most 2 * sqrt(edges)) rather than one row per neighbour.
    """
    key_cols = offers.drop("offer").columns
    window_spec = f"PARTITION BY {', '.join(key_cols)} ORDER BY offer DESC ROWS UNBOUNDED PRECEDING"
    return (
        offers.groupBy(*key_cols, "offer")
        .count()
        .selectExpr(*key_cols, "offer", f"sum(count) OVER ({window_spec}) AS reaching")
        .groupBy(*key_cols)
        .agg(
            expr("max(struct(least(offer, reaching) AS core, reaching)) AS new"),
            expr("-min(offer) AS old"),
        )
        .selectExpr(
            "id",
            "new.core",
            "new.reaching - new.core AS spare",
            "old",
            "new.core < old AS fell",
        )
    )
