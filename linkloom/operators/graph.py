"""A link graph partitioned for iterative algorithms.

Node names are hashed to 64-bit ids, which avoids a join; collisions are detected and rehashed.
Nodes are partitioned by id and edges by source, once. Each iteration then joins node state to the
co-partitioned edges and shuffles only pre-aggregated messages. The edges of hub pages are spread
across partitions to limit skew.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    sha2,
    when,
    xxhash64,
)

from linkloom.errors import LinkloomError
from linkloom.functions.numbers import total
from linkloom.operators.edges import compute_node_degrees
from linkloom.plans.neighbourhoods import Neighbourhoods
from linkloom.plans.skew import SALT, HotKeys, hot_key_threshold
from linkloom.plans.workspace import Workspace

# Ten billion names produce about three hash collisions, and rehashing almost never adds another.
_CLASHES_PER_REPAIR = 10_000
_MAX_REPAIRS = 4


class PartitionedArcs:
    """Cached ``src, dst`` rows, co-partitioned with their source nodes for message passing."""

    def __init__(self, workspace: Workspace, rows: DataFrame, hubs: HotKeys):
        self._workspace = workspace
        self._rows = rows
        self.hubs = hubs

    def send(self, state: DataFrame) -> DataFrame:
        """Join each arc to every ``state`` row whose ``id`` matches its source."""
        src_state = state.withColumnRenamed("id", "src")
        if not self.hubs:
            return self._ordinary.join(src_state, "src")
        return self._salted.join(
            self.hubs.replicate(src_state, ["src"]), ["src", SALT]
        ).drop(SALT)

    def send_in_place(self, state: DataFrame) -> DataFrame:
        """Join like ``send`` without shuffling ``state``, which must have one narrow row per id.

        Hub rows (at most ``MAX_HOT_KEYS``) are broadcast to their arcs. This scans ``state`` a
        second time, so it should be materialized if there are hubs.
        """
        src_state = state.withColumnRenamed("id", "src")
        messages = self._ordinary.join(src_state, "src")
        if not self.hubs:
            return messages
        hub_state = broadcast(src_state.where(self.hubs.holds(["src"])))
        return messages.unionByName(self._from_hubs.join(hub_state, "src"))

    @cached_property
    def _ordinary(self) -> DataFrame:
        return self._kept(self._rows.where(~self.hubs.holds(["src"])), "src")

    @cached_property
    def _from_hubs(self) -> DataFrame:
        return self._kept(self._rows.where(self.hubs.holds(["src"])), "dst")

    @cached_property
    def _salted(self) -> DataFrame:
        return self._kept(self.hubs.split(self._rows, ["src"], by=["dst"]), "src", SALT)

    def _kept(self, rows: DataFrame, *partition_keys: str) -> DataFrame:
        return self._workspace.keep(self._workspace.lay_out(rows, *partition_keys))


class Graph:
    """A graph of ``edges`` between ids and ``nodes`` with ``id, in_degree, out_degree``.

    Graphs built with ``from_names`` also have each node's name in the ``node`` column.
    """

    def __init__(self, workspace: Workspace, edges: DataFrame, nodes: DataFrame):
        self.workspace = workspace
        self.edges = edges
        self.nodes = workspace.keep(workspace.lay_out(nodes, "id"))
        self._shape = self.nodes.agg(
            count("*").alias("nodes"),
            count_distinct("id").alias("ids"),
            count_if(col("out_degree") > 0).alias("sources"),
            total("out_degree").alias("edges"),
            F.max("in_degree").alias("in_degree"),
            F.max("out_degree").alias("out_degree"),
        ).first()
        self.num_nodes: int = self._shape["nodes"]
        self.num_edges: int = self._shape["edges"]
        self.num_sources: int = self._shape["sources"]

    @classmethod
    def from_names(cls, workspace: Workspace, edges: DataFrame) -> "Graph":
        """Build a graph by hashing the node names in ``edges`` to unique ids.

        ``edges`` must be distinct and stored in a workspace that has already been sized.
        """
        degrees = compute_node_degrees(edges)
        collision_batches: list[list[int]] = []
        while len(collision_batches) <= _MAX_REPAIRS:
            endpoint_ids = {
                end: _node_id(end, collision_batches) for end in ("src", "dst")
            }
            nodes = degrees.withColumn("id", _node_id("node", collision_batches))
            graph = cls(workspace, edges.withColumns(endpoint_ids), nodes)
            if graph._shape["ids"] == graph.num_nodes:
                return graph
            collisions = graph.nodes.groupBy("id").count().where(col("count") > 1)
            collision_batches.append(
                [row.id for row in collisions.take(_CLASHES_PER_REPAIR)]
            )
        raise LinkloomError(
            "too many page names share a hash to give them distinct ids"
        )

    def derive(self, edges: DataFrame) -> "Graph":
        """Build a new graph from ``edges`` between ids and resize the workspace for it."""
        stored, metrics = self.workspace.store(edges, edges=count("*"))
        self.workspace.size_for(metrics["edges"])
        return Graph(
            self.workspace,
            stored,
            compute_node_degrees(stored).withColumnRenamed("node", "id"),
        )

    def undirected(self, edges: DataFrame | None = None) -> "Graph":
        """Return the graph with edges in both directions and a self-loop on every node.

        Each node then has ``out_degree - 1`` neighbours and receives its own messages. Pass
        ``edges`` to use only a subset of this graph's edges.
        """
        pairs = (self.edges if edges is None else edges).select("src", "dst")
        return self.derive(
            pairs.union(reverse_edges(pairs)).union(self.self_arcs()).distinct()
        )

    def self_arcs(self) -> DataFrame:
        """Return a self-loop for every node, so it can retain its state between iterations."""
        return self.nodes.selectExpr("id AS src", "id AS dst")

    @cached_property
    def forward(self) -> PartitionedArcs:
        """The edges, partitioned for sending state from sources to targets."""
        return PartitionedArcs(self.workspace, self.edges, self.hubs("out_degree"))

    @cached_property
    def onward(self) -> PartitionedArcs:
        """Like ``forward``, but excluding edges into dangling nodes."""
        non_dangling_edges = self.attach(
            self.edges, "dst", self.nodes.where("out_degree > 0").select("id")
        )
        return PartitionedArcs(
            self.workspace, non_dangling_edges, self.hubs("out_degree")
        )

    @cached_property
    def backward(self) -> PartitionedArcs:
        """The reversed edges, partitioned for sending state from targets to sources."""
        return PartitionedArcs(
            self.workspace, reverse_edges(self.edges), self.hubs("in_degree")
        )

    @cached_property
    def around(self) -> Neighbourhoods:
        """The edges, partitioned for aggregating source state at each target."""
        return Neighbourhoods(
            self.workspace, self.edges, self.num_edges, self.hubs("in_degree")
        )

    @cached_property
    def all_hubs(self) -> HotKeys:
        """The ids that are hot keys by combined in-degree and out-degree."""
        return self.hubs("in_degree", "out_degree")

    def hubs(self, *degree_cols: str) -> HotKeys:
        """Return the ids whose summed ``degree_cols`` would cause partition skew."""
        threshold = hot_key_threshold(self.num_edges, self.workspace.partitions)
        if sum(self._shape[degree_col] or 0 for degree_col in degree_cols) <= threshold:
            return HotKeys()
        sizes = self.nodes.withColumn("size", sum(map(col, degree_cols)))
        return HotKeys.from_sizes(sizes, ["id"], "size", threshold)

    def attach(self, rows: DataFrame, end: str, state: DataFrame) -> DataFrame:
        """Join ``state`` by ``id`` to one endpoint of ``rows``, prefixing its columns ``<end>_``."""
        renamed = state.toDF(
            *(end if name == "id" else f"{end}_{name}" for name in state.columns)
        )
        return self.all_hubs.join(rows, renamed, [end], by=["src", "dst"])

    def attach_both(self, rows: DataFrame, state: DataFrame) -> DataFrame:
        """Join ``state`` to both endpoints, dropping rows where either is unmatched."""
        return self.attach(self.attach(rows, "src", state), "dst", state)

    def annotate(self, node_attributes: DataFrame) -> DataFrame:
        """Left-join a table with one row per ``node`` to the nodes, partitioned by ``id``."""
        stored, _ = self.workspace.store(node_attributes)
        return self.workspace.lay_out(self.nodes.join(stored, "node", "left"), "id")

    def named(self, state: DataFrame) -> DataFrame:
        """Return every node's ``id`` and name with its ``state`` columns, null if unmatched."""
        return self.nodes.select("id", "node").join(state, "id", "left")

    def publish(self, state: DataFrame, *columns: Column | str) -> DataFrame:
        """Publish every ``node`` with the given state ``columns`` to the caller's session."""
        return self.workspace.publish(self.named(state).select("node", *columns))


@contextmanager
def open_graph(
    edges: DataFrame, *attributes: str, messages: int = 1, width: int = 1
) -> Iterator[Graph]:
    """Yield a partitioned graph of distinct ``edges``, valid within the ``with`` block.

    ``attributes`` are extra edge columns to keep. Node names may be of any groupable type, such as
    structs. Partitions are sized for ``messages`` concurrent messages per edge, each using as much
    memory as ``width`` edges.
    """
    with Workspace(edges.sparkSession) as workspace:
        stored, metrics = workspace.store(
            edges.select("src", "dst", *attributes), n=count("*")
        )
        workspace.size_for(metrics["n"] * messages, width)
        yield Graph.from_names(workspace, stored)


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst`` in every row."""
    return edges.withColumns({"src": col("dst"), "dst": col("src")})


def receiver() -> Column:
    """Return the grouping key for aggregating messages by destination node."""
    return col("dst").alias("id")


def name_hash(name: str) -> Column:
    """Hash a page name column to its node id, before any collision resolution."""
    return xxhash64(name)


def _node_id(name: str, collision_batches: Sequence[Sequence[int]]) -> Column:
    node_id = name_hash(name)
    for attempt, colliding_ids in enumerate(collision_batches):
        rehashed_id = xxhash64(lit(attempt), sha2(col(name).cast("string"), 256))
        node_id = when(node_id.isin(list(colliding_ids)), rehashed_id).otherwise(
            node_id
        )
    return node_id
