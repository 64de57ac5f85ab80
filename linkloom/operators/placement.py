"""Edge partitioning across shards: the cost of hashing by source, and a balanced vertex cut."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    posexplode,
    when,
)

from linkloom.errors import ConvergenceError
from linkloom.functions.hashing import hash_bucket, md5_bucket
from linkloom.functions.numbers import total
from linkloom.operators.edges import compute_node_degrees
from linkloom.plans.scratch import materialize

# A placement is accepted once no shard exceeds the mean by this factor plus this many edges.
MAX_IMBALANCE = 1.4
IMBALANCE_SLACK = 100

# A node with degree above this multiple of the mean shard size always skews its row and column.
_EVENLY_PLACEABLE = 2
# Highest-degree nodes to track per shard; any other node has under an eighth of a shard's edges.
_HUBS_PER_SHARD = 16


def shard_by_source(edges: DataFrame, shards: int) -> DataFrame:
    """Assign each edge to the primary ``shard`` of its source, matching the sampler."""
    return edges.withColumn("shard", md5_bucket("src", shards))


def shard_node_replication(edges: DataFrame, shards: int) -> DataFrame:
    """Count edges, nodes and ``mirrors`` (non-primary replicas) per shard, sharding by source.

    ``replication`` is the mean number of shards that hold a node, the same in every row.
    """
    per_shard = (
        _get_node_replicas(shard_by_source(edges, shards))
        .groupBy("shard")
        .agg(
            *_shard_aggregates(),
            count_if(md5_bucket("node", shards) != col("shard")).alias("mirrors"),
        )
    )
    return _with_replication(per_shard, shards)


def summarize_placement(sharded_edges: DataFrame, shards: int) -> DataFrame:
    """Return ``shard, edges, nodes, replication`` for any ``src, dst, shard`` assignment."""
    return _with_replication(
        _get_node_replicas(sharded_edges).groupBy("shard").agg(*_shard_aggregates()),
        shards,
    )


def shard_link_traffic(edges: DataFrame, shards: int) -> DataFrame:
    """Count ``edges`` and distinct targets for every pair of source and destination shards."""
    traffic = (
        edges.groupBy(md5_bucket("src", shards).alias("src_shard"), "dst")
        .count()
        .groupBy("src_shard", md5_bucket("dst", shards).alias("dst_shard"))
        .agg(F.sum("count").alias("edges"), count("*").alias("targets"))
    )
    shard_pairs = edges.sparkSession.range(shards * shards).selectExpr(
        f"int(id div {shards}) AS src_shard", f"int(id % {shards}) AS dst_shard"
    )
    return shard_pairs.join(traffic, ["src_shard", "dst_shard"], "left").fillna(0)


def balanced_vertex_cut(
    edges: DataFrame, shards: int = 16, draws: int = 8
) -> DataFrame:
    """Return balanced ``src, dst, shard`` with at most ``2 * sqrt(shards) - 1`` replicas per node.

    The shards form a square grid in which each node has a cell. An edge is assigned to the
    intersection of one endpoint's row and the other's column, so a node is replicated only within
    its row and column (Jain, Liao and Willke, 2013). Hubs are greedily assigned to the least loaded
    cells and all other nodes are hashed. An unbalanced result is retried with another hash seed.
    Raises ``ConvergenceError`` if all ``draws`` attempts exceed the ``MAX_IMBALANCE`` bound. The
    result is deterministic.
    """
    grid_size = math.isqrt(shards)
    if shards < 1 or grid_size * grid_size != shards:
        raise ValueError(f"the shard count must be a square, got {shards}")
    edges = materialize(edges.select("src", "dst"))
    degrees = compute_node_degrees(edges).selectExpr(
        "xxhash64(node) AS key", "in_degree + out_degree AS degree"
    )
    hubs = degrees.sort(desc("degree"), "key").take(_HUBS_PER_SHARD * shards)

    for attempt in range(draws):
        sharded_edges = _place_on_grid(
            edges,
            _assign_hub_cells(hubs[: len(hubs) >> attempt], grid_size),
            grid_size,
            attempt,
        )
        shard_sizes = [
            row["count"] for row in sharded_edges.groupBy("shard").count().collect()
        ]
        max_size = max(shard_sizes, default=0)
        mean_size = sum(shard_sizes) / shards
        unavoidable_skew = max(
            (hub.degree - _EVENLY_PLACEABLE * mean_size for hub in hubs), default=0
        )
        if max_size <= IMBALANCE_SLACK + MAX_IMBALANCE * mean_size + max(
            unavoidable_skew, 0
        ):
            return sharded_edges
    raise ConvergenceError(
        f"{draws} draws all left a shard above {MAX_IMBALANCE} times the mean"
    )


def _assign_hub_cells(hubs: Sequence[Row], grid_size: int) -> dict[int, int]:
    """Assign each hub, highest degree first, to the cell minimising row + column + cell load."""
    row_load = [0] * grid_size
    column_load = [0] * grid_size
    cell_load = [0] * (grid_size * grid_size)
    hub_cells = {}
    for hub in hubs:
        cell = min(
            range(grid_size * grid_size),
            key=lambda c: (
                row_load[c // grid_size] + column_load[c % grid_size] + cell_load[c],
                c,
            ),
        )
        hub_cells[hub.key] = cell
        row_load[cell // grid_size] += hub.degree
        column_load[cell % grid_size] += hub.degree
        cell_load[cell] += hub.degree
    return hub_cells


def _place_on_grid(
    edges: DataFrame, hub_cells: dict[int, int], grid_size: int, seed: int
) -> DataFrame:
    def get_cell(endpoint: str) -> Column:
        hashed_cell = hash_bucket(grid_size * grid_size, endpoint, lit(seed))
        if not hub_cells:
            return hashed_cell
        keys = ", ".join(f"{key}L" for key in hub_cells)
        values = ", ".join(map(str, hub_cells.values()))
        hub_cell = expr(
            f"map_from_arrays(array({keys}), array({values}))[xxhash64({endpoint})]"
        )
        return when(expr(f"xxhash64({endpoint}) IN ({keys})"), hub_cell).otherwise(
            hashed_cell
        )

    def get_intersection(row_cell: str, column_cell: str) -> Column:
        return expr(
            f"int({row_cell} div {grid_size} * {grid_size} + {column_cell} % {grid_size})"
        )

    use_src_row = hash_bucket(2, "src", "dst", lit(seed)) == 0
    shard = when(use_src_row, get_intersection("one", "other")).otherwise(
        get_intersection("other", "one")
    )
    with_cells = edges.withColumns({"one": get_cell("src"), "other": get_cell("dst")})
    return with_cells.select("src", "dst", shard.alias("shard"))


def _get_node_replicas(sharded_edges: DataFrame) -> DataFrame:
    """Return one row per node replica, so window partitions are bounded by the shard count."""
    return (
        sharded_edges.select(
            "shard", posexplode(array("src", "dst")).alias("end", "node")
        )
        .groupBy("node", "shard")
        .agg(count_if(col("end") == 0).alias("edges"))
        .withColumn("is_first", expr("shard = min(shard) OVER (PARTITION BY node)"))
    )


def _shard_aggregates() -> tuple[Column, ...]:
    return (
        total("edges").alias("edges"),
        count("*").alias("nodes"),
        count_if("is_first").alias("first_copies"),
    )


def _with_replication(per_shard: DataFrame, shards: int) -> DataFrame:
    all_shards = per_shard.sparkSession.range(shards).selectExpr("int(id) AS shard")
    replication_factor = expr(
        "try_divide(sum(nodes) OVER (), sum(first_copies) OVER ())"
    )
    return (
        all_shards.join(per_shard, "shard", "left")
        .fillna(0)
        .withColumn("replication", replication_factor)
        .drop("first_copies")
    )
