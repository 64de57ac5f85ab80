"""Mergeable sketches for graph statistics that are too expensive to compute exactly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    count,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
)

from linkloom.functions.hashing import hash_bucket
from linkloom.functions.numbers import total
from linkloom.functions.triples import LINK_PREDICATE
from linkloom.operators.edges import drop_empty_endpoints
from linkloom.operators.graph import (
    PartitionedArcs,
    open_graph,
    receiver,
    reverse_edges,
)
from linkloom.operators.triples import classify_lines
from linkloom.plans.scratch import checkpoint

# Log2 of the HyperLogLog register counts: standard errors of 0.8% per file and 4.6% per page.
FILE_SKETCH_BITS = 14
REACH_SKETCH_BITS = 9

# Memory cost of a sketch relative to an edge. Tasks sort one sketch per edge before merging.
_SKETCH_WIDTH = 16

# Count-Min sketch dimensions: row count, and counters per row for each possible heavy hitter.
_COUNT_MIN_DEPTH = 4
_COUNTERS_PER_TARGET = 16

FILE_SKETCH_SCHEMA = "file string, link_lines bigint, links binary, nodes binary"


def sketch_files(lines: DataFrame, predicate: str = LINK_PREDICATE) -> DataFrame:
    """Compute exact ``link_lines`` and HLL sketches of distinct links and nodes per ``file``."""

    def build_sketch(col: Column | str) -> Column:
        return hll_sketch_agg(col, FILE_SKETCH_BITS)

    # Page names never contain a slash, so the concatenated key uniquely identifies the link.
    link_key = concat("src", lit("/"), "dst")
    return (
        classify_lines(lines, predicate)
        .groupBy("file")
        .agg(
            count("src").alias("link_lines"),
            build_sketch(link_key).alias("links"),
            hll_union(build_sketch("src"), build_sketch("dst")).alias("nodes"),
        )
    )


def estimate_graph_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct links and nodes per file (scope ``file``) and overall (scope ``all``)."""

    def estimate(sketch: Column | str) -> Column:
        return coalesce(hll_sketch_estimate(sketch), lit(0))

    per_file = sketches.select(
        lit("file").alias("scope"),
        "file",
        "link_lines",
        estimate("links").alias("num_links"),
        estimate("nodes").alias("num_nodes"),
    )
    overall = sketches.agg(
        lit("all"),
        lit(""),
        total("link_lines"),
        estimate(hll_union_agg("links")),
        estimate(hll_union_agg("nodes")),
    )
    return per_file.union(overall)


def find_frequent_targets(pairs: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return ``dst, mentions, total`` for targets with at least ``1 / one_in`` of all mentions.

    The first pass builds a fixed-size Count-Min sketch. It never underestimates, so every counter
    of a heavy hitter meets the threshold, and each sketch row has at most ``one_in`` such counters.
    The second pass computes exact counts only for targets whose counters all meet the threshold.
    This avoids shuffling one row per page.
    """
    targets = drop_empty_endpoints(pairs).select("dst")
    width = _COUNTERS_PER_TARGET * one_in
    counters = [
        hash_bucket(width, lit(row), "dst") + row * width
        for row in range(_COUNT_MIN_DEPTH)
    ]
    sketch = targets.select(explode(array(*counters)).alias("counter")).groupBy(
        "counter"
    )
    sketch, metrics = checkpoint(sketch.count(), increments=total("count"))
    total_mentions = metrics["increments"] // _COUNT_MIN_DEPTH
    is_frequent = F.col("count") * one_in >= total_mentions
    heavy_counters = [row.counter for row in sketch.where(is_frequent).collect()]
    candidates = targets.where(
        least(*(counter.isin(heavy_counters) for counter in counters))
    )
    counts = candidates.groupBy("dst").count().where(is_frequent)
    return counts.selectExpr("dst", "count AS mentions", f"{total_mentions}L AS total")


def approx_reach(edges: DataFrame, clicks: int = 3) -> DataFrame:
    """Estimate how many pages each node reaches within 1 to ``clicks`` hops, including itself.

    Returns ``node, reach_1, ...``, where ``reach_1`` is exact. For each further hop, every page
    merges its targets' sketches, as in HyperANF (Boldi, Rosa and Vigna, 2011), so the cost does
    not grow with neighbourhood size.
    """
    with open_graph(edges, width=_SKETCH_WIDTH) as graph:
        reversed_edges = reverse_edges(graph.edges.where("src != dst")).union(
            graph.self_arcs()
        )
        arcs = PartitionedArcs(graph.workspace, reversed_edges, graph.hubs("in_degree"))
        state = reversed_edges.groupBy(receiver()).agg(
            hll_sketch_agg("src", REACH_SKETCH_BITS).alias("sketch"),
            count("*").alias("reach_1"),
        )
        reach_cols = ["reach_1"]
        for distance in range(2, clicks + 1):
            previous_reach = (
                expr(f"max(IF(src = dst, {name}, NULL)) AS {name}")
                for name in reach_cols
            )
            merged = (
                arcs.send(state.checkpoint())
                .groupBy(receiver())
                .agg(hll_union_agg("sketch").alias("sketch"), *previous_reach)
            )
            estimate = greatest(reach_cols[-1], hll_sketch_estimate("sketch"))
            reach_cols.append(f"reach_{distance}")
            state = merged.withColumn(reach_cols[-1], estimate)
        return graph.publish(state, *reach_cols)
