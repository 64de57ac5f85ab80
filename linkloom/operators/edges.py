"""Edge table operators: cleaning, degrees, counts and dictionary encoding."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    posexplode,
    size,
    sort_array,
    when,
)

from linkloom.functions.numbers import total
from linkloom.plans.ordering import number_rows
from linkloom.plans.skew import HotKeys


def has_both_endpoints() -> Column:
    """Return whether ``src`` and ``dst`` are both non-null and non-empty."""
    return (col("src") != "") & (col("dst") != "")


def drop_empty_endpoints(raw_edges: DataFrame) -> DataFrame:
    """Drop edges with a null or empty endpoint."""
    return raw_edges.where(has_both_endpoints())


def deduplicate_edges(raw_edges: DataFrame) -> DataFrame:
    """Return the distinct ``src, dst`` edges with both endpoints set, including self-loops."""
    return drop_empty_endpoints(raw_edges).select("src", "dst").distinct()


def build_weighted_edges(raw_edges: DataFrame) -> DataFrame:
    """Return the distinct valid edges with their occurrence count as ``weight``."""
    return (
        drop_empty_endpoints(raw_edges)
        .groupBy("src", "dst")
        .agg(count("*").alias("weight"))
    )


def get_vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as ``node``."""
    return edges.select(explode(array("src", "dst")).alias("node")).distinct()


def compute_node_degrees(edges: DataFrame) -> DataFrame:
    """Return ``node, in_degree, out_degree``. A self-loop counts towards both degrees."""
    endpoints = edges.select(posexplode(array("src", "dst")).alias("end", "node"))
    return endpoints.groupBy("node").agg(
        count_if(col("end") == 1).alias("in_degree"),
        count_if(col("end") == 0).alias("out_degree"),
    )


def classify_nodes(degrees: DataFrame) -> DataFrame:
    """Add a ``kind`` column: ``dangling`` (no out-links), ``orphan`` (no in-links) or ``linked``."""
    kind = (
        when(col("out_degree") == 0, "dangling")
        .when(col("in_degree") == 0, "orphan")
        .otherwise("linked")
    )
    return degrees.withColumn("kind", kind)


def compute_degree_distribution(edges: DataFrame) -> DataFrame:
    """Count nodes per direction and degree, with the fraction that have at least that degree.

    Each window partition has one row per distinct degree, at most 1 + sqrt(2E) for E edges.
    """
    degrees = compute_node_degrees(edges).select(
        col("in_degree").alias("in"), col("out_degree").alias("out")
    )
    counts = (
        degrees.unpivot([], ["in", "out"], "direction", "degree")
        .groupBy("direction", "degree")
        .agg(count("*").alias("nodes"))
    )
    window = Window.partitionBy("direction")
    cumulative_nodes = F.sum("nodes").over(window.orderBy(desc("degree")))
    return counts.withColumn(
        "share_at_least", cumulative_nodes / F.sum("nodes").over(window)
    )


def compute_graph_counts(raw_edges: DataFrame) -> DataFrame:
    """Return one row of exact node and link counts. ``raw_edges`` need not be cleaned first.

    Grouping by unordered pair deduplicates edges and finds mutual links in the same shuffle.
    """
    src = col("src")
    dst = col("dst")
    has_forward = col("up")
    has_reverse = col("down")
    linked_pairs = (
        drop_empty_endpoints(raw_edges)
        .groupBy(least(src, dst).alias("low"), greatest(src, dst).alias("high"))
        .agg(F.max(src <= dst).alias("up"), F.max(src >= dst).alias("down"))
    )
    is_low = col("end") == 0
    is_loop = col("low") == col("high")
    node_stats = (
        linked_pairs.select("*", posexplode(array("low", "high")).alias("end", "node"))
        .groupBy("node")
        .agg(
            F.max(when(is_low, has_forward).otherwise(has_reverse)).alias("links_out"),
            F.max(when(is_low, has_reverse).otherwise(has_forward)).alias("linked_to"),
            count_if(is_low).alias("pairs"),
            count_if(is_low & is_loop).alias("loops"),
            count_if(is_low & ~is_loop & has_forward & has_reverse).alias("mutual"),
        )
    )
    return node_stats.agg(
        count("*").alias("num_nodes"),
        total(col("pairs") + col("mutual")).alias("num_links"),
        count_if("links_out").alias("nodes_with_outlinks"),
        count_if("linked_to").alias("nodes_with_inlinks"),
        total("loops").alias("self_loops"),
        total("mutual").alias("mutual_pairs"),
    )


def build_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Return ``src, outlinks, out_degree`` with each page's targets in one sorted array.

    Each array must fit in a single row. No other operator depends on this format; use
    ``build_adjacency_chunks`` if a page can have many millions of out-links.
    """
    adjacency_lists = edges.groupBy("src").agg(
        sort_array(collect_list("dst")).alias("outlinks")
    )
    return adjacency_lists.withColumn("out_degree", size("outlinks").cast("bigint"))


def build_adjacency_chunks(edges: DataFrame, chunk_size: int = 1000) -> DataFrame:
    """Return ``src, chunk, outlinks`` with sorted targets in chunks of at most ``chunk_size``."""
    numbered = number_rows(edges.select("src", "dst"), ["dst"], "place", ["src"])
    chunk = floor((col("place") - 1) / chunk_size).alias("chunk")
    return numbered.groupBy("src", chunk).agg(
        sort_array(collect_list("dst")).alias("outlinks")
    )


def assign_node_ids(edges: DataFrame) -> DataFrame:
    """Return ``node, id`` with contiguous zero-based ids assigned in node name order."""
    return number_rows(get_vertices(edges), ["node"], "id").withColumn(
        "id", col("id") - 1
    )


def encode_edges(edges: DataFrame, node_ids: DataFrame) -> DataFrame:
    """Return ``src, dst, src_id, dst_id`` using a ``node, id`` lookup table."""
    encoded = edges
    for endpoint in ("src", "dst"):
        lookup = node_ids.select(
            col("node").alias(endpoint), col("id").alias(f"{endpoint}_id")
        )
        encoded = HotKeys.find(edges, [endpoint]).join(encoded, lookup, [endpoint])
    return encoded.select("src", "dst", "src_id", "dst_id")
