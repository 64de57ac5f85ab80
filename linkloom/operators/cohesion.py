"""Local cohesion metrics: triangle counts, clustering coefficients and neighbour overlap."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from linkloom.operators.graph import Graph, open_graph


def count_node_triangles(edges: DataFrame) -> DataFrame:
    """Return ``node, degree, triangles, clustering``, ignoring edge direction and self-loops."""
    with open_graph(edges) as graph:
        pairs = _orient_edges_by_degree(graph).select(
            "src", "dst", array_intersect("src_above", "dst_above").alias("third")
        )
        is_endpoint = col("corner") < 2
        vertices = posexplode(concat(array("src", "dst"), "third")).alias(
            "corner", "id"
        )
        counts = (
            pairs.select(size("third").alias("found"), vertices)
            .groupBy("id")
            .agg(
                count_if(is_endpoint).alias("degree"),
                F.sum(when(is_endpoint, col("found")).otherwise(1)).alias("triangles"),
            )
        )
        node_counts = graph.publish(counts, "degree", "triangles").fillna(0)
    degree = col("degree").cast("double")
    clustering = try_divide(2 * col("triangles"), degree * (degree - 1))
    return node_counts.withColumn("clustering", coalesce(clustering, lit(0.0)))


def compute_neighbour_overlap(edges: DataFrame) -> DataFrame:
    """Compute the shared target count, Jaccard index and ``mutual`` flag of each non-loop edge.

    A shared target is either the third vertex of a triangle or an endpoint with a self-loop, so a
    page's full adjacency list is never collected, regardless of its out-degree.
    """

    def build_contribution(
        left: str, right: str, shared_count: Column, mutual: Column
    ) -> Column:
        return struct(
            *_canonical_pair(left, right),
            shared_count.alias("shared"),
            mutual.alias("mutual")
        )

    def build_triangle_contributions(endpoint: str, third_vertices: Column) -> Column:
        return transform(
            third_vertices,
            lambda vertex: build_contribution(endpoint, vertex, lit(1), lit(False)),
        )

    def intersect_if_linked(direction_col: str, left: str, right: str) -> Column:
        return when(col(direction_col), array_intersect(left, right)).otherwise(array())

    num_shared_targets = size(array_intersect("src_links_to", "dst_links_to"))
    contributions = concat(
        array(
            build_contribution(
                "src", "dst", num_shared_targets, col("up") & col("down")
            )
        ),
        build_triangle_contributions(
            "src", intersect_if_linked("up", "src_above", "dst_linked_from")
        ),
        build_triangle_contributions(
            "dst", intersect_if_linked("down", "src_linked_from", "dst_above")
        ),
    )
    with open_graph(edges) as graph:
        pair_stats = (
            _orient_edges_by_degree(graph)
            .select(inline(contributions))
            .groupBy("low", "high")
            .agg(F.sum("shared").alias("shared"), F.max("mutual").alias("mutual"))
        )
        self_loops = graph.edges.where("src = dst").selectExpr("src AS id", "1 AS loop")
        nodes = graph.nodes.join(self_loops, "id", "left").fillna(0, "loop")
        links = graph.edges.where("src != dst").select(
            "*", *_canonical_pair("src", "dst")
        )
        overlap = graph.attach_both(
            links.join(pair_stats, ["low", "high"]), nodes
        ).withColumn("shared", expr("shared + dst_loop + IF(mutual, src_loop, 0)"))
        return graph.workspace.publish(
            overlap.selectExpr(
                "src_node AS src",
                "dst_node AS dst",
                "shared",
                "shared / (src_out_degree + dst_out_degree - shared) AS jaccard",
                "mutual",
            )
        )


def _canonical_pair(left: Column | str, right: Column | str) -> tuple[Column, Column]:
    return least(left, right).alias("low"), greatest(left, right).alias("high")


def _orient_edges_by_degree(graph: Graph) -> DataFrame:
    """Return one row per adjacent pair, oriented from lower degree (``src``) to higher (``dst``).

    ``up`` and ``down`` record the original edge directions. Each endpoint has a list of its
    higher-ranked neighbours (``above``), plus the outgoing (``links_to``) and incoming
    (``linked_from``) subsets. A node with d higher-ranked neighbours implies at least d * d / 2
    edges, so list length is bounded by sqrt(2 * edges).
    """
    degrees = graph.nodes.selectExpr("id", "in_degree + out_degree AS degree")
    oriented = (
        graph.attach_both(graph.edges.where("src != dst"), degrees)
        .withColumn("rises", expr("array(src_degree, src) < array(dst_degree, dst)"))
        .groupBy(expr("IF(rises, src, dst) AS src"), expr("IF(rises, dst, src) AS dst"))
        .agg(F.max("rises").alias("up"), F.max(~col("rises")).alias("down"))
    )
    oriented, _ = graph.workspace.store(oriented)
    adjacency_lists = (
        graph.nodes.select("id")
        .join(oriented.withColumnRenamed("src", "id"), "id", "left")
        .groupBy("id")
        .agg(
            collect_list("dst").alias("above"),
            collect_list(when(col("up"), col("dst"))).alias("links_to"),
            collect_list(when(col("down"), col("dst"))).alias("linked_from"),
        )
    )
    return graph.attach_both(oriented, adjacency_lists)
