"""Find near-duplicate pages, such as copies of a template, by out-link similarity."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from linkloom.operators.graph import Graph, open_graph
from linkloom.plans.ordering import number_rows
from linkloom.plans.skew import HotKeys, lookup_join

# Many-to-many joins produce quadratic output per key, so use a low threshold for salting.
_CROWDED = 500


def find_similar_pages(
    edges: DataFrame, threshold: float = 0.8, min_targets: int = 5
) -> DataFrame:
    """Return all pairs ``node_a < node_b`` whose target sets have ``jaccard >= threshold``.

    Pages with identical target sets are compared once, through a representative. Other pairs are
    compared only if they share one of their least frequent targets, a necessary condition for
    similarity (prefix filtering; Xiao et al., 2008). This keeps high in-degree targets from
    generating candidates, with no false negatives.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must lie above 0 and at most at 1, got {threshold}"
        )
    with open_graph(edges) as graph:
        members = _group_by_target_set(graph, min_targets)
        representatives = members.where("id = model")
        targets = _order_targets_by_frequency(
            graph, representatives.select("id", "size")
        )
        candidates = _candidates(targets, Fraction(str(threshold)))
        similar_pairs = _compute_jaccard(graph, candidates, targets).where(
            col("jaccard") >= threshold
        )
        duplicate_groups = representatives.where("copies > 1")
        self_pairs = duplicate_groups.selectExpr(
            "id AS small", "id AS large", "1d AS jaccard"
        )
        return graph.workspace.publish(
            _expand_to_page_pairs(similar_pairs.unionByName(self_pairs), members)
        )


def _group_by_target_set(graph: Graph, min_targets: int) -> DataFrame:
    """Group pages by target set, adding the representative (``model``) and count (``copies``)."""
    target_sets = (
        graph.edges.groupBy(col("src").alias("id"))
        .agg(
            count("*").alias("size"),
            expr("bit_xor(xxhash64(1, dst)) AS first_hash"),
            expr("bit_xor(xxhash64(2, dst)) AS second_hash"),
        )
        .where(col("size") >= min_targets)
        .join(graph.nodes.select("id", "node"), "id")
        .checkpoint()
    )
    fingerprint_cols = ["size", "first_hash", "second_hash"]
    groups = target_sets.groupBy(*fingerprint_cols).agg(
        F.min("id").alias("model"), count("*").alias("copies")
    )
    return graph.workspace.store(
        lookup_join(target_sets, groups, fingerprint_cols, max_rows=graph.num_sources)
    )[0]


def _order_targets_by_frequency(graph: Graph, representatives: DataFrame) -> DataFrame:
    """Number each page's targets by ascending in-degree, returning ``src, size, dst, place``."""
    targets = graph.attach(graph.edges, "src", representatives).withColumnRenamed(
        "src_size", "size"
    )
    with_in_degree = graph.attach(targets, "dst", graph.nodes.select("id", "in_degree"))
    numbered = number_rows(
        with_in_degree.checkpoint(), ["dst_in_degree", "dst"], "place", ["src"]
    )
    return graph.workspace.store(numbered.drop("dst_in_degree"))[0]


def _candidates(targets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate ``small, large`` candidate pairs using prefix, length and positional filters.

    The overlap is known exactly up to the last target shared by both prefixes. Any further overlap
    is bounded by the shorter suffix, which prunes most pairs before the full sets are compared.
    """

    def select_prefix(min_overlap_ratio: Fraction, side: str) -> DataFrame:
        remaining = col("size") - col("place") + 1
        prefix_targets = targets.where(
            _meets_ratio_threshold(remaining, min_overlap_ratio, col("size"))
        )
        side_exprs = (
            f"src AS {side}",
            f"size AS {side}_size",
            f"size - place AS {side}_left",
        )
        return prefix_targets.selectExpr("dst", *side_exprs)

    large = select_prefix(threshold, "large")
    small = select_prefix(2 * threshold / (1 + threshold), "small")
    return (
        HotKeys.find(large, ["dst"], _CROWDED)
        .join(large, small, ["dst"])
        .where("array(small_size, small) < array(large_size, large)")
        .where(_meets_ratio_threshold(col("small_size"), threshold, col("large_size")))
        .groupBy("small", "large", expr("small_size + large_size AS sizes"))
        .agg(expr("count(*) + min(least(small_left, large_left)) AS most_shared"))
        .where(
            _meets_ratio_threshold(
                col("most_shared"), threshold / (1 + threshold), col("sizes")
            )
        )
        .drop("most_shared")
    )


def _compute_jaccard(
    graph: Graph, candidates: DataFrame, targets: DataFrame
) -> DataFrame:
    """Compute each pair's Jaccard similarity with joins, so no target set has to fit in one row."""
    probes = graph.all_hubs.join(
        targets.selectExpr("src AS small", "dst"), candidates, ["small"]
    )
    return (
        probes.join(targets.selectExpr("src AS large", "dst"), ["large", "dst"])
        .groupBy("small", "large", "sizes")
        .agg(expr("count(*) / (sizes - count(*)) AS jaccard"))
        .drop("sizes")
    )


def _expand_to_page_pairs(
    representative_pairs: DataFrame, members: DataFrame
) -> DataFrame:
    """Expand pairs of group representatives into all pairs of their member pages."""
    hot_keys = HotKeys.from_sizes(
        members.where("id = model"), ["model"], "copies", _CROWDED
    )
    pairs = representative_pairs
    for side in ("small", "large"):
        pages = members.selectExpr(f"model AS {side}", f"node AS {side}_node")
        pairs = hot_keys.join(pages, pairs, [side])
    return pairs.where("small != large OR small_node < large_node").selectExpr(
        "least(small_node, large_node) AS node_a",
        "greatest(small_node, large_node) AS node_b",
        "jaccard",
    )


def _meets_ratio_threshold(part: Column, min_ratio: Fraction, total: Column) -> Column:
    return part * min_ratio.denominator >= total * min_ratio.numerator
