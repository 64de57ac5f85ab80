"""Link prediction: suggest missing links for each page.

A page's candidates are the most popular pages it does not link to yet, the top targets in its
community, and the pages that link to it. Candidates are ranked by a logistic regression fitted on
training edges that were masked during community detection.
"""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    struct,
)

from linkloom.functions.hashing import hash_bucket
from linkloom.learning.holdout import split_edges
from linkloom.operators.communities import propagate_labels
from linkloom.operators.graph import Graph, open_graph, reverse_edges
from linkloom.plans.ordering import SortKeys, take_top_k_per_group, number_rows
from linkloom.plans.scratch import checkpoint
from linkloom.plans.skew import SALT, explode_range, lookup_join

SUGGESTIONS = 10

# Exclude a hidden edge from its own degree features to avoid label leakage.
FEATURES = {
    "popularity": "log1p(in_degree - int(hidden))",
    "activity": "log1p(out_degree - int(hidden))",
    "links_back": "double(links_back)",
    "community_votes": "log1p(votes)",
    "community_share": "sqrt(votes / members)",
}

_VOTING_ITERATIONS = 5
# Ranked pages are grouped into chunks of this size, so most sources join to a single chunk.
_RUN = 32
# Memory footprint of a candidate row, including its page name, relative to an edge row.
_OFFER_WIDTH = 3

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LinkSuggestions:
    """Suggested links (``src, position, dst, score``) and their hit counts on held-out links.

    ``hits`` is for the model and ``baseline_hits`` for the popularity baseline.
    """

    suggestions: DataFrame
    hits: int
    baseline_hits: int


def fit_link_suggestions(edges: DataFrame, k: int = SUGGESTIONS) -> LinkSuggestions:
    """Suggest up to ``k`` new targets per training source and evaluate on held-out edges."""
    training, held_out = split_edges(edges)
    with open_graph(training) as graph:
        candidates = graph.workspace.publish(
            _add_candidate_features(graph, _generate_candidates(graph, k))
        )
    unlinked = candidates.where("NOT hidden").withColumn(
        "score", _fit_score(candidates)
    )
    model_top_k = _select_top_k(unlinked, [desc("score"), "dst"], k)
    baseline_top_k = _select_top_k(unlinked.dropna(subset="place"), ["place"], k)
    hits = [
        _count_hits(suggestions, held_out)
        for suggestions in (model_top_k, baseline_top_k)
    ]
    log.info("suggestions hit %d held-out links; the most linked pages hit %d", *hits)
    return LinkSuggestions(model_top_k, *hits)


def _count_hits(suggestions: DataFrame, links: DataFrame) -> int:
    """Count suggestions in ``links``, joining on ``src`` only to avoid shuffling suggestions."""
    joined = suggestions.join(links.selectExpr("src", "dst AS linked"), "src")
    return joined.agg(count_if(col("dst") == col("linked"))).first()[0]


def _generate_candidates(graph: Graph, k: int) -> DataFrame:
    """Return candidate pairs with raw features, excluding existing edges unless ``hidden``.

    Candidates already include the ``target`` name and ``in_degree``, so they are shuffled only
    once: by source, with salting if the graph has hubs.
    """
    candidates = edges = graph.edges.withColumn(
        "hidden", hash_bucket(10, "src", "dst") == 0
    )
    for candidate_set in (
        _popularity_candidates(graph, k),
        _community_candidates(graph, edges.where("NOT hidden"), 2 * k),
        _join_target_features(graph, reverse_edges(graph.edges)).withColumn(
            "links_back", lit(True)
        ),
    ):
        candidates = candidates.unionByName(candidate_set, allowMissingColumns=True)
    agg_exprs = [
        F.max(name).alias(name) for name in candidates.drop("src", "dst").columns
    ]
    graph.workspace.size_for(
        _OFFER_WIDTH * (4 * graph.num_edges + 3 * k * graph.num_sources)
    )
    partition_cols = ["src"]
    if graph.all_hubs:
        candidates, partition_cols = graph.all_hubs.split(
            candidates, partition_cols, by=["dst"]
        ), ["src", SALT]
    return (
        candidates.repartition(*partition_cols)
        .groupBy(*partition_cols, "dst")
        .agg(*agg_exprs)
        .where("place IS NOT NULL OR votes IS NOT NULL OR links_back")
        .where("src != dst AND hidden IS NOT FALSE")
        .fillna({"hidden": False, "votes": 0, "members": 1, "links_back": False})
    )


def _select_targets(graph: Graph) -> DataFrame:
    return graph.nodes.selectExpr("id AS dst", "node AS target", "in_degree")


def _join_target_features(graph: Graph, rows: DataFrame) -> DataFrame:
    return graph.all_hubs.join(rows, _select_targets(graph), ["dst"])


def _top_candidates_per_source(
    sources: DataFrame, ranked: DataFrame, k: int, *keys: str
) -> DataFrame:
    """Join each source on ``keys`` to the ``ranked`` rows at positions 0 to ``out_degree + k``."""
    ranked = ranked.withColumn("place", col("place") - 1)
    pages = collect_list(struct(*ranked.drop(*keys).columns)).alias("pages")
    chunks = ranked.groupBy(*keys, expr(f"place div {_RUN} AS run")).agg(pages)
    source_chunks = explode_range(
        sources, "run", f"(out_degree + {k}) div {_RUN} + 1", ["src"]
    )
    candidates = lookup_join(source_chunks.checkpoint(), chunks, [*keys, "run"])
    candidates = candidates.select(*sources.columns, inline("pages"))
    return candidates.where(f"place <= out_degree + {k}").drop("out_degree", *keys)


def _popularity_candidates(graph: Graph, k: int) -> DataFrame:
    """Return enough top pages by in-degree to give each source at least ``k`` new targets."""
    ranked_targets = number_rows(
        _select_targets(graph), [desc("in_degree"), "target"], "place"
    )
    sources = graph.nodes.where("out_degree > 0").selectExpr("id AS src", "out_degree")
    return _top_candidates_per_source(sources, ranked_targets, k)


def _community_candidates(graph: Graph, visible: DataFrame, k: int) -> DataFrame:
    """Return the top targets of each source's community, with ``votes`` and ``members`` counts.

    Enough are returned to give each source ``k`` new targets, regardless of its existing links.
    """
    labels = graph.nodes.selectExpr("id", "id AS label")
    labels = propagate_labels(
        graph.undirected(visible), labels, _VOTING_ITERATIONS
    ).checkpoint()
    votes = graph.attach(visible, "src", labels).groupBy("src_label", "dst").count()
    votes = _join_target_features(graph, votes.toDF("label", "dst", "votes"))
    ranked_targets = number_rows(votes, [desc("votes"), "dst"], "place", ["label"])
    community_sizes = labels.groupBy("label").agg(count("*").alias("members"))
    sources = (
        graph.nodes.where("out_degree > 0")
        .select("id", "out_degree")
        .join(labels, "id")
    )
    sources = lookup_join(sources, community_sizes, ["label"], max_rows=graph.num_nodes)
    return _top_candidates_per_source(
        sources.withColumnRenamed("id", "src"), ranked_targets, k, "label"
    ).drop("place")


def _add_candidate_features(graph: Graph, candidates: DataFrame) -> DataFrame:
    """Add ``out_degree`` and replace IDs with page names, keeping only sources with out-links."""
    sources = graph.nodes.where("out_degree > 0").selectExpr(
        "id AS src", "node", "out_degree"
    )
    if graph.all_hubs:
        joined = candidates.join(
            graph.all_hubs.replicate(sources, ["src"]), ["src", SALT]
        ).drop(SALT)
    else:
        joined = candidates.join(sources, "src")
    return joined.withColumns({"src": col("node"), "dst": col("target")}).drop(
        "node", "target"
    )


def _fit_score(candidates: DataFrame) -> Column:
    """Fit a logistic regression and return the log-odds that a candidate is a link.

    Falls back to popularity unless both classes are present. Candidates with the same label and
    rounded features are aggregated into one weighted training row.
    """
    rounded = (
        expr(f"rint(({sql}) * 10) / 10 AS {name}") for name, sql in FEATURES.items()
    )
    examples, metrics = checkpoint(
        candidates.groupBy(expr("double(hidden) AS label"), *rounded).count(),
        has_both_labels=F.min("label") < F.max("label"),
    )
    if not metrics["has_both_labels"]:
        return expr(FEATURES["popularity"])
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        examples
    )
    model = LogisticRegression(weightCol="count", regParam=1e-5, maxIter=30).fit(
        vectors
    )
    weights = zip(FEATURES.values(), model.coefficients.toArray().tolist())
    return sum((expr(sql) * weight for sql, weight in weights), lit(model.intercept))


def _select_top_k(candidates: DataFrame, order: SortKeys, k: int) -> DataFrame:
    return take_top_k_per_group(candidates, ["src"], order, k).select(
        "src", "position", "dst", "score"
    )
