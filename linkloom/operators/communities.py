"""Community detection by label propagation, ignoring direction, duplicates and self-loops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    sqrt,
    struct,
)

from linkloom.operators.graph import Graph, open_graph
from linkloom.plans.neighbourhoods import PARTITION_COLUMN
from linkloom.plans.scratch import ensure_checkpointed
from linkloom.plans.skew import lookup_join
from linkloom.plans.workspace import repeat

VOTE_WEIGHT_SCALE = 1_000_000


def label_communities(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Return ``node, community, size`` using deterministic label propagation.

    Each community is named after the node its label originated from.
    """
    with open_graph(edges) as graph:
        sorted_nodes = graph.nodes.select("id", "node").sort("node")
        sorted_nodes = sorted_nodes.withColumn("label", monotonically_increasing_id())
        seed_labels, _ = graph.workspace.store(sorted_nodes)
        labels = propagate_labels(
            graph.undirected(), seed_labels.drop("node"), iterations
        ).checkpoint()
        communities = (
            labels.groupBy("label")
            .agg(count("*").alias("size"))
            .join(seed_labels.selectExpr("label", "node AS community"), "label")
        )
        assignments = lookup_join(
            labels, communities, ["label"], max_rows=graph.num_nodes
        )
        return graph.publish(assignments, "community", "size")


def propagate_labels(graph: Graph, labels: DataFrame, iterations: int) -> DataFrame:
    """Iteratively assign each node the ``label`` with the highest vote in its neighbourhood.

    ``graph`` must be undirected. Votes are down-weighted by the voter's degree so that hubs do not
    dominate, and ties go to the smallest label. Only labels are shuffled; votes are aggregated
    within the receiving node's partition.
    """
    vote_weight = floor(
        VOTE_WEIGHT_SCALE / sqrt(greatest(col("out_degree") - 1, lit(1)))
    )
    weights = graph.nodes.select("id", vote_weight.alias("vote"))
    neighbourhoods = graph.around
    vote_sum = F.sum("vote").alias("votes")
    top_label = F.min(struct(-col("votes"), "label"))["label"].alias("label")

    def select_top_label(votes: DataFrame) -> DataFrame:
        vote_totals = votes.groupBy(PARTITION_COLUMN, "id", "label").agg(vote_sum)
        return (
            vote_totals.groupBy(PARTITION_COLUMN, "id")
            .agg(top_label)
            .drop(PARTITION_COLUMN)
        )

    def update_labels(state: DataFrame) -> DataFrame:
        return neighbourhoods.gather(
            neighbourhoods.addressed(ensure_checkpointed(state).join(weights, "id")),
            select_top_label,
        )

    return repeat(update_labels, labels, iterations)
