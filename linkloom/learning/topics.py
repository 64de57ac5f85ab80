"""Predict a topic for each page from the link graph and editor-assigned labels."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, lit, struct

from linkloom.learning.holdout import TEST, TRAIN, role
from linkloom.operators.graph import open_graph
from linkloom.operators.rank_variants import compute_personalized_ranks
from linkloom.plans.skew import lookup_join

UNLABELLED = "unlabelled"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PageTopics:
    """Predictions (``node, role, predicted_topic``), test accuracy and a majority-class baseline.

    ``unreached`` counts the pages that no label reached, which default to the majority topic.
    """

    predictions: DataFrame
    accuracy: float | None
    baseline_accuracy: float | None
    unreached: int


def propagate_topic_labels(
    edges: DataFrame, labels: DataFrame, iterations: int = 4
) -> PageTopics:
    """Propagate the training labels over the undirected graph (Zhou et al., 2004).

    A page is labelled if it has exactly one distinct topic in ``labels`` (``node, topic``).
    Frequent topics are down-weighted to offset class imbalance. Pages more than ``iterations`` hops
    from every training label default to the majority topic and are counted as unreached. Test
    labels are used only for evaluation.
    """
    unambiguous_labels = (
        labels.where("topic != ''")
        .groupBy("node")
        .agg(F.min("topic").alias("topic"), F.max("topic").alias("last"))
        .where("topic = last")
        .select("node", "topic", role("node").alias("role"))
    )
    with open_graph(edges) as graph:
        pages = (
            graph.annotate(unambiguous_labels)
            .select("id", "topic", "role")
            .checkpoint()
        )
        train = pages.where(col("role") == TRAIN)
        counts = train.groupBy("topic").count()
        majority_topic = counts.agg(
            F.min(struct(-col("count"), "topic"))["topic"]
        ).first()[0]

        undirected_graph = graph.undirected()
        seeds = lookup_join(train, counts, ["topic"], max_rows=graph.num_nodes)
        seeds = seeds.join(undirected_graph.nodes, "id")
        seeds = seeds.withColumn("weight", expr("sqrt(out_degree / count)"))
        top_topic = F.min(struct(-F.round("rank", 12), "topic"))["topic"].alias(
            "strongest"
        )
        propagated = (
            compute_personalized_ranks(undirected_graph, seeds, iterations)
            .groupBy("id")
            .agg(top_topic)
        )
        predictions = graph.publish(
            pages.join(propagated, "id", "left"),
            coalesce("role", lit(UNLABELLED)).alias("role"),
            coalesce("strongest", lit(majority_topic)).alias("predicted_topic"),
            "topic",
            "strongest",
        )
    hits = (
        col("topic") == pred for pred in (col("predicted_topic"), lit(majority_topic))
    )
    test_predictions = predictions.where(col("role") == TEST)
    accuracies = test_predictions.agg(*(avg(hit.cast("int")) for hit in hits)).first()
    log.info(
        "test accuracy %s; always answering the commonest topic gives %s", *accuracies
    )
    if unreached := predictions.where("strongest IS NULL").count():
        log.warning(
            "%d pages lie over %d links from every label", unreached, iterations
        )
    return PageTopics(predictions.drop("topic", "strongest"), *accuracies, unreached)
