"""PageRank variants (run to convergence, normalised, weighted, topic-sensitive) and HITS."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from linkloom.errors import ConvergenceError
from linkloom.functions.numbers import total
from linkloom.functions.ranks import (
    DAMPING,
    INITIAL_RANK,
    ITERATIONS,
    base_rank,
    apply_damping,
)
from linkloom.operators.graph import Graph, open_graph, receiver
from linkloom.operators.pagerank import (
    RANKING_WIDTH,
    RankLoop,
    init_ranks,
    build_power_iteration_step,
    sanitize_rank,
)
from linkloom.plans.scratch import checkpoint
from linkloom.plans.workspace import STEPS_PER_CHECKPOINT, repeat

TOPICS_PER_PASS = 16

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ConvergedRanking:
    """Converged ``node, rank`` with the iteration count, final maximum change and error bound."""

    ranks: DataFrame
    iterations: int
    max_change: float
    error_bound: float


def rank_until_converged(
    edges: DataFrame,
    tolerance: float = 5e-4,
    damping: float = DAMPING,
    max_iterations: int = 300,
) -> ConvergedRanking:
    """Iterate until the relative error of every rank is provably within ``tolerance``.

    A page's error is the sum of the last changes, each damped along all paths to the page. Changes
    of at most c times the base rank thus bound the relative error by c. Changes of at most c times
    the page's own rank bound it by c times ``_mean_path_length_bound``. The absolute and relative
    tolerances are combined, so a hub need not converge to the absolute precision of the
    lowest-ranked page.

    No rank depends on a dangling node, so those are ranked only in the iterations being compared.
    """
    with open_graph(edges, width=RANKING_WIDTH) as graph:
        loop = RankLoop.copartitioned(graph, damping, defer_dead_ends=True)
        change = F.abs(col("rank") - col("previous"))
        tolerance_scale = base_rank(damping) + col("rank") / _mean_path_length_bound(
            graph.num_nodes, damping
        )
        state, iteration, error_bound = loop.start, 0, math.inf
        while iteration < max_iterations:
            steps = min(2 * STEPS_PER_CHECKPOINT, max_iterations - iteration)
            previous = replace(loop, start=state).state_after(steps - 1).checkpoint()
            state, iteration = loop.step(previous).checkpoint(), iteration + steps
            joined = state.join(
                previous.select("id", col("rank").alias("previous")), "id"
            )
            max_change, scaled_residual = (
                joined.agg(F.max(change), F.max(change / tolerance_scale))
                .fillna(0)
                .first()
            )
            error_bound = (
                2 * scaled_residual / (1 - scaled_residual)
                if scaled_residual < 1
                else math.inf
            )
            log.info(
                "iteration %d: largest change %.3g, error below %.3g",
                iteration,
                max_change,
                error_bound,
            )
            if error_bound <= tolerance:
                return ConvergedRanking(
                    loop.finish(state), iteration, max_change, error_bound
                )
    raise ConvergenceError(
        f"after {iteration} iterations the error bound is {error_bound:.3g}, not {tolerance}"
    )


def _mean_path_length_bound(nodes: int, damping: float) -> int:
    """Return an upper bound on the mean length of the paths contributing to a rank, plus one.

    Paths longer than ``length`` contribute under one base rank in total, even weighted by length.
    """
    length = 1
    while nodes * damping**length * (length + 1) > (1 - damping) ** 2:
        length += 1
    return length + 1


def rank_normalized(
    edges: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return ``node, rank`` as probabilities, redistributing dangling-node rank to all pages."""
    with open_graph(edges, width=RANKING_WIDTH) as graph:
        num_nodes = max(graph.num_nodes, 1)
        state = init_ranks(graph.nodes.select("id", "out_degree"))
        dangling_metrics = {"rank": graph.num_nodes - graph.num_sources}
        dangling_rank = total("rank", col("out_degree") == 0)
        for _ in range(iterations):
            base = base_rank(damping) + damping * dangling_metrics["rank"] / num_nodes
            step = build_power_iteration_step(
                graph, {"rank": apply_damping(col("rank"), damping, base)}
            )
            state, dangling_metrics = checkpoint(step(state), rank=dangling_rank)
        return graph.publish(state, (col("rank") / num_nodes).alias("rank"))


def rank_weighted(
    edges: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return ``node, rank`` with contributions proportional to each edge's positive ``weight``."""
    with open_graph(edges, "weight", width=RANKING_WIDTH) as graph:
        weighted_degrees = graph.edges.groupBy(col("src").alias("id")).agg(
            F.sum("weight").alias("out_degree")
        )
        nodes = graph.workspace.keep(
            graph.nodes.select("id").join(weighted_degrees, "id", "left")
        )
        step = build_power_iteration_step(
            graph, {"rank": apply_damping(col("rank"), damping)}, nodes, col("weight")
        )
        return graph.publish(repeat(step, init_ranks(nodes), iterations), "rank")


def rank_with_warm_start(
    edges: DataFrame,
    previous_ranks: DataFrame,
    iterations: int,
    damping: float = DAMPING,
) -> DataFrame:
    """Return ``node, rank`` after iterating from the ``node, rank`` rows of ``previous_ranks``."""
    with open_graph(edges, width=RANKING_WIDTH) as graph:
        loop = RankLoop.copartitioned(graph, damping)
        ranked_nodes = graph.annotate(previous_ranks.select("node", "rank"))
        initial_state = ranked_nodes.select(
            "id", "out_degree", sanitize_rank().alias("rank")
        )
        return loop.finish(repeat(loop.step, initial_state, iterations))


def rank_damping_sweep(
    edges: DataFrame, damping_percents: Sequence[int], iterations: int = ITERATIONS
) -> DataFrame:
    """Return ``damping_percent, node, rank``, computing one column per factor to share shuffles."""
    updates = {
        str(percent): apply_damping(col(str(percent)), percent / 100)
        for percent in damping_percents
    }
    with open_graph(edges, width=RANKING_WIDTH) as graph:
        initial_ranks = {name: lit(INITIAL_RANK) for name in updates}
        initial_state = graph.nodes.select("id", "out_degree").withColumns(
            initial_ranks
        )
        wide_df = graph.publish(
            repeat(
                build_power_iteration_step(graph, updates), initial_state, iterations
            ),
            *updates,
        )
    long_df = wide_df.unpivot("node", list(updates), "damping_percent", "rank")
    return long_df.select(col("damping_percent").cast("int"), "node", "rank")


def rank_by_topic(
    edges: DataFrame,
    labels: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Run topic-sensitive PageRank, seeded by the ``node, topic`` rows of ``labels``.

    Returns ``topic, node, rank`` for positive ranks only.
    """
    with open_graph(edges, width=RANKING_WIDTH) as graph:
        seeds = labels.where("topic != ''").select("node", "topic").distinct()
        seeds, _ = graph.workspace.store(seeds.withColumn("weight", lit(1.0)))
        ranks = compute_personalized_ranks(
            graph, graph.nodes.join(seeds, "node"), iterations, damping
        )
        ranked_nodes = graph.nodes.join(ranks, "id")
        return graph.workspace.publish(ranked_nodes.select("topic", "node", "rank"))


def compute_personalized_ranks(
    graph: Graph, seeds: DataFrame, iterations: int, damping: float = DAMPING
) -> DataFrame:
    """Run personalized PageRank and return ``id, topic, rank`` for positive ranks only.

    The ``id, topic, weight`` seeds define both the initial ranks and the teleport weights. Topics
    are processed in batches of ``TOPICS_PER_PASS``, one column each, so that they share shuffles.
    """
    seeds, _ = graph.workspace.store(seeds.select("id", "topic", "weight"))
    topics = seeds.select("topic").distinct().sort("topic")
    batch_results = [seeds.withColumnRenamed("weight", "rank").limit(0)]
    while topic_batch := [row.topic for row in topics.take(TOPICS_PER_PASS)]:
        batch_results.append(
            _rank_topics(graph, seeds, topic_batch, iterations, damping)
        )
        topics = topics.where(col("topic") > topic_batch[-1])
    return reduce(DataFrame.unionByName, batch_results).where("rank > 0")


def _rank_topics(
    graph: Graph,
    seeds: DataFrame,
    topics: Sequence[str],
    iterations: int,
    damping: float,
) -> DataFrame:
    """Rank a batch of topics; topic N's seed weight is in ``seed_N`` and its rank in ``rank_N``."""
    weights, seed_ranks, result_structs = [], {}, []
    for index, topic in enumerate(topics):
        seed_col, rank_col = f"seed_{index}", f"rank_{index}"
        weights.append(total("weight", col("topic") == topic).alias(seed_col))
        seed_ranks[rank_col] = coalesce(seed_col, lit(0.0))
        result_structs.append(
            struct(lit(topic).alias("topic"), col(rank_col).alias("rank"))
        )
    base = base_rank(damping)
    updates = {
        rank_col: apply_damping(col(rank_col), damping, seed_rank * base)
        for rank_col, seed_rank in seed_ranks.items()
    }

    seed_weights = seeds.where(col("topic").isin(topics)).groupBy("id").agg(*weights)
    nodes = (
        graph.nodes.select("id", "out_degree")
        .join(seed_weights, "id", "left")
        .checkpoint()
    )
    state = repeat(
        build_power_iteration_step(graph, updates, nodes),
        nodes.withColumns(seed_ranks),
        iterations,
    )
    return state.checkpoint().select("id", inline(array(*result_structs)))


def hubs_and_authorities(edges: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Compute ``node, hub, authority`` with Kleinberg's HITS; each of the two scores sums to 1.

    Normalisation commutes with the sums, so it is applied only at checkpoints, where the total is
    available without an extra pass.
    """
    if iterations < 1:
        raise ValueError(f"at least one iteration is needed, got {iterations}")
    target = receiver()
    score_sum = F.sum("score").alias("score")

    def normalize(scores: DataFrame) -> DataFrame:
        checkpointed, metrics = checkpoint(scores, sum=total("score"))
        return checkpointed.withColumn("score", col("score") / metrics["sum"])

    with open_graph(edges) as graph:
        hub = graph.nodes.select("id", lit(1.0).alias("score"))
        for remaining in reversed(range(iterations)):
            authority = graph.forward.send(hub).groupBy(target).agg(score_sum)
            if remaining == 0:
                authority = normalize(authority)
            hub = graph.backward.send(authority).groupBy(target).agg(score_sum)
            if remaining % STEPS_PER_CHECKPOINT == 0:
                hub = normalize(hub)
        scores = (
            graph.named(hub.withColumnRenamed("score", "hub"))
            .join(authority.withColumnRenamed("score", "authority"), "id", "left")
            .select("node", "hub", "authority")
        )
        return graph.workspace.publish(scores.fillna(0.0))
