from dataclasses import replace

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from linkloom.errors import ConvergenceError
from linkloom.operators import graph as graphs
from linkloom.operators import pagerank, rank_insights, rank_variants
from linkloom.operators.edges import build_weighted_edges
from tests import brute_force
from tests.support import (
    collect_by_key,
    create_edges_df,
    load_link_edges,
    get_physical_plan,
    rows_of,
    table,
)

EXAMPLE_GRAPH = [tuple(pair) for pair in ("AB", "AC", "BC", "CA", "CF", "DC", "EE")]
EXPECTED_RANKS_BY_ITERATION = {
    0: [1, 1, 1, 1, 1, 1],
    2: [1.116875, 0.394375, 1.010625, 0.15, 1, 1.116875],
    10: [0.494396193, 0.361180619, 0.799769674, 0.15, 1, 0.494396193],
}

parametrize_strategies = pytest.mark.parametrize(
    "rank", [pagerank.pagerank, pagerank.pagerank_copartitioned]
)


@parametrize_strategies
@pytest.mark.parametrize("iterations", EXPECTED_RANKS_BY_ITERATION)
def test_ranks_match_hand_computed_values(spark, rank, iterations):
    expected = dict(zip("ABCDEF", EXPECTED_RANKS_BY_ITERATION[iterations]))
    ranks = rank(create_edges_df(spark, EXAMPLE_GRAPH), iterations)
    assert collect_by_key(ranks) == pytest.approx(expected, abs=1e-9)


@parametrize_strategies
def test_salting_hubs_preserves_ranks(spark, as_if_huge, rank):
    edges = brute_force.make_hub_graph()
    expected = brute_force.pagerank(edges, 7, 0.5)
    assert collect_by_key(rank(create_edges_df(spark, edges), 7, 0.5)) == pytest.approx(
        expected, rel=1e-12
    )


@pytest.mark.parametrize(
    ("edges", "has_hub"),
    [(brute_force.make_edge_case_graph(), False), (brute_force.make_hub_graph(), True)],
)
def test_iteration_shuffles_only_partial_sums(spark, as_if_huge, edges, has_hub):
    with graphs.open_graph(create_edges_df(spark, edges)) as graph:
        assert bool(graph.hubs("out_degree")) == has_hub
        loop = pagerank.RankLoop.copartitioned(graph)
        plan = get_physical_plan(loop.step(loop.state_after(1).checkpoint()))
    exchanges = [line for line in plan.splitlines() if "ENSURE_REQUIREMENTS" in line]
    assert len([line for line in exchanges if "(node#" not in line]) == 1


def test_deferring_dangling_nodes_to_last_iteration_preserves_ranks(spark, as_if_huge):
    edges = brute_force.make_hub_graph() | {
        ("index", f"leaf{number}") for number in range(100)
    }
    expected = pytest.approx(brute_force.pagerank(edges, 3))
    with graphs.open_graph(create_edges_df(spark, edges)) as graph:
        loop = pagerank.RankLoop.copartitioned(graph)
        assert loop.early_step(loop.start).count() == graph.num_nodes
        loop = pagerank.RankLoop.copartitioned(graph, defer_dead_ends=True)
        assert loop.early_step(loop.start).count() == graph.num_sources
        assert collect_by_key(loop.run(3)) == expected
        assert (
            collect_by_key(replace(loop, early_step=None).run_timed(3)[0]) == expected
        )


def test_hash_collisions_do_not_merge_pages(spark, monkeypatch):
    monkeypatch.setattr(graphs, "name_hash", lambda name: pmod(xxhash64(name), lit(40)))
    edges = brute_force.make_edge_case_graph()
    ranks = pagerank.pagerank_copartitioned(create_edges_df(spark, edges), 3)
    assert collect_by_key(ranks) == pytest.approx(brute_force.pagerank(edges, 3))


def test_ranks_are_correct_after_cache_is_cleared(spark):
    edges = brute_force.make_edge_case_graph()
    with graphs.open_graph(create_edges_df(spark, edges)) as graph:
        loop = pagerank.RankLoop.copartitioned(graph)
        checkpointed_state = loop.state_after(2).checkpoint()
        spark.catalog.clearCache()
        ranks = loop.finish(loop.step(checkpointed_state))
    assert collect_by_key(ranks) == pytest.approx(brute_force.pagerank(edges, 3))


def test_invalid_stored_ranks_default_to_one(spark):
    stored = [
        ("A", 3.0),
        ("B", None),
        ("C", float("nan")),
        ("D", -float("inf")),
        ("gone", 9.0),
    ]
    stored = table(spark, stored, "node string, rank double")
    edges = create_edges_df(spark, EXAMPLE_GRAPH)
    expected = pytest.approx(brute_force.pagerank(EXAMPLE_GRAPH, 1, start={"A": 3.0}))
    assert (
        collect_by_key(pagerank.run_pagerank_step(edges, stored).select("node", "rank"))
        == expected
    )
    assert (
        collect_by_key(rank_variants.rank_with_warm_start(edges, stored, 1)) == expected
    )


def test_top_k_tie_breaking_ignores_float_noise(spark):
    rows = [("😀", 0.3 + 1e-13), ("￮", 0.3), ("z", 0.3 - 1e-13), ("a", 0.2)]
    top_ranks = pagerank.top_k(table(spark, rows, "node string, rank double"), 3)
    assert rows_of(top_ranks.drop("rank")) == [(1, "z"), (2, "￮"), (3, "😀")]


def test_sort_ranks_orders_rows_across_partitions(spark, as_if_huge):
    names = sorted(
        brute_force.get_nodes(brute_force.make_edge_case_graph()), reverse=True
    )
    ranks = {name: number % 5 - number * 1e-13 for number, name in enumerate(names)}
    sorted_df = pagerank.sort_ranks(
        table(spark, ranks.items(), "node string, rank double")
    )
    assert [row.node for row in sorted_df.collect()] == brute_force.sort_nodes_by_rank(
        ranks
    )


def test_converged_ranks_are_within_reported_error_bound(spark):
    edges = brute_force.make_hub_graph() | {("home", "twin"), ("twin", "home")}
    result = rank_variants.rank_until_converged(
        create_edges_df(spark, edges), tolerance=1e-3
    )
    assert result.error_bound <= 1e-3
    exact = brute_force.pagerank(edges, 400)
    assert collect_by_key(result.ranks) == pytest.approx(exact, rel=result.error_bound)


@pytest.mark.query("rank_until_converged", "sf0.001")
def test_rank_until_converged_query_matches_reference(answer):
    exact = brute_force.pagerank(load_link_edges("sf0.001"), 300)
    assert collect_by_key(answer) == pytest.approx(exact, rel=5e-4)


def test_raises_if_not_converged_within_max_iterations(spark):
    with pytest.raises(ConvergenceError):
        rank_variants.rank_until_converged(
            create_edges_df(spark, EXAMPLE_GRAPH), max_iterations=3
        )


def test_rank_is_distributed_in_proportion_to_edge_weights(spark):
    pairs = table(
        spark, [("a", "b")] * 3 + [("a", "c"), ("a", None)], "src string, dst string"
    )
    ranks = rank_variants.rank_weighted(build_weighted_edges(pairs), iterations=1)
    assert collect_by_key(ranks) == pytest.approx({"a": 0.15, "b": 0.7875, "c": 0.3625})


def test_topic_ranks_match_reference_across_multiple_passes(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(rank_variants, "TOPICS_PER_PASS", 2)
    edges = brute_force.make_hub_graph()
    seeds = {
        "it's": ["p1", "p2"],
        "It's": ["p1"],
        "a.b": ["index"],
        "nowhere": ["absent"],
    }
    rows = [(node, topic) for topic, nodes in seeds.items() for node in nodes]
    labels = table(
        spark, [*rows, *rows, ("p4", None), ("p5", "")], "node string, topic string"
    )
    actual = rows_of(
        rank_variants.rank_by_topic(create_edges_df(spark, edges), labels, 3)
    )
    expected = {
        (topic, node): rank
        for topic, nodes in seeds.items()
        for node, rank in brute_force.pagerank(
            edges, 3, entry=dict.fromkeys(nodes, 1.0)
        ).items()
        if rank > 0
    }
    assert {row[:2]: row[2] for row in actual} == pytest.approx(expected)


def test_rank_mass_is_lost_only_at_dangling_nodes(spark):
    trace = rank_insights.trace_convergence(create_edges_df(spark, EXAMPLE_GRAPH), 4)
    prev_sum = 6
    for _, rank_sum, _, _, dangling_mass in rows_of(trace):
        assert rank_sum == pytest.approx(0.15 * 6 + 0.85 * (prev_sum - dangling_mass))
        prev_sum = rank_sum
    assert prev_sum < 5
