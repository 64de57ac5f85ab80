"""Compare graph algorithms with brute force on edge-case graphs, hub graphs and the link table."""

from collections import Counter
from itertools import combinations, pairwise, permutations
from unittest.mock import Mock

import pytest

from linkloom.operators import (
    communities,
    components,
    cores,
    paths,
    propagation,
    rank_insights,
)
from linkloom.operators import edges as edge_tables
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_by_key,
    create_edges_df,
    load_link_edges,
    rows_of,
    table,
)


def parametrize_graphs(query: str):
    """Parametrize a test over each graph ``case``; the link table uses the predefined ``query``."""
    link_table = pytest.param("link table", marks=pytest.mark.query(query, "sf0.001"))
    return pytest.mark.parametrize("case", ["odd", "hubs", link_table], indirect=True)


@pytest.fixture
def case(request, spark):
    """Provide a graph's edges and a function that returns an operator's result on them."""
    if request.param == "link table":
        query_result = request.getfixturevalue("answer")
        return load_link_edges("sf0.001"), lambda _: query_result
    edges = brute_force.make_edge_case_graph(1, 20, 110)
    if request.param == "hubs":
        request.getfixturevalue("as_if_huge")
        edges = brute_force.make_hub_graph(2)
    return edges, lambda operator: operator(create_edges_df(spark, edges))


@pytest.fixture
def sweeps(monkeypatch):
    """Record every call to ``MinPropagation.sweep``."""
    calls = []
    original_sweep = propagation.MinPropagation.sweep

    def spy_sweep(self, state):
        calls.append(self)
        return original_sweep(self, state)

    monkeypatch.setattr(propagation.MinPropagation, "sweep", spy_sweep)
    return calls


def summarize_components(component_by_node):
    return {
        node: (min(component), len(component))
        for node, component in component_by_node.items()
    }


def test_weak_components_converge_quickly_on_long_chain(spark, sweeps):
    names = [f"n{i:04}" for i in range(1500)]
    result = components.find_weak_components(create_edges_df(spark, pairwise(names)))
    assert collect_by_key(result) == dict.fromkeys(names, ("n0000", 1500))
    assert len(sweeps) < 20


def test_strong_components_converge_quickly_on_long_cycle(spark, sweeps):
    names = [f"n{i:04}" for i in range(600)]
    result = components.find_strong_components(
        create_edges_df(spark, pairwise([*names, names[0], "out"]))
    )
    assert collect_by_key(result) == dict.fromkeys(names, ("n0000", 600)) | {
        "out": ("out", 1)
    }
    assert len(sweeps) < 20


@parametrize_graphs("rank_traps")
def test_rank_traps(case):
    edges, run_operator = case
    ranks, expected = brute_force.pagerank(edges), []
    for component in set(
        map(frozenset, brute_force.strongly_connected_components(edges).values())
    ):
        edge_counts = Counter(
            (src in component, dst in component) for src, dst in edges
        )
        if edge_counts[True, True] and not edge_counts[True, False]:
            total_rank = sum(map(ranks.get, component))
            expected.append(
                (min(component), len(component), edge_counts[False, True], total_rank)
            )
    assert expected
    assert_same_rows(rows_of(run_operator(rank_insights.rank_traps)), expected)


def expected_hops(edges):
    adjacency = brute_force.build_adjacency_sets(edges)
    hops = brute_force.shortest_path_lengths(
        adjacency, brute_force.sort_nodes_by_rank(brute_force.pagerank(edges))[0]
    )
    shortest_path_edges = [
        (src, dst) for src, dst in edges if src in hops and hops[src] + 1 == hops[dst]
    ]
    parents = {dst: src for src, dst in sorted(shortest_path_edges, reverse=True)}
    return {node: (hops.get(node), parents.get(node)) for node in adjacency}


def test_shortest_paths_have_no_depth_limit(spark, as_if_huge):
    chain = ["home", *(f"n{i}" for i in range(45)), "index"]
    edges = (
        brute_force.make_hub_graph()
        | set(pairwise(chain))
        | {("n5", "n9"), ("n30", "n20")}
    )
    assert collect_by_key(
        paths.compute_hops_from_top_page(create_edges_df(spark, edges))
    ) == expected_hops(edges)


@pytest.mark.parametrize("two_way", [False, True])
def test_shortest_paths_converge_quickly_on_long_chain(spark, sweeps, two_way):
    chain = ["home", *(f"n{i}" for i in range(400))]
    edges = {
        *pairwise(chain),
        *pairwise(chain[::-1] if two_way else []),
        ("home", "home"),
    }
    edges |= {(f"fan{i}", "home") for i in range(30)}
    assert collect_by_key(
        paths.compute_hops_from_top_page(create_edges_df(spark, edges))
    ) == expected_hops(edges)
    assert len(sweeps) < 15


def expected_cores(edges):
    neighbours = brute_force.build_undirected_adjacency(edges)
    core_numbers = brute_force.core_numbers(edges)
    return {node: (len(neighbours[node]), core) for node, core in core_numbers.items()}


def test_sparse_core_updates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(cores, "SPARSE_FROM_EDGES", 0)
    monkeypatch.setattr(cores, "SPARSE_BELOW_SHARE", 1)
    edges = brute_force.make_edge_case_graph()
    assert collect_by_key(
        cores.compute_core_numbers(create_edges_df(spark, edges))
    ) == expected_cores(edges)


def test_core_numbers_converge_quickly_on_long_chains(spark, monkeypatch):
    monkeypatch.setattr(cores, "ITERATIONS_PER_COLLAPSE", 2)
    spy_h_index = Mock(wraps=cores._h_index)
    monkeypatch.setattr(cores, "_h_index", spy_h_index)
    tail, ring = ([f"{prefix}{i}" for i in range(100)] for prefix in ("tail", "ring"))
    edges = {
        *combinations("abcd", 2),
        *pairwise(["a", *tail]),
        *pairwise(["b", *ring, "c"]),
    }
    assert collect_by_key(
        cores.compute_core_numbers(create_edges_df(spark, edges))
    ) == expected_cores(edges)
    assert spy_h_index.call_count < 10


@pytest.mark.parametrize("find", [communities.label_communities])
def test_detects_communities_in_ring_of_cliques(spark, as_if_huge, find):
    cliques = [[f"{letter}{i}" for i in range(6)] for letter in "abcdef"]
    edges = {edge for clique in cliques for edge in permutations(clique, 2)}
    edges |= {*pairwise(["a0", "b0", "c0", "d0", "e0", "f0", "a0"]), ("alone", "alone")}
    actual = collect_by_key(
        find(create_edges_df(spark, edges)).select("node", "community", "size")
    )
    assert actual["alone"] == ("alone", 1)
    for clique in cliques:
        ((community, size),) = {actual[node] for node in clique}
        assert community in clique and size == 6


def test_graph_counts_handle_duplicate_and_invalid_pairs(spark):
    pairs = [
        ("a", "b"),
        ("a", "b"),
        ("b", "a"),
        ("c", "c"),
        ("d", "a"),
        ("e", ""),
        (None, "f"),
    ]
    counts = edge_tables.compute_graph_counts(
        table(spark, [*pairs, ("a", "z")], "src string, dst string")
    )
    assert rows_of(counts) == [(5, 5, 4, 4, 1, 1)]


def test_ids_are_dense_and_in_code_point_order(spark, as_if_huge):
    edges = brute_force.make_hub_graph()
    ids = {
        name: node_id
        for node_id, name in enumerate(sorted(brute_force.get_nodes(edges)))
    }
    edges_df = create_edges_df(spark, edges)
    encoded_df = edge_tables.encode_edges(
        edges_df, edge_tables.assign_node_ids(edges_df)
    )
    assert rows_of(encoded_df) == sorted(
        (src, dst, ids[src], ids[dst]) for src, dst in edges
    )


def test_adjacency_chunks_concatenate_to_full_list(spark, as_if_huge):
    edges = brute_force.make_hub_graph()
    concatenated = {}
    for src, _, outlinks in rows_of(
        edge_tables.build_adjacency_chunks(create_edges_df(spark, edges), 4)
    ):
        assert len(outlinks) <= 4
        concatenated[src] = [*concatenated.get(src, ()), *outlinks]
    adjacency = brute_force.build_adjacency_sets(edges)
    assert concatenated == {
        src: sorted(dsts) for src, dsts in adjacency.items() if dsts
    }
