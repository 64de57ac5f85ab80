"""Compare built-in queries with plain Python references on tables with nulls and duplicate rows."""

import csv
import math
import re
import statistics
from collections import Counter, defaultdict
from functools import cache
from itertools import groupby, product

import pytest

from linkloom.sources.tables import WIKI_LINK_PREDICATE
from tests import brute_force, edits
from tests.brute_force import sort_nodes_by_rank, md5_mod, get_nodes, pagerank
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_data_dir,
    load_link_edges,
    rows_of,
    fetch_duckdb_rows,
)

TRIPLE_PATTERN = re.compile(r"<([^>]+)>\s+<([^>]+)>\s+<([^>]+)>", re.ASCII)
NUMBER_PATTERN = re.compile(r"[\d.]+")


def mark_edge_case_query(name: str):
    return pytest.mark.query(name, "odd")


def assert_result_rows(result_df, expected) -> None:
    expected = list(expected)
    assert expected
    assert_same_rows(rows_of(result_df), expected)


@cache
def stored(name: str) -> list[tuple]:
    return fetch_duckdb_rows(get_data_dir("odd"), f"FROM {name}")


@cache
def links() -> set[tuple[str, str]]:
    return load_link_edges("odd")


def dump_lines() -> list[str]:
    return [line for _, _, line in stored("dump_lines")]


@cache
def records() -> list[tuple[int, str, str]]:
    """Return (hash bucket 0-99, subject, line) for each dump line that has a subject."""
    rows, subject_by_file = [], {}
    for file, _, line in sorted(stored("dump_lines")):
        if line.startswith("<"):
            subject_by_file[file] = line.encode().split()[0].decode().strip("<>")
        if (
            subject_by_file.get(file)
            and line.encode().strip()
            and not line.startswith("#")
        ):
            rows.append(
                (md5_mod(subject_by_file[file], 100), subject_by_file[file], line)
            )
    return rows


def get_sampled_lines(buckets) -> list[str]:
    return [line for bucket, _, line in records() if bucket in buckets]


def parse_triples(lines, matcher=TRIPLE_PATTERN.search) -> list[tuple[str, str, str]]:
    return [match.groups() for match in map(matcher, lines) if match]


def extract_local_name(iri: str) -> str:
    return iri.rpartition("/")[2]


def parse_edges(lines, matcher=TRIPLE_PATTERN.search) -> set[tuple[str, str]]:
    edges = {
        (extract_local_name(s), extract_local_name(o))
        for s, p, o in parse_triples(lines, matcher)
        if p == WIKI_LINK_PREDICATE
    }
    return set(filter(all, edges))


def build_reverse_adjacency(edges) -> dict[str, set[str]]:
    return brute_force.build_adjacency_sets({(dst, src) for src, dst in edges})


@mark_edge_case_query("rank_normalized")
def test_rank_normalized(answer):
    targets = brute_force.build_adjacency_sets(links())
    ranks = dict.fromkeys(targets, 1 / len(targets))
    for _ in range(10):
        dangling_mass = sum(rank for node, rank in ranks.items() if not targets[node])
        previous_ranks, ranks = ranks, dict.fromkeys(
            targets, (0.15 + 0.85 * dangling_mass) / len(targets)
        )
        for src, dst in links():
            ranks[dst] += 0.85 * previous_ranks[src] / len(targets[src])
    assert sum(ranks.values()) == pytest.approx(1)
    assert_result_rows(answer, ranks.items())


@mark_edge_case_query("rank_damping_sweep")
def test_rank_damping_sweep(answer):
    rankings = {
        percent: pagerank(links(), 10, percent / 100) for percent in (50, 70, 85, 95)
    }
    assert_result_rows(
        answer, ((p, *rank) for p, ranks in rankings.items() for rank in ranks.items())
    )


@mark_edge_case_query("hubs_and_authorities")
def test_hubs_and_authorities(answer):
    def propagate_scores(scores, neighbors):
        sums = {
            node: sum(scores[neighbor] for neighbor in neighbors[node])
            for node in neighbors
        }
        total = sum(sums.values())
        return {node: score / total for node, score in sums.items()}

    hubs = dict.fromkeys(get_nodes(links()), 1.0)
    for _ in range(10):
        authorities = propagate_scores(hubs, build_reverse_adjacency(links()))
        hubs = propagate_scores(authorities, brute_force.build_adjacency_sets(links()))
    assert_result_rows(answer, ((node, hubs[node], authorities[node]) for node in hubs))


@mark_edge_case_query("rank_contributors")
def test_rank_contributors(answer):
    previous_ranks = pagerank(links(), 9)
    ranks = pagerank(links())
    expected = []
    sources = build_reverse_adjacency(links())
    targets = brute_force.build_adjacency_sets(links())
    for node in sort_nodes_by_rank(ranks)[:100]:
        contributions = {
            src: 0.85 * previous_ranks[src] / len(targets[src]) for src in sources[node]
        }
        for position, src in enumerate(sort_nodes_by_rank(contributions)[:5], 1):
            expected.append(
                (
                    node,
                    position,
                    src,
                    contributions[src],
                    contributions[src] / ranks[node],
                )
            )
    assert_result_rows(answer, expected)


@mark_edge_case_query("category_top_pages")
def test_category_top_pages(answer):
    ranks, expected = pagerank(links()), []
    for category, sources in build_reverse_adjacency(links()).items():
        members = {
            node: ranks[node] for node in sources if not node.startswith("Category:")
        }
        top_pages = (
            sort_nodes_by_rank(members)[:3] if category.startswith("Category:") else []
        )
        totals = len(members), sum(members.values())
        expected += [
            (category, n, node, ranks[node], *totals)
            for n, node in enumerate(top_pages, 1)
        ]
    assert_result_rows(answer, expected)


@mark_edge_case_query("rank_movers")
def test_rank_movers(answer):
    latest_edits = edits.get_latest_edits(stored("link_changes"))
    updated_edges = links() - latest_edits.keys() | {
        link for link, edit in latest_edits.items() if edit[3] == "add"
    }
    old_ranks = pagerank(links())
    new_ranks = pagerank(updated_edges)
    deltas = {
        node: new_ranks.get(node, 0) - old_ranks.get(node, 0)
        for node in old_ranks | new_ranks
    }
    largest_changes = enumerate(
        sort_nodes_by_rank({node: abs(delta) for node, delta in deltas.items()})[:100],
        1,
    )
    expected = (
        (n, node, old_ranks.get(node), new_ranks.get(node), deltas[node])
        for n, node in largest_changes
    )
    assert_result_rows(answer, expected)


@mark_edge_case_query("shard_node_replication")
def test_shard_node_replication(answer):
    shards = [
        {edge for edge in links() if md5_mod(edge[0], 10) == shard}
        for shard in range(10)
    ]
    replica_owners = [
        [md5_mod(node, 10) for node in get_nodes(edges)] for edges in shards
    ]
    replication_factor = sum(map(len, replica_owners)) / len(get_nodes(links()))
    sizes = [
        (len(owners), len(owners) - owners.count(n))
        for n, owners in enumerate(replica_owners)
    ]
    assert_result_rows(
        answer, ((n, len(shards[n]), *sizes[n], replication_factor) for n in range(10))
    )


@mark_edge_case_query("shard_link_traffic")
def test_shard_link_traffic(answer):
    targets_by_shard_pair = {pair: [] for pair in product(range(10), repeat=2)}
    for src, dst in links():
        targets_by_shard_pair[md5_mod(src, 10), md5_mod(dst, 10)].append(dst)
    assert_result_rows(
        answer,
        (
            (*pair, len(targets), len(set(targets)))
            for pair, targets in targets_by_shard_pair.items()
        ),
    )


@mark_edge_case_query("ingest_counts")
def test_ingest_counts(answer):
    predicates = [predicate for _, predicate, _ in parse_triples(dump_lines())]
    assert_result_rows(
        answer,
        [(len(dump_lines()), len(predicates), predicates.count(WIKI_LINK_PREDICATE))],
    )


@mark_edge_case_query("distinct_predicates")
def test_distinct_predicates(answer):
    assert collect_by_key(answer) == Counter(
        predicate for _, predicate, _ in parse_triples(dump_lines())
    )


@mark_edge_case_query("predicate_census")
def test_predicate_census(answer):
    pairs_by_predicate = defaultdict(list)
    for subject, predicate, target in parse_triples(dump_lines()):
        pairs_by_predicate[predicate].append((subject, target))
    distinct_counts = {
        name: [len(set(iris)) for iris in zip(*pairs)]
        for name, pairs in pairs_by_predicate.items()
    }
    assert_result_rows(
        answer,
        (
            (name, len(pairs_by_predicate[name]), *distinct_counts[name])
            for name in pairs_by_predicate
        ),
    )


@mark_edge_case_query("short_name_collisions")
def test_short_name_collisions(answer):
    iri_counts_by_name = defaultdict(Counter)
    for subject, predicate, target in parse_triples(dump_lines()):
        for iri in (subject, target) if predicate == WIKI_LINK_PREDICATE else ():
            iri_counts_by_name[extract_local_name(iri)][iri] += 1
    expected = (
        (name, len(iris), iris.total(), max(sorted(iris), key=iris.get))
        for name, iris in iri_counts_by_name.items()
        if name and len(iris) > 1
    )
    assert_result_rows(answer, expected)


@mark_edge_case_query("preview_dump_files")
def test_preview_dump_files(answer):
    files = groupby(sorted(stored("dump_lines")), lambda row: row[0])
    preview_rows = [row for _, rows in files for row in list(rows)[:5]]
    assert_result_rows(
        answer,
        ((file, pos, line[:100], len(line) > 100) for file, pos, line in preview_rows),
    )


@mark_edge_case_query("sample_rate_sweep")
def test_sample_rate_sweep(answer):
    expected = []
    for percent in (10, 25, 50, 100):
        subjects = [subject for bucket, subject, _ in records() if bucket < percent]
        edges = parse_edges(get_sampled_lines(range(percent)))
        expected.append(
            (percent, *map(len, (set(subjects), subjects, edges, get_nodes(edges))))
        )
    assert_result_rows(answer, expected)


@mark_edge_case_query("sample_rank_fidelity")
def test_sample_rank_fidelity(answer):
    full_ranks = pagerank(parse_edges(dump_lines()))
    expected = []
    for percent in (10, 25, 50):
        ranks = pagerank(parse_edges(get_sampled_lines(range(percent))))
        top_overlap = set(sort_nodes_by_rank(ranks)[:100]) & set(
            sort_nodes_by_rank(full_ranks)[:100]
        )
        log_ranks = (
            [math.log(ranking[node]) for node in ranks]
            for ranking in (ranks, full_ranks)
        )
        expected.append(
            (percent, len(ranks), len(top_overlap), statistics.correlation(*log_ranks))
        )
    assert_result_rows(answer, expected)


@mark_edge_case_query("sample_job")
def test_sample_job(answer):
    expected = ((bucket, line) for bucket, _, line in records() if bucket < 10)
    assert_result_rows(answer.select("shard", "value"), expected)


@mark_edge_case_query("rank_each_shard")
def test_rank_each_shard(answer):
    rankings = (
        pagerank(parse_edges(get_sampled_lines([shard]))) for shard in range(10)
    )
    assert_result_rows(
        answer,
        ((n, *rank) for n, ranks in enumerate(rankings) for rank in ranks.items()),
    )


@mark_edge_case_query("sample_shard_rank_job")
def test_sample_shard_rank_job(answer):
    assert_result_rows(answer, pagerank(parse_edges(get_sampled_lines([0]))).items())


@mark_edge_case_query("study_job")
def test_study_job(answer):
    expected = []
    for config, matcher in (
        ("searching", TRIPLE_PATTERN.search),
        ("anchored", TRIPLE_PATTERN.match),
    ):
        ranks = pagerank(edges := parse_edges(get_sampled_lines([0]), matcher))
        top_node = sort_nodes_by_rank(ranks)[0]
        size_stats = float(len(ranks)), 0.0, float(len(edges)), 0.0
        expected.append((config, 3, *size_stats, 30, top_node, ranks[top_node]))
    assert_result_rows(answer, expected)


@mark_edge_case_query("pool_ranks")
def test_pool_ranks_preserves_all_rows_of_well_formed_rankings(answer):
    ranks_by_path = defaultdict(list)
    for path, _, node, rank in rows_of(answer):
        ranks_by_path[path].append((node, rank))
    valid_ranks = [
        (node, rank)
        for node, rank in stored("stored_ranks")
        if node and rank is not None
    ]
    assert_same_rows(ranks_by_path["stored_ranks"], valid_ranks)
    checked_count = 0
    for path, rows in groupby(sorted(stored("rank_lines")), lambda row: row[0]):
        header, *data_rows = (next(csv.reader([line])) for _, _, line in rows)
        is_well_formed = all(
            len(row) == 2 and row[0] and NUMBER_PATTERN.fullmatch(row[1])
            for row in data_rows
        )
        if path.endswith(".csv") and header == ["node", "rank"] and is_well_formed:
            assert_same_rows(
                ranks_by_path[path], [(node, float(rank)) for node, rank in data_rows]
            )
            checked_count += len(data_rows)
    assert checked_count > 100
