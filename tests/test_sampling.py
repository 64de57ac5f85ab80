"""Tests for record parsing, sampling and sharding. The malformed lines used here are synthetic."""

import random
from collections import Counter, defaultdict
from functools import partial
from itertools import combinations

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from linkloom.errors import ConvergenceError
from linkloom.operators import placement, sampling
from linkloom.operators.subjects import (
    attach_subject,
    extract_continuation_triples,
    prefilter_records,
)
from linkloom.queries import sampling as queries
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_edges_df,
    create_lines_df,
    load_link_edges,
    get_physical_plan,
    rows_of,
)

TURTLE_LINES = [
    "@prefix ex: <http://example.org/> .",
    "<http://example.org/r/B> <p> <o1> ;",
    "# note",
    "  <p> <o2> .",
    "<http://example.org/r/A> <p> <o1> ;",
    "  <p> <o2> .",
    "<http://example.org/r/P18> <p> <o1> .",
    "<http://example.org/r/B> <p> <o3> .",
]


@pytest.fixture
def files():
    rng = random.Random(3)
    other_lines = [
        "  <p> <o> ;",
        "_:b <p> <o> .",
        "# <c> <p> <o> .",
        "",
        " \t",
        "@prefix x: <y> .",
    ]

    def generate_line() -> str:
        subject = rng.choice(["", *range(40)])
        return (
            f"<{subject}> <p> <o> ;" if rng.random() < 0.3 else rng.choice(other_lines)
        )

    return {f"file{index}": [generate_line() for _ in range(150)] for index in range(3)}


def parse_records(files):
    for file, lines in files.items():
        for pos, line in enumerate(lines, 1):
            record_starts = [
                i for i in range(1, pos + 1) if lines[i - 1].startswith("<")
            ]
            subject = record_starts and lines[record_starts[-1] - 1].split()[0][1:-1]
            if subject and line.strip() and line[0] != "#":
                yield file, pos, line, subject, record_starts[-1]


def test_subjects_forward_fill_across_blocks_but_not_files(spark, as_if_huge, files):
    assert rows_of(attach_subject(create_lines_df(spark, files))) == list(
        parse_records(files)
    )


@pytest.mark.parametrize("rate", [0.0, 0.07, 0.5, 1.0])
def test_sample_includes_all_lines_of_sampled_subjects(spark, as_if_huge, files, rate):
    expected = [
        (file, pos, line, subject, brute_force.md5_mod(subject, 7))
        for file, pos, line, subject, _ in parse_records(files)
        if brute_force.md5_mod(subject, 100) < rate * 100
    ]
    assert (
        rows_of(sampling.sample_lines(create_lines_df(spark, files), rate, 7))
        == expected
    )


def test_sample_stats_match_hand_computed_values(spark):
    lines_df = create_lines_df(spark, {"dump": TURTLE_LINES})
    sample_df = sampling.sample_lines(lines_df)
    assert rows_of(sample_df.select("pos", "shard")) == [(2, 9), (4, 9), (7, 1), (8, 9)]
    assert rows_of(sampling.compute_sample_stats(lines_df)) == [(8, 3, 2, 4, 25.0)]
    assert rows_of(sampling.compute_sample_stats(lines_df.limit(0))) == [
        (0, 0, 0, 0, None)
    ]
    sizes = rows_of(sampling.compute_shard_sizes(sample_df))
    assert [sizes[0], sizes[1], sizes[9]] == [
        (0, 0, 0, 0, 0),
        (1, 1, 1, 38, 1),
        (9, 3, 1, 85, 3),
    ]


def test_single_line_sampling_avoids_shuffle(spark):
    sample_df = sampling.sample_lines(
        create_lines_df(spark, {"dump": TURTLE_LINES}), multiline=False
    )
    assert rows_of(sample_df.select("pos")) == [(2,), (7,), (8,)]
    assert "Exchange" not in get_physical_plan(sample_df)


def test_attach_subject_avoids_sort_aggregate(spark, as_if_huge):
    assert "SortAggregate" not in get_physical_plan(
        attach_subject(create_lines_df(spark, {"d": TURTLE_LINES}))
    )


@pytest.mark.parametrize(
    "order", ["file, pos", "pos, file", "file, -pos", "hash(pos div 9), pos"]
)
def test_prefilter_preserves_sample_for_any_row_order(spark, files, order):
    lines_df = create_lines_df(spark, files)
    reordered_df = lines_df.repartition(2, "file").sortWithinPartitions(
        expr(f"struct({order})")
    )
    prefiltered_df = prefilter_records(
        reordered_df, ["file"], "pos", partial(sampling.is_sampled, rate=0.3)
    )
    assert rows_of(
        sampling.sample_lines(prefiltered_df, 0.3).select("file", "pos", "value")
    ) == [
        record[:3]
        for record in parse_records(files)
        if brute_force.md5_mod(record[3], 100) < 30
    ]


def test_continuation_triples_require_full_match(spark, as_if_huge):
    lines = [
        " <early> <o> .",
        "<s> <p> <o> .",
        '  <p> "literal" ;',
        "  <a> <b> <c> .",
        "\t<p1>  <o1>; ",
        "  <p> <unfinished>",
        " <p2> <o2> .",
        "<> <p> <o> ;",
        "  <p> <orphan> .",
    ]
    actual = rows_of(extract_continuation_triples(create_lines_df(spark, {"f": lines})))
    assert actual == [("f", 5, "s", "p1", "o1"), ("f", 7, "s", "p2", "o2")]


def assert_partitions_balanced(assignments, edges):
    assert sorted(row[:2] for row in assignments) == sorted(edges)
    shards_by_node = defaultdict(set)
    for src, dst, shard in assignments:
        shards_by_node[src].add(shard)
        shards_by_node[dst].add(shard)
    shard_sizes = Counter(row[2] for row in assignments)
    assert max(map(len, shards_by_node.values())) <= 7 and set(shard_sizes) <= set(
        range(16)
    )
    assert max(shard_sizes.values()) <= 100 + 1.5 * len(edges) / 16


@pytest.mark.parametrize(("sources", "targets"), [(1, 1), (0, 5), (4, 4)])
def test_vertex_cut_stays_balanced_with_hub_nodes(spark, sources, targets):
    edges = {
        (
            f"a{group}/{'hub' if group < sources else n}",
            f"b{group}/{'hub' if to_hub else n}",
        )
        for group, to_hub in enumerate([False] * (8 - targets) + [True] * targets)
        for n in range(4000)
    }
    assert_partitions_balanced(
        rows_of(placement.balanced_vertex_cut(create_edges_df(spark, edges))), edges
    )


def test_vertex_cut_of_clique_is_balanced_and_deterministic(spark):
    edges = set(combinations(map(str, range(150)), 2))
    assignments = rows_of(placement.balanced_vertex_cut(create_edges_df(spark, edges)))
    assert_partitions_balanced(assignments, edges)
    assert assignments == rows_of(
        placement.balanced_vertex_cut(create_edges_df(spark, edges).repartition(5))
    )


def test_vertex_cut_raises_when_imbalance_exceeds_bound(spark, monkeypatch):
    monkeypatch.setattr(placement, "IMBALANCE_SLACK", 0)
    with pytest.raises(ConvergenceError):
        placement.balanced_vertex_cut(
            create_edges_df(spark, zip("abcdefgh", "ABCDEFGH")), draws=2
        )


@pytest.mark.query("balanced_vertex_cut", "sf0.01")
def test_vertex_cut_of_link_table_is_balanced(answer):
    assert_partitions_balanced(rows_of(answer), load_link_edges("sf0.01"))


def test_full_dump_is_written_as_ordered_part_files(spark, tmp_path, monkeypatch):
    lines = [f"<s{n if n % 3 else 0}> <p> <o{n}> ." for n in range(3000)]
    rows = [("dump", pos, line) for pos, line in enumerate(lines, 1)]
    dump_df = spark.createDataFrame(rows, "file string, pos bigint, value string")
    pq.write_table(dump_df.toArrow(), tmp_path / "dump_lines.parquet")
    monkeypatch.setattr(queries, "SHARD_PART_BYTES", 4000, raising=False)
    monkeypatch.setattr(queries, "scratch_path", lambda *_: str(tmp_path / "shards"))
    result_df = queries.write_shards(spark, str(tmp_path))
    connection = duckdb.connect()
    connection.read_parquet(str(tmp_path / "dump_lines.parquet")).create_view(
        "dump_lines"
    )
    assert_same_rows(
        rows_of(result_df), connection.sql(queries.WRITE_SHARDS_SQL).fetchall()
    )
    assert max(file.stat().st_size for file in tmp_path.glob("shards/*/part-*")) < 8000
