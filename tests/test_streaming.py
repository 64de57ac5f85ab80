"""Streaming tests: each job gets three micro-batches, fails during the second and is restarted."""

import json
from collections import Counter, defaultdict
from datetime import timedelta
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from linkloom.sources.batches import BatchFolders
from linkloom.streaming.base import FileFeed
from linkloom.streaming.changes import (
    LinkActivityJob,
    LinkUpsertJob,
    RankRefreshJob,
    TrendingTargetsJob,
)
from linkloom.streaming.dumps import EdgeExtractionJob, ShardSamplingJob
from linkloom.streaming.runs import RunSummaryJob
from tests import brute_force, edits
from tests.support import assert_same_rows, create_edges_df, rows_of, table


@pytest.fixture
def follow(spark, tmp_path):
    """Return a job runner that injects a failure between a batch's first write and its commit."""
    feed = FileFeed(str(tmp_path / "inbox"), files_per_batch=1, state_partitions=2)
    original_write = BatchFolders.write

    def write_then_crash(self, batch_id, df):
        original_write(self, batch_id, df)
        raise RuntimeError("machine lost")

    def run(job_class, rows, *job_args):
        def prepare_job(batch_id: int):
            batch_df = table(spark, rows[batch_id::3], job_class.input_schema)
            batch_df.coalesce(1).write.mode("append").parquet(feed.folder)
            return job_class(spark, str(tmp_path / "output"), *job_args)

        prepare_job(0).run(feed)
        failing_job = prepare_job(1)
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(BatchFolders, "write", write_then_crash)
            with pytest.raises(StreamingQueryException, match="machine lost"):
                failing_job.run(feed)
        job = prepare_job(2)
        job.run(feed)
        return job

    return run


@pytest.fixture
def read_once(spark, tmp_path, monkeypatch):
    """Return a job runner that checks each input batch is read exactly once and never cached."""
    feed = FileFeed(str(tmp_path / "inbox"), state_partitions=2)
    monkeypatch.setattr(
        type(spark.range(0)), "persist", Mock(side_effect=AssertionError("cached"))
    )

    def run(job_class, batches, *job_args):
        job = job_class(spark, str(tmp_path / "output"), *job_args)
        for rows in batches:
            batch_df = table(spark, rows, job_class.input_schema)
            batch_df.coalesce(1).write.mode("append").parquet(feed.folder)
            query = job.start(feed)
            query.awaitTermination()
            assert sum(
                progress.numInputRows for progress in query.recentProgress
            ) == len(rows)
        return job

    return run


def test_edges_are_deduplicated_across_batches(follow):
    lines = [f"<x/{n % 4}> <L> <y/{n % 10}> ." for n in range(30)]
    lines += ["#", "<a> <p> <b>", "<a/> <L> <b>"]
    job = follow(EdgeExtractionJob, [(line,) for line in lines], "L")
    assert rows_of(job.result()) == sorted(
        {(str(n % 4), str(n % 10)) for n in range(30)}
    )
    assert rows_of(job.batch_counts()) == [
        (11, 10, 10, 0),
        (11, 11, 10, 1),
        (11, 11, 11, 2),
    ]


def test_edges_and_counts_are_computed_in_single_pass(read_once):
    # The malformed lines are synthetic.
    link = ("<a> <L> <b> .",)
    invalid_rows = [(None,), ("",), ("<a> <L",), ("<a/> <L> <b>",)]
    batches = [
        [link, link, *invalid_rows, ("<a> <p> <c>",)],
        [],
        [link],
        [link, ("<b> <L> <b>",)],
    ]
    job = read_once(EdgeExtractionJob, batches, "L")
    assert rows_of(job.result()) == [("a", "b"), ("b", "b")]
    assert rows_of(job.batch_counts()) == [
        (0, 0, 0, 1),
        (1, 1, 1, 2),
        (2, 2, 2, 3),
        (7, 4, 3, 0),
    ]


def test_deduplication_state_survives_replay_of_fully_written_batch(
    spark, tmp_path, monkeypatch
):
    feed = FileFeed(str(tmp_path / "inbox"), state_partitions=2)
    job = EdgeExtractionJob(spark, str(tmp_path / "output"), "L")
    original_write_batch = EdgeExtractionJob.write_batch

    def write_then_crash(self, df, batch_id):
        original_write_batch(self, df, batch_id)
        raise RuntimeError("machine lost")

    def append_links(*targets: str):
        lines_df = table(
            spark, [(f"<a> <L> <{target}>",) for target in targets], job.input_schema
        )
        lines_df.write.mode("append").parquet(feed.folder)

    append_links("b", "c")
    with monkeypatch.context() as patch:
        patch.setattr(EdgeExtractionJob, "write_batch", write_then_crash)
        with pytest.raises(StreamingQueryException, match="machine lost"):
            job.run(feed)
    append_links("b", "c", "d")
    assert rows_of(job.run(feed)) == [("a", "b"), ("a", "c"), ("a", "d")]
    assert rows_of(job.batch_counts()) == [(2, 2, 2, 0), (3, 3, 3, 1)]


def test_state_store_is_queried_once_per_distinct_edge(spark, tmp_path):
    feed = FileFeed(str(tmp_path / "inbox"), state_partitions=2)
    num_edges = 100
    lines = [(f"<a> <L> <b{n % num_edges}>",) for n in range(3 * num_edges)]
    table(spark, lines, EdgeExtractionJob.input_schema).write.parquet(feed.folder)
    query = EdgeExtractionJob(spark, str(tmp_path / "output"), "L").start(feed)
    query.awaitTermination()
    num_lookups = (
        query.recentProgress[0].stateOperators[0].customMetrics["rocksdbGetCount"]
    )
    assert num_edges <= num_lookups < 2 * num_edges


def test_sampled_lines_are_written_exactly_once(follow):
    subject_rows = [("f", n, f"<s{n % 20}> <p> <o> .") for n in range(60)]
    job = follow(
        ShardSamplingJob,
        [*subject_rows, ("f", 60, " <p> <o> ."), ("f", 61, "<> <p>")],
        0.5,
        3,
    )
    expected = [
        (file, pos, brute_force.md5_mod(f"s{pos % 20}", 3), line)
        for file, pos, line in subject_rows
        if brute_force.md5_mod(f"s{pos % 20}", 100) < 50
    ]
    assert rows_of(job.result()) == expected
    assert rows_of(job.batch_counts()) == [(20, 0, 2), (21, 0, 1), (21, 1, 0)]


@pytest.mark.parametrize("rate", [0, 1])
def test_sample_and_counts_are_computed_in_single_pass(spark, read_once, rate):
    # The malformed lines are synthetic.
    line = "<s> <p> <o> ."
    invalid_lines = [None, "", " <p> <o> .", "<> <p>"]
    first_batch = [
        ("f", 1, line),
        ("f", 1, line),
        (None, None, line),
        *(("g", 1, text) for text in invalid_lines),
    ]
    job = read_once(ShardSamplingJob, [first_batch, [], [("g", 2, "# note")]], rate, 3)
    shard = brute_force.md5_mod("s", 3)
    expected = [(file, pos, shard, line) for file, pos, _ in first_batch[:3] if rate]
    assert Counter(map(tuple, job.result().collect())) == Counter(expected)
    assert rows_of(job.batch_counts()) == [(0, 0, 1), (1, 1, 2), (7, 2, 0)]
    if rate:
        shard_lines_df = spark.read.text(
            f"{job.output_path}/shards/shard={shard}"
        ).select("value")
        assert rows_of(shard_lines_df) == [(line,)] * 3


def test_run_summary_updates_across_batches(follow):
    times = enumerate([1, 3, None, 3, 1])
    files = [
        (f"m{n}.json", json.dumps({"total_time_seconds": time})) for n, time in times
    ]
    # The truncated record is synthetic.
    job = follow(
        RunSummaryJob, [*files, ("m7.json", '{"total'), ("other.json", '{"a": 1}')]
    )
    expected = [("m", 5, 2.0, 1.0, 1.0, 3.0), ("other", 1, None, None, None, None)]
    assert_same_rows(rows_of(job.result()), expected)


def test_upserts_keep_latest_edit(follow):
    job = follow(LinkUpsertJob, edits.generate_change_feed())
    latest_edits = edits.get_latest_edits(edits.generate_change_feed())
    expected = [
        (*link, row[3] == "add", row[0], row[1]) for link, row in latest_edits.items()
    ]
    assert_same_rows(rows_of(job.result()), expected)
    invalid_edits = set(edits.generate_change_feed()) - set(
        edits.get_valid_edits(edits.generate_change_feed())
    )
    assert_same_rows(rows_of(job.table.invalid_changes()), invalid_edits)


def test_late_edits_update_their_hourly_window(follow):
    edits_by_hour = defaultdict(list)
    for row in edits.get_valid_edits(edits.generate_change_feed()):
        edits_by_hour[row[1].replace(minute=0)].append(row)
    expected = [
        (
            hour,
            sum(row[3] == "add" for row in rows),
            sum(row[3] == "remove" for row in rows),
            len({row[4] for row in rows}),
            sum(row[2] - row[1] > timedelta(minutes=10) for row in rows),
        )
        for hour, rows in edits_by_hour.items()
    ]
    assert_same_rows(
        rows_of(follow(LinkActivityJob, edits.generate_change_feed()).result()),
        expected,
    )


def test_trending_targets_account_for_removals(follow):
    expected = []
    for window_start in (
        edits.START_TIME + timedelta(hours=6 * step) for step in range(-3, 9)
    ):
        net_gains = Counter()
        for _, event_time, _, op, _, dst in edits.get_valid_edits(
            edits.generate_change_feed()
        ):
            if window_start <= event_time < window_start + timedelta(days=1):
                net_gains[dst] += 1 if op == "add" else -1
        top_targets = sorted(+net_gains, key=lambda dst: (-net_gains[dst], dst))[:2]
        expected += [
            (window_start, position, dst, net_gains[dst])
            for position, dst in enumerate(top_targets, 1)
        ]
    assert_same_rows(
        rows_of(follow(TrendingTargetsJob, edits.generate_change_feed(), 2).result()),
        expected,
    )


def test_latest_published_ranks_match_final_graph(spark, follow):
    job = follow(
        RankRefreshJob,
        edits.generate_change_feed(),
        create_edges_df(spark, edits.BASE_EDGES),
        4,
    )
    ranks = brute_force.pagerank(edits.final_edges(edits.generate_change_feed()))
    top_nodes = brute_force.sort_nodes_by_rank(ranks)[:4]
    expected = [
        (position, node, ranks[node]) for position, node in enumerate(top_nodes, 1)
    ]
    assert_same_rows(rows_of(job.result()), expected)
