"""File-based tests for the batch jobs and the CLI. Malformed inputs are synthetic."""

import bz2
import csv
import json
import random
from pathlib import Path

import pytest

from linkloom.cli import main
from linkloom.errors import EmptyInputError, CheckpointMismatchError
from linkloom.functions.triples import LINK_PREDICATE
from linkloom.jobs.changes import LinkTable
from linkloom.jobs.compare import find_rank_mismatches
from linkloom.jobs.load import edge_load_job
from linkloom.jobs.rank import RankOptions, rank_job, build_run_record
from linkloom.jobs.report import report_job, report_overview
from linkloom.jobs.resume import resumable_rank_job
from linkloom.jobs.sample import sample_job
from linkloom.sources.tables import SCHEMAS
from linkloom.streaming.runs import RunSummaryJob
from tests import brute_force, edits
from tests.support import (
    collect_by_key,
    create_edges_df,
    create_lines_df,
    rows_of,
    settings,
    table,
)

EDGES = sorted(brute_force.make_edge_case_graph())
LINES = [f"<x/{src}> <{LINK_PREDICATE}> <x/{dst}> ." for src, dst in EDGES]


@pytest.fixture
def dump(tmp_path):
    path = tmp_path / "dump.ttl.bz2"
    path.write_bytes(
        bz2.compress("\n".join(["# links", *LINES, LINES[0], "<a> <p> <b>"]).encode())
    )
    return str(path)


def read_csv_ranks(folder) -> dict[str, float]:
    files = [file.read_text().splitlines() for file in sorted(folder.glob("part-*"))]
    return {
        row["node"]: float(row["rank"])
        for lines in files
        for row in csv.DictReader(lines)
    }


def command(name: str, source, output, *extra_args: str) -> int:
    return main([name, "--input", str(source), "--output", str(output), *extra_args])


def test_rank_job_writes_and_overwrites_outputs(spark, dump, tmp_path):
    output = tmp_path / "out"
    for iterations, strategy in ((1, "planned"), (3, "copartitioned")):
        flags = f"--iterations={iterations}", f"--strategy={strategy}"
        assert command("rank", dump, output, *flags) == 0
        expected = brute_force.pagerank(EDGES, iterations)
        order = brute_force.sort_nodes_by_rank(expected)
        assert read_csv_ranks(output / "ranks") == pytest.approx(expected)
        assert (
            list(read_csv_ranks(output / "ranks"))
            == list(read_csv_ranks(output / "top100"))
            == order
        )

        (file,) = (output / "metadata.json").glob("part-*")
        record = json.loads(file.read_text())
        assert [page["node"] for page in record.pop("top_10")] == order[:10]
        times = record.pop("iteration_times")
        assert len(times) == iterations and 0 < sum(times) < record.pop(
            "total_time_seconds"
        )
        assert record == {
            "input_path": dump,
            "output_path": str(output),
            "num_iterations": iterations,
            "num_nodes": len(expected),
            "num_links": len(EDGES),
            "total_lines": len(EDGES) + 3,
            "parsed_lines": len(EDGES) + 2,
            "wikilink_lines": len(EDGES) + 1,
            "nodes_with_outlinks": len({src for src, _ in EDGES}),
            "avg_iteration_time_seconds": pytest.approx(
                sum(times) / iterations, abs=0.0101
            ),
        }


@pytest.mark.parametrize(
    ("text", "stage"),
    [
        ("", "triples"),
        ("prose", "triples"),
        ("<a> <p> <b>", "links"),
        ("<a/> <L> <b>", "edges"),
    ],
)
def test_rank_job_reports_empty_stage_and_writes_no_output(
    spark, tmp_path, text, stage
):
    (tmp_path / "dump").write_text(text)
    with pytest.raises(EmptyInputError) as exc_info:
        rank_job(
            spark,
            str(tmp_path / "dump"),
            str(tmp_path / "out"),
            RankOptions(predicate="L"),
        )
    assert exc_info.value.stage == stage and not (tmp_path / "out").exists()


def test_no_links_error_lists_most_common_predicates(spark, tmp_path):
    (tmp_path / "dump").write_text(
        "\n".join([*(f"<a> <a{n}> <b>" for n in range(45)), *LINES])
    )
    with pytest.raises(EmptyInputError, match=LINK_PREDICATE):
        rank_job(
            spark,
            str(tmp_path / "dump"),
            str(tmp_path / "out"),
            RankOptions(predicate="L"),
        )


def test_load_does_not_read_parquet_as_text(spark, tmp_path):
    create_lines_df(spark, {"dump": LINES}).write.parquet(str(tmp_path / "lines"))
    assert command("load", tmp_path / "lines", tmp_path / "graph") == 1
    assert (
        command("load", tmp_path / "lines", tmp_path / "graph", "--format=parquet") == 0
    )
    assert spark.read.parquet(str(tmp_path / "graph/edges")).count() == len(EDGES)


def test_trial_with_anchored_parsing_and_single_file_output(
    spark, as_if_huge, tmp_path
):
    (tmp_path / "dump").write_text(
        "\n".join([*LINES, f"  <indented> <{LINK_PREDICATE}> <x> ."])
    )
    flags = "--rate=1", "--shards=1", "--iterations=2", "--anchored", "--single-file"
    assert command("trial", tmp_path / "dump", tmp_path / "out", *flags) == 0
    assert len(list((tmp_path / "out/ranks").glob("part-*"))) == 1
    assert read_csv_ranks(tmp_path / "out/ranks") == pytest.approx(
        brute_force.pagerank(EDGES, 2)
    )


def test_study_report_excludes_stale_runs(spark, dump, tmp_path):
    for stale_run in ("planned/run_2", "abandoned/run_1"):
        (tmp_path / "runs" / stale_run / "metadata.json").mkdir(parents=True)
        (tmp_path / "runs" / stale_run / "metadata.json/part-0.json").write_text(
            '{"num_links": 1}'
        )
    flags = "--rate=1", "--shards=1", "--iterations=1", "--repeats=1"
    assert command("study", dump, tmp_path, *flags) == 0
    summary = spark.read.parquet(str(tmp_path / "report/summary"))
    expected = dict.fromkeys(["copartitioned", "planned"], (1, len(EDGES)))
    assert collect_by_key(summary.select("config", "runs", "links_mean")) == expected


def test_compare_records_metrics_and_matching_ranks_for_both_strategies(
    spark, dump, tmp_path
):
    assert command("compare", dump, tmp_path, "--iterations=2") == 0
    ranks = brute_force.pagerank(EDGES, 2)
    top_node = brute_force.sort_nodes_by_rank(ranks)[0]
    runs = spark.read.parquet(str(tmp_path / "comparison")).sort("strategy").collect()
    assert [run.strategy for run in runs] == ["copartitioned", "planned"]
    for run in runs:
        expected = (
            len(ranks),
            len(EDGES),
            2,
            sum(ranks.values()),
            top_node,
            ranks[top_node],
        )
        assert run[1:7] == pytest.approx(expected) and run.nodes_differing == 0
        assert run.stages > 4 and run.shuffled_bytes > 0


def test_rank_mismatches_include_missing_nodes_and_ignore_float_noise(spark):
    left = table(spark, {"a": 1.0, "b": 1.0, "c": 1.0}.items(), SCHEMAS["stored_ranks"])
    right = table(
        spark,
        {"a": 1 + 1e-10, "b": 1 + 1e-8, "d": 1.0}.items(),
        SCHEMAS["stored_ranks"],
    )
    assert rows_of(find_rank_mismatches(left, right).select("node")) == [
        ("b",),
        ("c",),
        ("d",),
    ]


def test_mean_iteration_time_is_computed_before_rounding(spark):
    ranks = table(spark, [("a", 0.12345678)], "node string, rank double")
    record = build_run_record({}, [0.014, 0.014, 0.024], 1.234, ranks).first()
    assert record.iteration_times == [0.01, 0.01, 0.02]
    assert record.avg_iteration_time_seconds == 0.02
    assert record.total_time_seconds == 1.23 and record.top_10 == [("a", 0.123457)]
    assert (
        build_run_record({}, [], 0.0, ranks).first().avg_iteration_time_seconds is None
    )


def test_ranking_resumes_after_last_completed_iteration(spark, tmp_path):
    edges = create_edges_df(spark, EDGES)
    output = str(tmp_path)
    assert resumable_rank_job(edges, output, 5, stop_after=3).ranks is None
    assert not (tmp_path / "ranks").exists()
    (tmp_path / "progress" / "batch=3" / "_SUCCESS").unlink()
    checkpoint_files = set((tmp_path / "progress" / "batch=2").iterdir())

    changed = create_edges_df(spark, [*EDGES[1:], ("other", "link")])
    for other_edges, iterations, damping in (
        (changed, 5, 0.85),
        (edges, 6, 0.85),
        (edges, 5, 0.5),
    ):
        with pytest.raises(CheckpointMismatchError):
            resumable_rank_job(other_edges, output, iterations, damping)

    progress = resumable_rank_job(edges.repartition(3), output, 5)
    assert (progress.resumed_after, progress.completed) == (2, 5)
    assert collect_by_key(progress.ranks) == pytest.approx(
        brute_force.pagerank(EDGES, 5)
    )
    assert set((tmp_path / "progress" / "batch=2").iterdir()) == checkpoint_files


def test_sample_job_rerun_removes_stale_shards(spark, dump, tmp_path):
    output = tmp_path / "shards"
    sample_job(spark, dump, str(output), rate=1.0, shards=10)
    sample = sample_job(spark, dump, str(output), rate=1.0, shards=1)
    (file,) = output.glob("shard=*/part-*")
    assert file.read_text().splitlines() == [*LINES, LINES[0], "<a> <p> <b>"]
    assert sample.total_lines == len(LINES) + 3 and sample.shard_lines == {
        0: len(LINES) + 2
    }
    assert (
        command("sample", dump, output, "--rate=1", "--shards=1", "--part-bytes=2000")
        == 0
    )
    parts = [file.read_text() for file in sorted(output.glob("shard=0/part-*"))]
    assert len(parts) > 2 and "".join(parts).splitlines() == [
        *LINES,
        LINES[0],
        "<a> <p> <b>",
    ]
    empty_sample = sample_job(spark, dump, str(output), rate=0.0, shards=2)
    assert empty_sample.shard_lines == {0: 0, 1: 0} and not list(output.glob("shard=*"))


def test_sampling_split_input_keeps_intermediate_tables_near_sample_size(
    spark, tmp_path
):
    rng = random.Random(0)
    records = [
        [
            f"<s{n}> <p> <{rng.randbytes(20).hex()}> ;",
            "# note",
            *[f"  <p> <{n}> ;"] * (n % 9),
        ]
        for n in range(6000)
    ]
    sampled_ids = [
        n for n in range(len(records)) if brute_force.md5_mod(f"s{n}", 100) < 10
    ]
    records[sampled_ids[9]] += [
        f"  <p> <{rng.randbytes(200).hex()}> ;" for _ in range(1000)
    ]
    lines = [line for record in records for line in record]
    halves = (
        "".join(f"{line}\n" for line in half) for half in (lines[:9999], lines[9999:])
    )
    (tmp_path / "dump.bz2").write_bytes(
        b"".join(bz2.compress(half.encode(), 1) for half in halves)
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_tables = set(checkpoint_dir.glob("*/table"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        sample = sample_job(
            spark, str(tmp_path / "dump.bz2"), str(tmp_path / "out"), shards=1
        )

    expected = [line for n in sampled_ids for line in records[n] if line != "# note"]
    (file,) = (tmp_path / "out").glob("shard=0/part-*")
    assert file.read_text().splitlines() == expected and sample.total_lines == len(
        lines
    )
    assert all(lines[pos - 1] == line for _, pos, _, line in rows_of(sample.lines))
    new_tables = set(checkpoint_dir.glob("*/table")) - existing_tables
    row_counts = [spark.read.parquet(str(path)).count() for path in new_tables]
    assert len(expected) <= max(row_counts) < 1.5 * len(expected) < len(lines) / 5


def test_sample_rank_report_pipeline_end_to_end(spark, dump, tmp_path):
    assert command("sample", dump, tmp_path / "shards", "--rate=1", "--shards=1") == 0
    for run in ("runs/quick/first", "runs/quick/second"):
        assert (
            command(
                "rank", tmp_path / "shards/shard=0", tmp_path / run, "--iterations=2"
            )
            == 0
        )
    assert command("report", tmp_path / "runs", tmp_path / "report") == 0

    def read_report(name: str, *columns: str):
        return rows_of(
            spark.read.parquet(str(tmp_path / "report" / name)).select(*columns)
        )

    order = brute_force.sort_nodes_by_rank(brute_force.pagerank(EDGES, 2))
    assert read_report("summary", "config", "runs", "links_mean") == [
        ("quick", 2, len(EDGES))
    ]
    assert read_report("top_pages", "position", "node") == list(
        enumerate(order[:20], 1)
    )
    assert read_report("rank_box_stats", "n") == [(2 * len(order),)]


def test_report_requires_valid_run_record_but_not_ranks(spark, tmp_path):
    results = tmp_path / "results"
    output = tmp_path / "report"
    results.mkdir()
    (results / "broken.json").write_text("{oops")
    assert command("report", results, output) == 1 and not output.exists()
    (results / "run1.json").write_text('{\n"total_time_seconds": 2\n}')
    tables = report_job(spark, str(results), str(output))
    assert tables["summary"].first().total_mean == 2 and tables["top_pages"].isEmpty()
    assert tables["skipped_records"].first().path.endswith("broken.json")


def test_report_parses_mixed_number_formats_and_counts_empty_files(spark, tmp_path):
    results = tmp_path / "results 100%"
    results.mkdir()
    sizes = enumerate(["1000", "3000.0", "2e3"])
    contents = {f"m{number}.json": f'{{"num_nodes": {size}}}' for number, size in sizes}
    contents |= {
        "m4.json": "",
        "r1.csv": "node,rank\na,1\nb,4\n",
        "r2.csv": "",
        "r3.csv": "x,y,z",
    }
    for name, text in contents.items():
        (results / name).write_text(text)
    tables = report_job(spark, str(results), str(tmp_path / "report"))
    assert rows_of(report_overview(tables)) == [
        ("csv", "r", 3, 2, None, None, None, None, None, 2, 2.5, "b", 4.0),
        ("json", "m", 4, 1, 2000.0, *[None] * 8),
    ]
    assert tables["summary_text"].first().nodes == "2000 ± 816"
    assert (
        tables["metric_comparison"].where("metric = 'num_nodes'").first().mean == 2000
    )
    assert tables["skipped_records"].first().path.endswith("results 100%/m4.json")
    assert command("files", results, tmp_path / "files") == 0
    assert spark.read.parquet(str(tmp_path / "files")).count() == len(contents)


def test_table_commands_end_to_end(spark, dump, tmp_path):
    def read_output(name: str):
        return spark.read.parquet(str(tmp_path / name))

    _, counts = edge_load_job(spark, dump, str(tmp_path / "graph"))
    stages = ("num_links", "wikilink_lines", "parsed_lines", "total_lines")
    assert counts == {stage: len(EDGES) + extra for extra, stage in enumerate(stages)}
    assert command("load", dump, tmp_path / "graph") == 0
    assert rows_of(read_output("graph/edges")) == [
        (*edge, 1 + (edge == EDGES[0])) for edge in EDGES
    ]
    assert read_output("graph/nodes").count() == len(brute_force.get_nodes(EDGES))

    edges_path = tmp_path / "graph/edges"
    assert command("resume", edges_path, tmp_path / "ranking", "--iterations=1") == 0
    assert command("export", tmp_path / "ranking/ranks", tmp_path / "csv") == 0
    assert read_csv_ranks(tmp_path / "csv/ranks") == pytest.approx(
        brute_force.pagerank(EDGES, 1)
    )

    assert command("encode", edges_path, tmp_path / "ids") == 0
    names = collect_by_key(read_output("ids/dictionary").select("id", "node"))
    assert [
        (names[src], names[dst]) for src, dst in rows_of(read_output("ids/edges"))
    ] == EDGES

    assert command("cut", edges_path, tmp_path / "cut", "--shards=4") == 0
    assert sum(row.edges for row in read_output("cut/shards").collect()) == len(EDGES)

    assert command("quarantine", dump, tmp_path / "lost") == 0
    reasons = collect_by_key(read_output("lost").select("pos", "reason"))
    assert reasons == {1: "comment", len(LINES) + 3: "other_predicate"}


def test_redirects_and_sketch_commands(spark, dump, tmp_path, capsys):
    assert command("redirects", dump, tmp_path / "aliases", "--predicate=p") == 0
    assert rows_of(spark.read.parquet(str(tmp_path / "aliases"))) == [("a", "b", 1)]
    assert command("sketch", dump, tmp_path / "sketches") == 0
    assert f" {len(EDGES)}|" in capsys.readouterr().out


def test_merge_history_and_refresh_commands_apply_link_changes(spark, tmp_path):
    changes_dir = tmp_path / "day"
    edges_flag = f"--edges={tmp_path}/base"
    create_edges_df(spark, edits.BASE_EDGES).write.parquet(str(tmp_path / "base"))
    table(spark, edits.generate_change_feed(), SCHEMAS["link_changes"]).write.parquet(
        str(changes_dir)
    )
    final = sorted(edits.final_edges(edits.generate_change_feed()))

    assert command("merge", changes_dir, tmp_path / "links", edges_flag) == 0
    assert (
        rows_of(LinkTable(spark, str(tmp_path / "links")).edges().select("src", "dst"))
        == final
    )

    assert command("history", changes_dir, tmp_path / "history", edges_flag) == 0
    history = spark.read.parquet(str(tmp_path / "history"))
    assert rows_of(history.where("valid_to IS NULL").select("src", "dst")) == final

    ranks_path = str(tmp_path / "ranks")
    stored_ranks = {"a": 4.0, "vanished": 2.0}
    table(spark, stored_ranks.items(), SCHEMAS["stored_ranks"]).write.parquet(
        ranks_path
    )
    assert (
        command("refresh", changes_dir, ranks_path, edges_flag, f"--ranks={ranks_path}")
        == 0
    )
    expected = brute_force.pagerank(final, 5, start=stored_ranks)
    assert collect_by_key(spark.read.parquet(ranks_path)) == pytest.approx(expected)


def test_stream_and_files_commands_read_run_records_recursively(spark, tmp_path):
    (tmp_path / "results" / "deep").mkdir(parents=True)
    for name, seconds in (("run1.json", 1), ("deep/run2.json", 3), ("run3.txt", 9)):
        record = json.dumps({"total_time_seconds": seconds}, indent=2)
        (tmp_path / "results" / name).write_text(record)
    results = tmp_path / "results"
    output = tmp_path / "summary"
    assert command("stream", results, output, "run-summary", "--format=json") == 0
    assert rows_of(RunSummaryJob(spark, str(output)).result()) == [
        ("run", 2, 2.0, 1.0, 1.0, 3.0)
    ]
    assert command("files", results, tmp_path / "files") == 0
    files_df = spark.read.parquet(str(tmp_path / "files")).select(
        "source_file", "group_files"
    )
    assert collect_by_key(files_df) == {"run1.json": 2, "run2.json": 2}


def test_stream_command_reads_plain_text(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "dump.ttl").write_text("\n".join(LINES))
    assert (
        command(
            "stream", tmp_path / "inbox", tmp_path / "out", "edges", "--format=text"
        )
        == 0
    )
    assert (
        rows_of(spark.read.parquet(str(tmp_path / "out/edges")).drop("batch")) == EDGES
    )


def test_streaming_and_batch_shards_produce_same_ranks(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for part in range(2):
        (tmp_path / "inbox" / f"{part}.ttl").write_text("\n".join(LINES[part::2]))
    flags = ("--rate=0.8", "--shards=2")
    stream_args = ("shards", "--format=text", "--files-per-batch=1")
    assert (
        command("stream", tmp_path / "inbox", tmp_path / "feed", *stream_args, *flags)
        == 0
    )
    assert (
        command(
            "rank", tmp_path / "feed/shards/shard=0", tmp_path / "a", "--iterations=2"
        )
        == 0
    )
    assert (
        command("trial", tmp_path / "inbox", tmp_path / "b", "--iterations=2", *flags)
        == 0
    )
    ranks = read_csv_ranks(tmp_path / "a/ranks")
    assert len(ranks) > 20 and ranks == pytest.approx(
        read_csv_ranks(tmp_path / "b/ranks")
    )


def test_streaming_upserts_and_batch_merges_can_share_a_table(spark, tmp_path):
    for offset, name in enumerate(("day", "inbox")):
        changes = table(
            spark, edits.generate_change_feed()[offset::2], SCHEMAS["link_changes"]
        )
        changes.write.parquet(str(tmp_path / name))
    assert command("merge", tmp_path / "day", tmp_path / "links") == 0
    assert (
        command("stream", tmp_path / "inbox", tmp_path / "links", "link-upserts") == 0
    )
    states = (
        LinkTable(spark, str(tmp_path / "links"))
        .states()
        .select("src", "dst", "change_id")
    )
    latest_edits = edits.get_latest_edits(edits.generate_change_feed())
    assert rows_of(states) == sorted(
        (*link, edit[0]) for link, edit in latest_edits.items()
    )
