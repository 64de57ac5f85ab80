"""Tests for operator shuffle volume, storage and partition sizes, using synthetic data."""

import bz2
import gzip
import random
import time
from functools import reduce
from itertools import combinations
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import spark_partition_id

from linkloom.jobs import rank, report, sample
from linkloom.learning import suggestions
from linkloom.operators import (
    communities,
    cores,
    pagerank,
    rank_variants,
    sampling,
    sketches,
    triples,
)
from linkloom.operators.graph import Graph, open_graph
from linkloom.plans import workspace
from linkloom.plans.metering import metered
from linkloom.sources import dumps, rankings, results
from linkloom.streaming.base import FileFeed
from linkloom.streaming.dumps import EdgeExtractionJob
from tests import brute_force
from tests.support import (
    collect_by_key,
    create_edges_df,
    create_lines_df,
    get_physical_plan,
    rows_of,
    settings,
    table,
)


def shuffled_bytes(spark, action) -> int:
    with metered(spark) as metrics:
        action()
    return metrics.shuffled_bytes


def largest_task(rows) -> int:
    return max(collect_by_key(rows.groupBy(spark_partition_id()).count()).values())


def test_metrics_survive_eviction_of_skipped_stages(spark):
    shuffled_dfs = (
        spark.range(n, n + 2, numPartitions=1).repartition(2) for n in range(40)
    )
    union_df = reduce(DataFrame.union, shuffled_dfs).coalesce(1)
    with metered(spark) as metrics:
        # Each repeated collect skips the 40 shuffle stages, and Spark retains only 1,000 stages.
        for _ in range(30):
            union_df.collect()
    # Metering adds one stage of its own.
    assert metrics.stages == 1 + 40 + 30 and metrics.shuffled_bytes > 0


def test_workspace_cleans_up_shuffle_files_after_checkpoint(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        local_dirs = [
            Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()
        ]
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    with workspace.Workspace(spark) as ws:
        initial_files = list_shuffle_files()
        shuffled_df = ws.spark.range(100).groupBy("id").count().repartition(3)
        checkpointed_df = shuffled_df.checkpoint()
        deadline = time.monotonic() + 10
        while list_shuffle_files() - initial_files and time.monotonic() < deadline:
            time.sleep(0.1)
        assert list_shuffle_files() <= initial_files and checkpointed_df.count() == 100


def test_pagerank_target_lists_have_bounded_size(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(pagerank, "TARGETS_PER_LIST", 10)
    edges = brute_force.make_hub_graph()
    with open_graph(create_edges_df(spark, edges)) as graph:
        list_sizes = [
            len(targets) for _, targets in rows_of(pagerank.build_target_lists(graph))
        ]
        ranks = pagerank.RankLoop.planned(graph).run(2)
    assert sum(list_sizes) == len(edges) > 2 * len(list_sizes) and max(list_sizes) < 25
    assert collect_by_key(ranks) == pytest.approx(brute_force.pagerank(edges, 2))


def test_core_recomputation_avoids_per_edge_shuffle(spark):
    edges = {(str(a), str(b)) for a, b in combinations(range(200), 2) if a + b >= 200}
    with open_graph(create_edges_df(spark, edges)) as graph:
        undirected = graph.undirected()
        state = undirected.nodes.selectExpr("id", "out_degree - 1 AS core")
        cores._recompute_all_estimates(undirected, state)
        shuffle_size = shuffled_bytes(
            spark, lambda: cores._recompute_all_estimates(undirected, state)
        )
        assert shuffle_size < 3 * undirected.num_edges


def test_sparse_core_updates_converge_on_hub_graph(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(cores, "SPARSE_FROM_EDGES", 0)
    monkeypatch.setattr(cores, "SPARSE_BELOW_SHARE", 1)
    edges = brute_force.make_hub_graph() | {("index", f"leaf{i}") for i in range(150)}
    result = cores.compute_core_numbers(create_edges_df(spark, edges)).select(
        "node", "core"
    )
    assert collect_by_key(result) == brute_force.core_numbers(edges)


def test_popularity_candidates_span_chunks_and_include_names(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(suggestions, "_RUN", 4)
    edges = {(f"fan{n}", f"star{m}") for n in range(9) for m in range(n + 1)}
    nodes_by_popularity = [
        f"{prefix}{n}" for prefix in ("star", "fan") for n in range(9)
    ]
    with open_graph(create_edges_df(spark, edges)) as graph:
        candidates = suggestions._popularity_candidates(graph, 2)
        candidates = candidates.join(graph.nodes.selectExpr("id AS src", "node"), "src")
        assert rows_of(candidates.select("node", "place", "target", "in_degree")) == [
            (f"fan{n}", position, nodes_by_popularity[position], max(9 - position, 0))
            for n in range(9)
            for position in range(n + 4)
        ]


def test_bzip2_file_is_decompressed_only_once(spark, tmp_path):
    file = tmp_path / "dump.ttl.bz2"
    file.write_bytes(bz2.compress(b"one\n\nthree\n"))
    lines_df = dumps.read_ordered_lines(spark, str(tmp_path))
    file.write_bytes(b"")
    assert rows_of(lines_df.select("pos", "value")) == [
        (1, "one"),
        (2, ""),
        (3, "three"),
    ]


def test_bzip2_read_parallelism_scales_with_file_size(spark, tmp_path):
    def record_partition_count(df, *_):
        partition_counts.append(df.rdd.getNumPartitions())
        return df

    rng = random.Random(0)
    file = tmp_path / "dump.bz2"
    partition_counts = []
    for num_lines in (10_000, 30_000):
        lines = [rng.randbytes(20).hex() for _ in range(num_lines)]
        file.write_bytes(bz2.compress("\n".join(lines).encode(), 1))
        with settings(spark, {"spark.sql.files.openCostInBytes": "50000"}):
            lines_df = dumps.read_ordered_lines(
                spark, str(file), thin=record_partition_count
            )
        assert rows_of(lines_df.select("pos", "value")) == list(enumerate(lines, 1))
        assert lines_df.sparkSession is spark
    assert partition_counts[1] > 2 * partition_counts[0]


def test_planned_pagerank_iteration_avoids_broadcast(spark):
    with open_graph(
        create_edges_df(spark, brute_force.make_edge_case_graph())
    ) as graph:
        ranks = pagerank.RankLoop.planned(graph).state_after(1)
        assert len(ranks.collect()) == graph.num_nodes
        assert "Broadcast" not in get_physical_plan(ranks)


def test_dangling_nodes_are_ranked_only_at_convergence_checks(spark):
    edges = {("a", "b"), ("b", "a"), ("index", "a")} | {
        ("index", str(n)) for n in range(5000)
    }
    with metered(spark) as metrics:
        result = rank_variants.rank_until_converged(
            create_edges_df(spark, edges), tolerance=1e-7
        )
    assert collect_by_key(result.ranks) == pytest.approx(
        brute_force.pagerank(edges, result.iterations)
    )
    assert metrics.shuffled_bytes < 8 * len(edges) * result.iterations


@pytest.mark.parametrize(
    "rankings", [[], ["a[1]{2}*?.csv", "b+ %41,\\é.csv", "deep/c=1/d.csv"]]
)
def test_report_job_lists_input_directory_once(spark, tmp_path, monkeypatch, rankings):
    def spy_read_text(reader, paths, **options):
        requested_paths.append(paths)
        return read_text(reader, paths, **options)

    contents = {"run.json": "{\r\n}", "deep/empty.json": "", "notes.txt": "other"}
    contents |= {
        name: "node,rank\nA,1\n" * ((n + 1) % 3) for n, name in enumerate(rankings)
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)
    input_dir = str(tmp_path)
    read_text = DataFrameReader.text
    requested_paths = []
    mock_write = Mock()
    expected = [
        rows_of(results.read_run_files(spark, input_dir)),
        rows_of(results.read_rank_lines(spark, input_dir)),
        rows_of(results.read_paths(spark, input_dir, "*.csv")),
    ]
    monkeypatch.setattr(DataFrameReader, "text", spy_read_text)
    monkeypatch.setattr(report, "write_report", mock_write)
    report.report_job(spark, input_dir, "unused")
    files, lines, _, _, paths = mock_write.call_args.args
    assert list(map(rows_of, (files, lines, paths))) == expected
    assert requested_paths.count(input_dir) == 1


def test_nested_samples_are_ranked_on_one_graph(spark, monkeypatch):
    def spy_from_names(ws, edges):
        edge_counts.append(edges.count())
        return from_names(ws, edges)

    from_names, edge_counts = Graph.from_names, []
    monkeypatch.setattr(Graph, "from_names", spy_from_names)
    lines = [" <before> <L> <any>", "<> <L> <x>", " <no> <L> <subject>"]
    for n in range(20):
        lines += [
            f"<s{n}> <L> <t{n}> .",
            f" <u{n}> <L> <v{n}> .",
            f"# <w{n}> <L> <t{n}> .",
        ]
    result = sampling.sample_rank_fidelity(
        create_lines_df(spark, {"f": lines}), (0, 50, 100), "L"
    )
    num_sampled = sum(brute_force.md5_mod(f"s{n}", 100) < 50 for n in range(20))
    assert collect_by_key(result.select("percent", "nodes")) == {
        0: 0,
        50: 4 * num_sampled,
        100: 80,
    }
    assert edge_counts == [62]


def test_approx_reach_sizes_partitions_for_sketches(spark, monkeypatch):
    monkeypatch.setattr(workspace, "MAX_PARTITION_ROWS", 100)
    monkeypatch.setattr(
        Graph, "publish", lambda _, state, *columns: state.rdd.getNumPartitions()
    )
    edges = create_edges_df(spark, [(str(n), str(n + 1)) for n in range(50)])
    assert sketches.approx_reach(edges, clicks=2) == 8


@pytest.mark.parametrize(
    ("suffix", "pack"), [("ttl", bytes), ("ttl.gz", gzip.compress)]
)
def test_rank_job_limits_rows_aggregated_per_task(
    spark, tmp_path, monkeypatch, suffix, pack
):
    def spy_tally_lines(lines, *options):
        counts_df = tally_lines(lines, *options)
        max_partition_sizes.extend(map(largest_task, (lines, counts_df)))
        return counts_df

    def spy_from_names(ws, named_edges):
        graph = from_names(ws, named_edges)
        max_partition_sizes.extend(
            map(largest_task, (named_edges, graph.forward.send_in_place(graph.nodes)))
        )
        return graph

    tally_lines = triples.tally_lines
    from_names = Graph.from_names
    max_partition_sizes = []
    monkeypatch.setattr(triples, "tally_lines", spy_tally_lines)
    monkeypatch.setattr(Graph, "from_names", spy_from_names)
    monkeypatch.setattr(workspace, "MAX_PARTITION_ROWS", 1000)
    rng = random.Random(0)
    base_url = "http://wiki.example/pages/by/their/full/name"
    names = [rng.randbytes(6).hex() for _ in range(2000)]
    edges = [(source, target) for source in names for target in rng.sample(names, 2)]
    for part in range(40):
        text = "".join(
            f"<{base_url}/{a}> <L> <{base_url}/{b}> .\n" for a, b in edges[part::40]
        )
        (tmp_path / f"{part}.{suffix}").write_bytes(pack(text.encode()))
    options = rank.RankOptions(iterations=2, predicate="L")
    rank.rank_job(spark, f"{tmp_path}/*.{suffix}", f"{tmp_path}/out", options)
    ranks = rankings.read_written_ranks(spark, f"{tmp_path}/out/{rank.RANKS_DIR}")
    assert collect_by_key(ranks) == pytest.approx(brute_force.pagerank(edges, 2))
    assert len(max_partition_sizes) == 4 and max(max_partition_sizes) <= 500


def test_run_record_aggregates_counts_across_small_partitions(
    spark, tmp_path, monkeypatch
):
    def spy_tallied_edges(counts_df):
        max_partition_sizes.append(largest_task(counts_df))
        return tallied_edges(counts_df)

    tallied_edges = triples.tallied_edges
    max_partition_sizes = []
    monkeypatch.setattr(triples, "tallied_edges", spy_tallied_edges)
    monkeypatch.setattr(workspace, "MAX_PARTITION_ROWS", 400)
    links = [f"<fan{n}> <L> <star{n % 7}> ." for n in range(1000)]
    lines = ["# note", *links, "<a> <other> <b> .", "<a/> <L> <b> .", *links[:100]]
    dump = dumps.LineTable(str(tmp_path / "lines"))
    create_lines_df(spark, {"f": lines}).write.parquet(dump.path)
    options = rank.RankOptions(iterations=1, predicate="L")
    record = rank.rank_job(spark, dump, str(tmp_path / "out"), options)
    assert (record.total_lines, record.parsed_lines, record.wikilink_lines) == (
        1103,
        1102,
        1101,
    )
    assert (record.num_links, record.num_nodes, record.nodes_with_outlinks) == (
        1000,
        1007,
        1000,
    )
    assert [page.node for page in record.top_10[:7]] == [f"star{n}" for n in range(7)]
    assert max_partition_sizes[0] < 200


def test_pagerank_sizes_partitions_for_partial_aggregation(spark, monkeypatch):
    monkeypatch.setattr(workspace, "MAX_PARTITION_ROWS", 25)
    monkeypatch.setattr(
        Graph, "publish", lambda _, state, *columns: state.rdd.getNumPartitions()
    )
    edges = create_edges_df(spark, [(str(n), str(n + 1)) for n in range(50)])
    assert pagerank.pagerank_copartitioned(edges, 1) == 8


def test_scratch_tables_use_zstd_compression(spark):
    with workspace.Workspace(spark) as ws:
        stored_df, _ = ws.store(spark.range(5))
        files = stored_df.inputFiles() + ws.publish(stored_df).inputFiles()
    assert files and all(file.endswith(".zstd.parquet") for file in files)


def test_backlog_is_processed_in_bounded_micro_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(EdgeExtractionJob, "batch_bytes_per_partition", 1)
    feed = FileFeed(str(tmp_path / "inbox"), state_partitions=2)
    for target in "bcb":
        input_df = table(spark, [(f"<a> <L> <{target}> .",)], "value string")
        input_df.coalesce(1).write.mode("append").parquet(feed.folder)
    job = EdgeExtractionJob(spark, str(tmp_path / "output"), "L")
    assert rows_of(job.run(feed)) == [("a", "b"), ("a", "c")]
    assert rows_of(job.batch_counts()) == [(1, 1, 1, batch_id) for batch_id in range(3)]


def test_label_propagation_avoids_per_edge_shuffle(spark):
    with open_graph(
        create_edges_df(spark, combinations(map(str, range(150)), 2))
    ) as graph:
        undirected = graph.undirected()
        labels = graph.nodes.selectExpr("id", "id AS label")

        def run_iteration():
            rows_of(communities.propagate_labels(undirected, labels, 1))

        run_iteration()
        assert shuffled_bytes(spark, run_iteration) < 3 * undirected.num_edges


def test_full_sample_is_sharded_without_materializing_lines(
    spark, tmp_path, monkeypatch
):
    spy_materialize = Mock(wraps=dumps.materialize)
    dump = dumps.LineTable(str(tmp_path / "lines"))
    monkeypatch.setattr(dumps, "materialize", spy_materialize)
    lines = ["# note", "<a> <p> <o> ;", " <p> <q> .", "<> <p>", " <lost>"]
    create_lines_df(spark, {"f": lines}).write.parquet(dump.path)
    full_sample = sample.sample_job(spark, dump, str(tmp_path / "shards"), rate=1.0)
    assert collect_by_key(full_sample.lines.select("pos", "value")) == {
        2: lines[1],
        3: lines[2],
    }
    assert full_sample.total_lines == 5 and not spy_materialize.called
