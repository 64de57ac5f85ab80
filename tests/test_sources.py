import bz2
import csv
import random

from pyspark.sql.functions import desc

from linkloom.sources import batches, dumps, rankings, results
from tests.brute_force import EDGE_CASE_NAMES
from tests.support import collect_by_key, rows_of, settings, table


def list_part_files(folder):
    return sorted(folder.glob("part-*"))


def test_split_bzip2_file_preserves_line_order(spark, tmp_path):
    rng = random.Random(0)
    lines = [f"{index} é {rng.randbytes(20).hex()}" for index in range(20_000)]
    (tmp_path / "a+b c%.ttl.bz2").write_bytes(
        bz2.compress("\n".join(lines).encode(), 1)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "60000"}):
        assert dumps.read_lines(spark, str(tmp_path)).rdd.getNumPartitions() > 4
        lines_df = dumps.read_ordered_lines(spark, str(tmp_path))
    assert rows_of(lines_df.select("pos", "value")) == list(enumerate(lines, 1))
    assert lines_df.first().file.endswith("/a+b c%.ttl.bz2")


def test_reads_lines_from_file_directory_or_glob(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    (tmp_path / "a.ttl").write_bytes(b"one\r\n\r\nthree")
    (tmp_path / "deep" / "b.ttl").write_text("four\n")
    for suffix, expected_count in {"a.ttl": 3, "": 4, "*/*.ttl": 1}.items():
        assert dumps.read_lines(spark, f"{tmp_path}/{suffix}").count() == expected_count
    numbered_df = dumps.read_ordered_lines(spark, str(tmp_path)).select("value", "pos")
    assert collect_by_key(numbered_df) == {"one": 1, "": 2, "three": 3, "four": 1}


def test_writes_one_file_per_shard_unless_task_count_is_set(spark, tmp_path):
    rows = [(n % 2 * 2, f"f{n % 3}", -n, f' <{n}> "é\\" ') for n in range(300)]
    records_df = table(spark, rows, "shard int, file string, pos bigint, value string")
    for num_tasks, expect_single_file in ((8, False), (None, True)):
        dumps.write_shards(records_df, str(tmp_path), 3, num_tasks)
        assert set(dumps.list_shard_folders(spark, str(tmp_path))) == {0, 2}
        for shard in (0, 2):
            files = list_part_files(tmp_path / f"shard={shard}")
            text = "".join(file.read_text() for file in files)
            assert text.splitlines() == [
                row[3] for row in sorted(rows) if row[0] == shard
            ]
            assert (len(files) == 1) == expect_single_file


def test_csv_round_trip_preserves_node_names(spark, as_if_huge, tmp_path):
    control_char_names = ["a\nb", "a\r\nb", "\N{BYTE ORDER MARK}a", "\x00", "\t"]
    names = [*EDGE_CASE_NAMES, *control_char_names, "node", "#x", " ", '"', '""', '\\"']
    ranks = [
        (name, 1 / (1 + n) ** 7) for n, name in enumerate([*names, "long" * 20_000])
    ]
    ranks_df = table(spark, ranks, rankings.RANKS_SCHEMA)
    rankings.write_ranks(ranks_df, str(tmp_path), order=[desc("rank")])
    assert len(list_part_files(tmp_path)) > 1
    reloaded_df = rankings.read_ranks_in_order(spark, str(tmp_path))
    assert collect_by_key(reloaded_df) == {
        name: (rank, n) for n, (name, rank) in enumerate(ranks, 1)
    }
    stdlib_rows = []
    for file in list_part_files(tmp_path):
        with file.open(newline="") as csv_file:
            stdlib_rows += [
                (row["node"], float(row["rank"])) for row in csv.DictReader(csv_file)
            ]
    assert stdlib_rows == ranks


def test_single_file_exports(spark, as_if_huge, tmp_path):
    ranks_df = spark.range(300).selectExpr(
        "'p' || (1000 + id) AS node", "double(id div 2) AS rank"
    )
    rankings.write_ranks(ranks_df, str(tmp_path / "all"), single_file=True)
    rankings.write_top_ranks(ranks_df, str(tmp_path / "top"))
    (all_ranks_file,), (top_ranks_file,) = list_part_files(
        tmp_path / "all"
    ), list_part_files(tmp_path / "top")
    lines = all_ranks_file.read_text().splitlines()
    assert (
        lines[:3] == ["node,rank", "p1298,149.0", "p1299,149.0"] and len(lines) == 301
    )
    assert top_ranks_file.read_text().splitlines() == lines[:101]


def test_result_files_are_discovered_recursively(spark, tmp_path):
    (tmp_path / "a" / "b").mkdir(parents=True)
    for name in ("a/b/run1.json", "a/run2.JSON", "ranks.csv", "a/ranks.csv.bak"):
        (tmp_path / name).write_text("first\nsecond\n")
    assert results.read_paths(spark, str(tmp_path)).count() == 4
    records_df = results.read_run_files(spark, str(tmp_path)).drop("path")
    assert rows_of(records_df) == [("first\nsecond\n",)]
    lines_df = results.read_rank_lines(spark, str(tmp_path)).drop("path")
    assert rows_of(lines_df) == [(1, "first"), (2, "second")]


def test_uncommitted_batch_is_ignored_and_rewritten(spark, tmp_path):
    folders = batches.BatchFolders(spark, str(tmp_path), "id bigint")
    assert rows_of(folders.read()) == rows_of(folders.read_last()) == []
    folders.write(0, spark.range(1))
    folders.write(1, spark.range(5, 6))
    (tmp_path / "batch=1" / "_SUCCESS").unlink()
    assert rows_of(folders.read()) == [(0, 0)]
    for batch_id in (0, 1):
        folders.write(batch_id, spark.range(7, 8))
    assert rows_of(folders.read()) == [(0, 0), (7, 1)]


def test_upsert_table_reads_are_consistent_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_PER_SNAPSHOT", 3)
    schema, expected = "key string, value int", {}
    upsert_table = batches.UpsertTable(spark, str(tmp_path), schema, ["key"])
    for batch_id in range(7):
        update = {"always": -batch_id, f"key{batch_id % 4}": batch_id}
        upsert_table.upsert(table(spark, update.items(), schema))
        expected |= update
        assert collect_by_key(upsert_table.read()) == expected
    assert (
        len({file.rsplit("/", 1)[0] for file in upsert_table.read().inputFiles()}) == 2
    )
