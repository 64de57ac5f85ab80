import random
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, last

from linkloom.errors import MissingCheckpointDirError
from linkloom.plans.distribution import Distribution
from linkloom.plans.ordering import (
    BLOCK,
    BORROWED,
    OrderedBlocks,
    take_top_k_per_group,
    take_top_k,
    number_rows,
)
from linkloom.plans.scratch import (
    LOCAL_SCRATCH_ENV_VAR,
    RollingCheckpoint,
    get_checkpoint_root,
    materialize,
)
from linkloom.plans.skew import SALT, HotKeys, lookup_join
from linkloom.plans.workspace import Workspace
from linkloom.session import create_isolated_session
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    rows_of,
    settings,
    table,
)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_rolling_checkpoint_keeps_latest_table_and_deletes_intermediates(spark):
    def double_ids(df):
        return materialize(df.selectExpr("2 * id AS id"))

    df = source = materialize(spark.range(3))
    root = Path(get_checkpoint_root(spark))
    checkpoint = RollingCheckpoint()
    existing_dirs = set(root.glob("linkloom-*"))
    for _ in range(3):
        df = checkpoint.advance(double_ids, df)
        assert len(set(root.glob("linkloom-*")) - existing_dirs) == 1
    assert rows_of(df) == [(0,), (8,), (16,)] and source.count() == 3


def test_rolling_checkpoint_supports_duplicate_column_names(spark):
    stored = RollingCheckpoint().store(
        spark.sql("SELECT 1 AS twin, 2 AS twin, 3 AS TWIN")
    )
    assert stored.columns == ["twin", "twin", "TWIN"] and stored.collect() == [
        (1, 2, 3)
    ]


def test_checkpoint_root_falls_back_to_local_dir_only_in_local_mode(monkeypatch):
    def resolve_root(master: str) -> str:
        context = SimpleNamespace(
            master=master, getCheckpointDir=lambda: None, setCheckpointDir=id
        )
        return get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))

    monkeypatch.setenv(LOCAL_SCRATCH_ENV_VAR, "/scratch")
    assert resolve_root("local[2]") == "/scratch"
    with pytest.raises(MissingCheckpointDirError):
        resolve_root("yarn")
    monkeypatch.delenv(LOCAL_SCRATCH_ENV_VAR)
    with pytest.raises(MissingCheckpointDirError):
        resolve_root("local[2]")


def test_workspace_cleanup_keeps_only_published_tables(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        original_conf = spark.conf.getAll
        with Workspace(spark) as workspace:
            workspace.size_for(10**9)
            stored, metrics = workspace.store(spark.range(5), rows=count("*"))
            table_dir = Path(stored.inputFiles()[0].removeprefix("file:")).parent
            published = workspace.publish(workspace.keep(stored))
            assert (
                workspace.spark.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
            )
            assert workspace.partitions > 100
        assert spark.conf.getAll == original_conf
    assert metrics == {"rows": 5} and published.count() == 5
    assert not table_dir.exists() and not stored.storageLevel.useMemory


def test_isolated_session_tolerates_config_set_by_another_builder(spark):
    SparkSession.builder.config("spark.executor.memory", "3g").getOrCreate()
    assert (
        create_isolated_session(spark, {"fs.example.key": "x"}).conf.get(
            "fs.example.key"
        )
        == "x"
    )
    assert spark.conf.get("fs.example.key", None) is None


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, how):
    keys = [1] * 40 + [None] * 10 + [2] * 9 + [3, 4]
    skewed = table(
        spark, [(key, row) for row, key in enumerate(keys)], "key bigint, row int"
    )
    lookup = table(
        spark,
        [(1, "a"), (1, "b"), (3, "c"), (None, "d"), (5, "e")],
        "key int, tag string",
    )
    assert rows_of(lookup_join(skewed, lookup, ["key"], how)) == rows_of(
        skewed.join(lookup, "key", how)
    )


def test_hot_key_is_split_into_small_salt_buckets(spark):
    df = spark.range(150_000).selectExpr("IF(id % 3 = 0, -1, id) AS key", "id")
    hot_keys = HotKeys.find(df, ["key"])
    max_rows = (
        hot_keys.split(df, ["key"])
        .groupBy("key", SALT)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert len(hot_keys.slices) == 1 and max_rows < 5_000


def test_salt_bucket_count_scales_with_rows_per_key(spark):
    sizes = spark.range(4096).selectExpr(
        "id AS key", "IF(id = 0, 10000000000, 20001) AS size"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        scaled = HotKeys.from_sizes(sizes, ["key"], "size")
        fixed = HotKeys.from_sizes(sizes, ["key"], "size", threshold=20_000)
    assert (len(scaled.slices), len(fixed.slices)) == (1, 4096)
    assert (
        scaled.replicate(sizes, ["key"]).count()
        < fixed.replicate(sizes, ["key"]).count()
        < 4e5
    )


@pytest.mark.parametrize(("width", "is_broadcast"), [(10, True), (2000, False)])
def test_lookup_join_broadcasts_only_below_size_threshold(spark, width, is_broadcast):
    lookup = spark.range(50).selectExpr("id", f"array(repeat('x', {width})) AS texts")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        joined = lookup_join(spark.range(5), lookup, ["id"], broadcast_bytes=50_000)
        assert (
            "Broadcast" in get_physical_plan(joined)
        ) == is_broadcast and joined.count() == 5


def test_rows_are_numbered_without_gaps_across_partitions(spark, as_if_huge):
    df = spark.range(500).selectExpr("least(id % 5, 2) AS key", "id")
    numbered = number_rows(df, [desc("id")], "n")
    assert collect_by_key(numbered.select("id", "n")) == {
        row: 500 - row for row in range(500)
    }
    groups = [[row for row in range(500) if min(row % 5, 2) == key] for key in range(3)]
    expected = {row: n for group in groups for n, row in enumerate(group, 1)}
    assert (
        collect_by_key(number_rows(df, ["id"], "n", ["key"]).select("id", "n"))
        == expected
    )


def test_top_k_applies_limit_before_shuffle(spark):
    df = spark.range(5000).selectExpr("id % 2 AS key", "id")
    assert "TakeOrderedAndProject" in get_physical_plan(take_top_k(df, [desc("id")], 3))
    assert "3, Partial" in get_physical_plan(
        take_top_k_per_group(df, ["key"], [desc("id")], 3)
    )
    top_df = take_top_k_per_group(df, ["key"], ["id"], 2000)
    assert collect_by_key(top_df.select("id", "position")) == {
        row: row // 2 + 1 for row in range(4000)
    }


def test_forward_fill_and_row_numbers_continue_across_blocks(spark, as_if_huge):
    values = [7 if pos in (3, 4) else 9 if pos == 90 else None for pos in range(100)]
    rows = [("long", pos, value) for pos, value in enumerate(values)] + [
        ("short", 100, None)
    ]
    blocks = OrderedBlocks.by_sorting(
        table(spark, rows, "key string, at int, x int"), ["key"], ["at"]
    )
    assert blocks.rows.select(BLOCK).distinct().count() > 30

    last_non_null = last("x", ignorenulls=True).over(blocks.so_far)
    filled = blocks.with_predecessor(isnotnull("x")).withColumn("x", last_non_null)
    expected = [*accumulate(values, lambda acc, value: value or acc), None]
    assert collect_by_key(filled.where(~col(BORROWED)).select("at", "x")) == dict(
        enumerate(expected)
    )
    assert collect_by_key(blocks.numbered("n").select("at", "n")) == {
        pos: pos % 100 + 1 for pos in range(101)
    }


@pytest.fixture
def samples():
    rng = random.Random(1)
    return {
        "wide": [round(rng.paretovariate(1), 1) for _ in range(600)],
        "tenths": [number / 10 for number in range(51)],
        "hand": [1.0, 2.0, 3.0, 4.0, 100.0],
        "pair": [-2.0, 5.0],
        "flat": [1.0, 1.0],
    }


def make_distribution(spark, samples):
    rows = [
        (key, value) for key, values in samples.items() for value in [*values, None]
    ]
    return Distribution(
        table(spark, [*rows, ("void", None)], "key string, x double"), ["key"], "x"
    )


def test_quantiles_match_numpy(spark, as_if_huge, samples):
    fractions = {"low": 0.0, "q1": 0.25, "odd": 0.613, "high": 1.0}
    expected = [
        (key, *np.quantile(values, list(fractions.values())).tolist())
        for key, values in samples.items()
    ]
    assert_same_rows(
        rows_of(make_distribution(spark, samples).quantiles(fractions)), expected
    )


def test_box_stats_keep_whiskers_outside_the_box(spark, as_if_huge, samples):
    stats = collect_by_key(
        make_distribution(spark, samples | {"gap": [0.0, 0.0, 0.0, 80.0]}).box_stats()
    )
    assert stats["hand"] == (5, 22.0, 2.0, 3.0, 4.0, 1.0, 4.0, 1)
    assert stats["flat"] == (2, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0)
    assert stats["gap"] == (4, 20.0, 0.0, 0.0, 20.0, 0.0, 20.0, 1)
    assert "void" not in stats


def test_histograms_match_numpy(spark, as_if_huge, samples):
    expected = []
    for key, values in samples.items():
        counts, bin_edges = (array.tolist() for array in np.histogram(values, 50))
        expected += [
            (key, n + 1, bin_edges[n], bin_edges[n + 1], counts[n]) for n in range(50)
        ]
    assert_same_rows(rows_of(make_distribution(spark, samples).histogram(50)), expected)
