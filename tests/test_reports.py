"""Tests for run records and rank files. The malformed files used here are synthetic."""

import json
from datetime import UTC, datetime, timedelta

import pytest

from linkloom.operators import clusters, rank_files, rank_stats, run_records, run_stats
from linkloom.queries import reports
from linkloom.sources.tables import SCHEMAS
from tests.support import collect_by_key, create_lines_df, rows_of, table


def parse_runs(spark, files: dict):
    contents = (
        json.dumps(body) if isinstance(body, dict) else body for body in files.values()
    )
    return run_records.parse_run_files(
        table(spark, zip(files, contents), SCHEMAS["run_files"])
    )


def parse_valid_runs(spark, files: dict):
    return run_records.get_valid_runs(parse_runs(spark, files))


def test_statistics_accept_counts_in_any_numeric_notation(spark, tmp_path):
    node_counts = enumerate(["1000", "3000.0", "2e3"])
    files = [
        (f"m{index}.json", f'{{"num_nodes": {count}}}') for index, count in node_counts
    ]
    table(spark, files, SCHEMAS["run_files"]).write.parquet(
        f"{tmp_path}/run_files.parquet"
    )
    assert reports.run_summary(spark, tmp_path).first().nodes_mean == 2000
    assert reports.format_run_summary(spark, tmp_path).first().nodes == "2000 ± 816"
    assert (
        collect_by_key(reports.compare_metrics(spark, tmp_path).drop("config"))[
            "num_nodes"
        ][0]
        == 2000
    )
    typed_df = reports.read_run_records(spark, tmp_path).select("path", "num_nodes")
    assert collect_by_key(typed_df) == {
        "m0.json": 1000,
        "m1.json": None,
        "m2.json": None,
    }


def test_run_file_must_be_single_non_empty_json_object(spark):
    duplicate_keys = ['{"a": 1, "a": 2}', '{"a": {"b": 1, "b": 2}}']
    valid = ['{"note": 1}', ' \n{"num_nodes": null}\n', *duplicate_keys]
    malformed = ['{"a": 1', "{'a': 1}", '{"a": NaN}']
    invalid = [None, "", "{}", "[]", '[{"a": 1}]', "7", "null", '"{}"', *malformed]
    trailing = [
        '{"a": 1} x',
        '{"a": 1}{"a": 1}',
        '{"a": 1},{"a": 1}',
        '{"a": 1}]',
        '{"a": 1}}',
    ]
    parsed_df = parse_runs(
        spark, {f"{n}.json": text for n, text in enumerate(valid + invalid + trailing)}
    )
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid + trailing, False)
    assert collect_by_key(parsed_df.select("content", "is_run")) == expected
    assert (
        rows_of(parse_runs(spark, {"a.JSON": valid[0], "a.json.bak": valid[0]})) == []
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    mistyped_record = {
        "input_path": 5,
        "num_iterations": 2**40,
        "num_nodes": "7",
        "num_links": 1.5,
        "total_lines": True,
        "parsed_lines": 2**70,
        "total_time_seconds": "NaN",
        "iteration_times": [1, "2"],
        "top_10": [{"node": 1, "rank": 2}],
        "wikilink_lines": 3,
    }
    valid_record = {
        "output_path": 'é"\n😀',
        "num_nodes": 2**62,
        "total_time_seconds": 4,
        "avg_iteration_time_seconds": 1e-7,
        "iteration_times": [1, 0.1 + 0.2, None],
        "top_10": [{"rank": 2, "node": "a", "extra": []}, {}],
    }
    runs_df = (
        parse_valid_runs(spark, {"a.json": mistyped_record, "b.json": valid_record})
        .sort("path")
        .drop("path", "config")
    )
    actual = [
        {k: v for k, v in row.asDict().items() if v is not None}
        for row in runs_df.collect()
    ]
    assert actual == [
        {"wikilink_lines": 3},
        valid_record | {"top_10": [("a", 2.0), (None, None)]},
    ]


def test_summary_uses_population_stddev(spark):
    times = enumerate([85.91, 74.28, 74.28])
    files = {
        f"m{n}.json": {"total_time_seconds": time, "num_links": n} for n, time in times
    }
    summary_df = run_stats.format_summary(
        run_stats.summarize_runs(parse_valid_runs(spark, files))
    )
    assert rows_of(summary_df) == [
        ("m", 3, None, "1 ± 1", "78.16 ± 5.48", None, "74.28", "85.91")
    ]


def test_missing_values_count_as_zero_only_in_metric_comparison(spark):
    long_run = {"num_nodes": 10, "iteration_times": [1, 2]}
    short_run = {"iteration_times": [3]}
    runs_df = parse_valid_runs(spark, {"m1.json": long_run, "m2.json": short_run})
    assert collect_by_key(run_stats.compare_metrics(runs_df).drop("config"))[
        "num_nodes"
    ] == (5.0, 5.0)
    assert rows_of(run_stats.compute_iteration_stats(runs_df)) == [
        ("m", 1, 2, 2.0, 1.0, 3.0, 1.5, 2.5),
        ("m", 2, 1, 2.0, 2.0, 2.0, 2.0, 2.0),
    ]


def test_audit_reports_each_issue(spark):
    valid_record = dict.fromkeys(run_records.REQUIRED_FIELDS, 2) | {
        "iteration_times": [1, 3.02]
    }
    files = {
        "sound.json": valid_record,
        "cut.json": '{"num_nodes"',
        "short.json": valid_record | {"num_iterations": 3, "iteration_times": []},
        "both.json": valid_record | {"num_nodes": None, "iteration_times": [1, 3.03]},
    }
    assert rows_of(run_records.audit_runs(parse_runs(spark, files))) == [
        ("both.json", "mean_time"),
        ("both.json", "missing_field"),
        ("cut.json", "unreadable"),
        ("short.json", "iteration_count"),
    ]


def test_duplicate_runs_require_identical_content(spark, as_if_huge):
    duplicates = {f"{folder}/run{folder % 2}x.json": '{"a": 1}' for folder in range(9)}
    parsed_df = parse_runs(
        spark, duplicates | {"tight.json": '{"a":1}', "a.json": "{}", "b.json": "{}"}
    )
    actual = collect_by_key(run_records.find_duplicate_runs(parsed_df).drop("config"))
    assert actual == dict.fromkeys(duplicates, ("0/run0x.json", 9, 2))


def test_parses_and_aggregates_all_rank_file_layouts(spark, as_if_huge):
    invalid_lines = ["a,b,3", ",4", "c,NaN", "", "node,rank"]
    files = {
        "usual1.csv": ["node,rank", "NA,1", '"a,""b""","2e0"', *invalid_lines],
        "usual2.csv": ['rank,"node",rank', "5, d\\,x", "6,NA,"],
        "bare.csv": ["node,7", "node,7"],
        "capitals.csv": ["Node,Rank", "a,1"],
        "empty.csv": ["node,rank"],
        "old.csv.bak": ["a,1"],
    }
    parsed_df = rank_files.parse_rank_lines(create_lines_df(spark, files, "path"))
    assert collect_by_key(rank_files.validate_rank_files(parsed_df)) == {
        "usual1.csv": ("header", 2, 5),
        "usual2.csv": ("header", 2, 0),
        "bare.csv": ("headerless", 2, 0),
        "capitals.csv": ("rejected", 0, 2),
        "empty.csv": ("header", 0, 0),
    }
    ranks_df = rank_files.get_valid_rank_rows(parsed_df)
    assert rows_of(rank_stats.compute_mean_ranks(ranks_df)) == [
        ("bare", "node", 7.0, 2, 1),
        ("usual", " d\\", 5.0, 1, 1),
        ("usual", "NA", 3.5, 2, 2),
        ("usual", 'a,"b"', 2.0, 1, 1),
    ]
    assert rows_of(rank_stats.compute_run_agreement(ranks_df)) == [
        ("usual", 2, 3, 1, 1, 5.0)
    ]


def make_launch_row(
    launch_id,
    output_path="out",
    strategy="df",
    workers=2,
    machine="small",
    start=0,
    minutes=90,
):
    started_at = datetime(2025, 3, 1, start, tzinfo=UTC)
    stopped_at = None if minutes is None else started_at + timedelta(minutes=minutes)
    return (
        launch_id,
        output_path,
        strategy,
        workers,
        machine,
        "large",
        "here",
        started_at,
        stopped_at,
    )


def test_cost_is_null_when_inputs_are_missing_or_invalid(spark):
    prices = [
        ("small", "here", 2, 0.1, 0.01),
        ("large", "here", 8, 1.0, 0.01),
        ("rare", "there", 1, 1.0, 1.0),
    ]
    launches = [
        make_launch_row(1),
        make_launch_row(2, workers=0),
        make_launch_row(3, workers=0, machine="rare"),
        make_launch_row(4, workers=-1),
        make_launch_row(5, minutes=-1),
        make_launch_row(6, minutes=None),
    ]
    launches_df = table(spark, launches, SCHEMAS["cluster_launches"])
    costs_df = clusters.compute_cluster_cost(
        launches_df, table(spark, prices, SCHEMAS["machine_prices"])
    )
    assert collect_by_key(costs_df) == {
        1: pytest.approx((1.5, 18, 1.98)),
        2: pytest.approx((1.5, 12, 1.62)),
        3: (1.5, None, None),
        4: (1.5, None, None),
        5: (None, None, None),
        6: (None, None, None),
    }


def test_scaling_uses_latest_launch(spark, as_if_huge):
    seconds_by_output = {"a": 100, "b": 40, "c": 80, "d": 1}
    files = {
        f"{output}{run_index}.json": {
            "input_path": "in",
            "output_path": output,
            "total_time_seconds": time,
        }
        for output, time in seconds_by_output.items()
        for run_index in range(3)
    }
    launches = [
        make_launch_row(1, "a"),
        make_launch_row(2, "b", workers=8, start=5),
        make_launch_row(3, "b", workers=3),
        make_launch_row(4, "c", "rdd", workers=8),
        make_launch_row(5, "d"),
        make_launch_row(6, "d", workers=None),
    ]
    launches_df = table(spark, launches, SCHEMAS["cluster_launches"])
    assert rows_of(
        clusters.compute_cluster_scaling(parse_valid_runs(spark, files), launches_df)
    ) == [
        ("in", "df", 2, 3, 100.0, 1.0, 1.0, 1.0),
        ("in", "df", 8, 3, 40.0, 2.5, 0.625, 1.0),
        ("in", "rdd", 8, 3, 80.0, 1.0, 1.0, 2.0),
    ]
