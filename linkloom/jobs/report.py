"""Report job: aggregate run records and rank files into tables that compare configurations."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from linkloom.errors import EmptyInputError
from linkloom.functions.paths import ConfigRule, result_group, run_group
from linkloom.operators import rank_files, rank_stats, run_records, run_stats
from linkloom.plans.parallel import run_concurrently
from linkloom.plans.scratch import materialize, run_with_metrics
from linkloom.sources.results import read_results
from linkloom.sources.tables import overwrite_table

Tables = dict[str, DataFrame]

log = logging.getLogger(__name__)


def report_job(
    spark: SparkSession,
    results_path: str,
    output_path: str,
    config: ConfigRule = result_group,
) -> Tables:
    """Read run records and rank files recursively from ``results_path`` and write the report."""
    files, lines, rank_paths = read_results(spark, results_path)
    return write_report(files, lines, output_path, config, rank_paths)


def write_report(
    files: DataFrame,
    lines: DataFrame,
    output_path: str,
    config: ConfigRule = run_group,
    rank_paths: DataFrame | None = None,
) -> Tables:
    """Write all comparison tables for record ``files`` and rank ``lines``; return them by name.

    Invalid files and empty files in ``rank_paths`` are listed and skipped. If there are no valid
    runs, ``EmptyInputError`` is raised and nothing is written. Rank files are optional; without
    them the rank tables are empty.
    """
    records, valid_count = _parse_records(files, config)
    if not valid_count:
        raise EmptyInputError("valid runs", "none of the JSON files holds a run record")
    run_tables, rank_tables = run_concurrently(
        files.sparkSession,
        lambda: _report_runs(records, output_path),
        lambda: _report_ranks(lines, output_path, config, rank_paths),
    )
    return run_tables | rank_tables


def report_overview(report: Tables, config: ConfigRule = result_group) -> DataFrame:
    """Summarize a report with file counts and key metrics per file ``kind`` and ``config``."""
    config_col = config(col("path")).alias("config")
    stat_cols = [
        "nodes_mean",
        "links_mean",
        "total_mean",
        "total_std",
        "iteration_mean",
    ]
    run_overview = (
        report["skipped_records"]
        .groupBy(config_col)
        .agg(count("*").alias("skipped"))
        .join(report["summary"], "config", "full")
        .fillna(0, ["runs", "skipped"])
        .selectExpr(
            "'json' AS kind", "config", "runs + skipped AS files", "skipped", *stat_cols
        )
    )
    is_skipped = col("layout").isin(rank_files.LAYOUT_REJECTED, rank_files.LAYOUT_EMPTY)
    top = report["top_pages"].where("position = 1")
    medians = report["rank_box_stats"].selectExpr("config", "median AS rank_median")
    rank_overview = (
        report["rank_files"]
        .groupBy(lit("csv").alias("kind"), config_col)
        .agg(
            count("*").alias("files"),
            count_if(is_skipped).alias("skipped"),
            F.sum("good_rows").alias("rank_rows"),
        )
        .join(medians, "config", "left")
        .join(
            top.selectExpr("config", "node AS top_node", "rank AS top_rank"),
            "config",
            "left",
        )
    )
    return run_overview.unionByName(rank_overview, allowMissingColumns=True)


def top_pages_job(
    lines: DataFrame, output_path: str, config: ConfigRule = run_group
) -> DataFrame:
    """Write only the ``top_pages`` and ``rank_files`` tables, and return ``top_pages``."""
    ranks, _ = load_rank_files(lines, output_path, config)
    return overwrite_table(rank_stats.top_pages(ranks), f"{output_path}/top_pages")


def load_run_records(
    files: DataFrame, output_path: str, config: ConfigRule = run_group
) -> DataFrame:
    """Parse ``files`` into typed run records and list invalid files in ``skipped_records``."""
    records, _ = _parse_records(files, config)
    overwrite_table(
        run_records.get_skipped_run_files(records), f"{output_path}/skipped_records"
    )
    return run_records.get_valid_runs(records)


def load_rank_files(
    lines: DataFrame,
    output_path: str,
    config: ConfigRule = run_group,
    paths: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write per-file validation results to ``rank_files``; return all valid rows and that table."""
    metrics = {"skipped": expr("count_if(NOT is_good AND NOT is_header)")}
    parsed, counts = run_with_metrics(
        rank_files.parse_rank_lines(lines, config), materialize, metrics
    )
    matched_paths = (
        None if paths is None else paths.where(config(col("path")).isNotNull())
    )
    validation_results = rank_files.validate_rank_files(parsed, matched_paths)
    files = overwrite_table(validation_results, f"{output_path}/rank_files")
    log.info("%d unusable rank lines skipped; see rank_files", counts["skipped"])
    return rank_files.get_valid_rank_rows(parsed), files


def _parse_records(files: DataFrame, config: ConfigRule) -> tuple[DataFrame, int]:
    records, counts = run_with_metrics(
        run_records.parse_run_files(files, config).drop("content"),
        materialize,
        {"valid": count_if("is_run"), "broken": count_if(~col("is_run"))},
    )
    log.info(
        "%d runs read, %d broken; see skipped_records",
        counts["valid"],
        counts["broken"],
    )
    return records, counts["valid"]


def _report_runs(records: DataFrame, output_path: str) -> Tables:
    runs = run_records.get_runs_for_stats(records)
    return _write_tables(
        runs.sparkSession,
        output_path,
        summary=lambda: run_stats.summarize_runs(runs),
        summary_text=lambda: run_stats.format_summary(run_stats.summarize_runs(runs)),
        runtime_box_stats=lambda: run_stats.compute_runtime_box_stats(runs),
        iteration_stats=lambda: run_stats.compute_iteration_stats(runs),
        metric_comparison=lambda: run_stats.compare_metrics(runs),
        skipped_records=lambda: run_records.get_skipped_run_files(records),
    )


def _report_ranks(
    lines: DataFrame, output_path: str, config: ConfigRule, paths: DataFrame | None
) -> Tables:
    ranks, files = load_rank_files(lines, output_path, config, paths)
    distribution = rank_stats.build_rank_distribution(ranks)
    return {"rank_files": files} | _write_tables(
        ranks.sparkSession,
        output_path,
        top_pages=lambda: rank_stats.top_pages(ranks),
        rank_histogram=lambda: distribution.histogram(rank_stats.HISTOGRAM_BINS),
        rank_box_stats=distribution.box_stats,
    )


def _write_tables(
    spark: SparkSession, output_path: str, **tables: Callable[[], DataFrame]
) -> Tables:
    def write(name: str) -> DataFrame:
        return overwrite_table(tables[name](), f"{output_path}/{name}")

    return dict(
        zip(tables, run_concurrently(spark, *(partial(write, name) for name in tables)))
    )
