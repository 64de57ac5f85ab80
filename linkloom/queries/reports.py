"""Queries that compare ranking runs by their run records, rank output and cluster usage."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.errors import EmptyInputError
from linkloom.jobs.report import (
    load_rank_files,
    load_run_records,
    top_pages_job,
    write_report,
)
from linkloom.operators import clusters, rank_files, rank_stats, run_records, run_stats
from linkloom.plans.scratch import scratch_path
from linkloom.queries import sql_parts as sql
from linkloom.queries.inputs import (
    load_runs_for_stats,
    load_parsed_run_files,
    load_rank_rows,
    runs,
)
from linkloom.sources.tables import read_table


def list_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the run records and rank files in the results directory, grouped by configuration."""
    run_files, rank_lines = (
        read_table(spark, data_dir, name) for name in ("run_files", "rank_lines")
    )
    return run_records.list_result_files(
        run_files.select("path").union(rank_lines.select("path"))
    )


LIST_RESULT_FILES_SQL = rf"""
SELECT *, count(*) OVER (PARTITION BY kind, config) AS group_files
FROM (SELECT path, regexp_extract(path, '\.(json|csv)$', 1) AS kind,
             regexp_extract(path, '[^/]*$') AS source_file, {sql.CONFIG_EXPR} AS config
      FROM (SELECT path FROM run_files UNION SELECT path FROM rank_lines) WHERE kind <> '')"""


def read_run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid run records into a typed table; report and skip malformed or empty files."""
    run_files = read_table(spark, data_dir, "run_files")
    return load_run_records(run_files, scratch_path(spark, "records"))


READ_RUN_RECORDS_SQL = f"WITH {sql.RUNS_CTE} SELECT * FROM runs"


def audit_run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find run records that are unreadable, incomplete or inconsistent."""
    return run_records.audit_runs(load_parsed_run_files(spark, data_dir))


AUDIT_RUN_RECORDS_SQL = f"""WITH {sql.RUNS_CTE}
SELECT path, 'unreadable' AS problem FROM run_files ANTI JOIN runs USING (path)
WHERE ends_with(path, '.json')
UNION ALL SELECT path, 'missing_field' FROM runs
WHERE num_nodes IS NULL OR num_links IS NULL OR total_time_seconds IS NULL
   OR avg_iteration_time_seconds IS NULL OR iteration_times IS NULL
UNION ALL SELECT path, 'iteration_count' FROM runs WHERE len(iteration_times) <> num_iterations
UNION ALL SELECT path, 'mean_time' FROM runs
WHERE abs(avg_iteration_time_seconds - list_avg(iteration_times)) > 0.0105"""


def duplicate_run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicate run records that would be counted as separate measurements."""
    return run_records.find_duplicate_runs(load_parsed_run_files(spark, data_dir))


DUPLICATE_RUN_RECORDS_SQL = f"""WITH {sql.RUNS_CTE}
SELECT path, config, min(path) OVER same AS first_path, count(*) OVER same AS copies,
       count(DISTINCT config) OVER same AS configs
FROM runs JOIN run_texts USING (path) WINDOW same AS (PARTITION BY content) QUALIFY copies > 1"""


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize runs per configuration, with the mean and stddev of graph size and timings."""
    return run_stats.summarize_runs(load_runs_for_stats(spark, data_dir))


RUN_SUMMARY_SQL = f"WITH {sql.RUNS_CTE}, {sql.RUN_SUMMARY_CTE} SELECT * FROM summary"


def report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report with all comparison tables and return its per-configuration summary."""
    run_files, rank_lines = (
        read_table(spark, data_dir, name) for name in ("run_files", "rank_lines")
    )
    try:
        return write_report(run_files, rank_lines, scratch_path(spark, "report"))[
            "summary"
        ]
    except EmptyInputError:
        return run_summary(spark, data_dir).limit(0)


REPORT_JOB_SQL = RUN_SUMMARY_SQL


def format_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each configuration's summary as ``mean ± std`` text."""
    return run_stats.format_summary(run_summary(spark, data_dir))


_COUNT = "round({}::DECIMAL(38, 6), 0)::VARCHAR".format
_TIME = "round({}::DECIMAL(38, 6), 2)::VARCHAR".format
FORMAT_RUN_SUMMARY_SQL = f"""WITH {sql.RUNS_CTE}, {sql.RUN_SUMMARY_CTE}
SELECT config, runs, {_COUNT("nodes_mean")} || ' ± ' || {_COUNT("nodes_std")} AS nodes,
       {_COUNT("links_mean")} || ' ± ' || {_COUNT("links_std")} AS links,
       {_TIME("total_mean")} || ' ± ' || {_TIME("total_std")} AS total_time,
       {_TIME("iteration_mean")} || ' ± ' || {_TIME("iteration_std")} AS iteration_time,
       {_TIME("total_min")} AS min_time, {_TIME("total_max")} AS max_time
FROM summary"""


def compare_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare graph size and timings across configurations, in long format with error bars."""
    return run_stats.compare_metrics(load_runs_for_stats(spark, data_dir))


COMPARE_METRICS_SQL = f"WITH {sql.RUNS_CTE}" + " UNION ALL ".join(f"""
SELECT config, '{metric}' AS metric, avg(coalesce({metric}, 0)) AS mean,
       stddev_pop(coalesce({metric}, 0)) AS std
FROM measured_runs GROUP BY config""" for metric in run_stats.METRICS.values())


def iteration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-iteration timing statistics across the runs of each configuration."""
    return run_stats.compute_iteration_stats(runs(spark, data_dir))


ITERATION_STATS_SQL = f"""WITH {sql.RUNS_CTE}
SELECT config, iteration::INTEGER AS iteration, count(*) AS runs, avg(t) AS mean_seconds,
       min(t) AS min_seconds, max(t) AS max_seconds,
       quantile_cont(t, 0.25) AS q1, quantile_cont(t, 0.75) AS q3
FROM (SELECT config, unnest(iteration_times) AS t,
             generate_subscripts(iteration_times, 1) AS iteration FROM runs)
WHERE t IS NOT NULL GROUP BY ALL"""


def runtime_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of total runtime for each configuration."""
    return run_stats.compute_runtime_box_stats(runs(spark, data_dir))


RUNTIME_BOX_STATS_SQL = f"""WITH {sql.RUNS_CTE},
times AS (SELECT config, total_time_seconds AS value FROM runs) {sql.box_stats("times")}"""


def validate_rank_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each CSV file is a valid rank file and count its invalid rows."""
    rank_lines = read_table(spark, data_dir, "rank_lines")
    return rank_files.validate_rank_files(rank_files.parse_rank_lines(rank_lines))


VALIDATE_RANK_FILES_SQL = f"""WITH {sql.RANK_ROWS_CTE}
SELECT path, layout, count(*) FILTER (good) AS good_rows,
       count(*) - good_rows - if(layout = 'header', 1, 0) AS bad_rows
FROM judged_lines GROUP BY path, layout"""


def read_rank_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid rank rows into a typed table and report skipped files and lines."""
    rank_lines = read_table(spark, data_dir, "rank_lines")
    return load_rank_files(rank_lines, scratch_path(spark, "rankings"))[0]


READ_RANK_FILES_SQL = f"WITH {sql.RANK_ROWS_CTE} SELECT * FROM rank_rows"


def mean_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's mean rank across the runs of each configuration."""
    return rank_stats.compute_mean_ranks(load_rank_rows(spark, data_dir))


MEAN_RANK_SQL = f"""WITH {sql.RANK_ROWS_CTE}
SELECT config, node, avg(rank) AS rank, count(*) AS n, count(DISTINCT path) AS files
FROM rank_rows GROUP BY config, node"""


def report_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each configuration's top 20 pages by mean rank to the report and read them back."""
    rank_lines = read_table(spark, data_dir, "rank_lines")
    return top_pages_job(rank_lines, scratch_path(spark, "report"))


REPORT_TOP_PAGES_SQL = f"""
SELECT config,
       (row_number() OVER (PARTITION BY config ORDER BY {sql.RANK_DESC_ORDER}))::INTEGER AS position,
       node, rank
FROM ({MEAN_RANK_SQL}) QUALIFY position <= 20"""


def rank_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of each configuration's pooled ranks with 50 equal-width bins."""
    distribution = rank_stats.build_rank_distribution(load_rank_rows(spark, data_dir))
    return distribution.histogram(rank_stats.HISTOGRAM_BINS)


RANK_HISTOGRAM_SQL = f"""WITH {sql.RANK_ROWS_CTE},
spans AS (
    SELECT config, min(rank) = max(rank) AS flat, min(rank) - if(flat, 0.5, 0) AS low,
           max(rank) + if(flat, 0.5, 0) AS high
    FROM rank_rows GROUP BY config),
bins AS (
    SELECT *, low + (bin - 1) * ((high - low) / 50) AS lo,
           if(bin = 50, high, low + bin * ((high - low) / 50)) AS hi
    FROM (SELECT *, unnest(range(1, 51))::INTEGER AS bin FROM spans))
SELECT config, bin, lo, hi,
       count(*) FILTER (if(flat, bin = 26, rank >= lo AND (rank < hi OR bin = 50))) AS n
FROM bins JOIN rank_rows USING (config) GROUP BY config, bin, lo, hi"""


def rank_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of each configuration's pooled ranks at any data size."""
    return rank_stats.build_rank_distribution(
        load_rank_rows(spark, data_dir)
    ).box_stats()


RANK_BOX_STATS_SQL = f"""WITH {sql.RANK_ROWS_CTE},
pooled AS (SELECT config, rank AS value FROM rank_rows) {sql.box_stats("pooled")}"""


def rank_run_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each configuration's runs produced the same ranks, within tolerance."""
    return rank_stats.compute_run_agreement(load_rank_rows(spark, data_dir))


RANK_RUN_AGREEMENT_SQL = f"""WITH {sql.RANK_ROWS_CTE}
SELECT config, files, count(*) AS nodes, count(*) FILTER (found_in = files) AS nodes_in_all,
       count(*) FILTER (spread > 1e-9) AS nodes_differing, max(spread) AS max_spread
FROM (SELECT config, count(DISTINCT path) AS found_in, max(rank) - min(rank) AS spread
      FROM rank_rows GROUP BY config, node)
JOIN (SELECT config, count(DISTINCT path) AS files FROM rank_rows GROUP BY config) USING (config)
WHERE files > 1 GROUP BY config, files"""


def cluster_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ranking strategies across cluster sizes by mean runtime, speedup and efficiency."""
    launches = read_table(spark, data_dir, "cluster_launches")
    return clusters.compute_cluster_scaling(runs(spark, data_dir), launches)


CLUSTER_SCALING_SQL = f"""WITH {sql.RUNS_CTE},
launches AS (
    SELECT * FROM cluster_launches
    QUALIFY row_number()
        OVER (PARTITION BY output_path ORDER BY started_at DESC, launch_id DESC) = 1),
means AS (
    SELECT input_path, strategy, num_workers, count(*) AS runs,
           avg(total_time_seconds) AS mean_seconds
    FROM runs JOIN launches USING (output_path)
    WHERE input_path IS NOT NULL AND total_time_seconds > 0 AND strategy IS NOT NULL
      AND num_workers > 0
    GROUP BY ALL)
SELECT *, first(mean_seconds) OVER sizes / mean_seconds AS speedup,
       speedup * first(num_workers) OVER sizes / num_workers AS efficiency,
       mean_seconds / (SELECT mean_seconds FROM means d WHERE d.strategy = 'df'
                       AND d.input_path = m.input_path AND d.num_workers = m.num_workers)
           AS versus_df
FROM means m WINDOW sizes AS (PARTITION BY input_path, strategy ORDER BY num_workers)"""


def cluster_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of each cluster launch from its uptime, machine prices and per-vCPU fee."""
    launches = read_table(spark, data_dir, "cluster_launches")
    return clusters.compute_cluster_cost(
        launches, read_table(spark, data_dir, "machine_prices")
    )


CLUSTER_COST_SQL = """
WITH rates AS (SELECT *, price_per_hour + vcpus * fee_per_vcpu_hour AS rate FROM machine_prices)
SELECT launch_id,
       if(stopped_at >= started_at, (epoch_us(stopped_at) - epoch_us(started_at)) / 3.6e9, NULL)
           AS hours,
       if(num_workers >= 0, hours * (m.vcpus + num_workers * w.vcpus), NULL) AS vcpu_hours,
       if(num_workers >= 0, hours * (m.rate + num_workers * w.rate), NULL) AS cost
FROM cluster_launches c
LEFT JOIN rates m ON m.machine_type = master_type AND m.cloud_region = c.cloud_region
LEFT JOIN rates w ON w.machine_type = worker_type AND w.cloud_region = c.cloud_region"""
