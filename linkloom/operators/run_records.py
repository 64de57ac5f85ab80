"""Parse ``path, content`` rows into typed run records and run data quality checks on them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    isnull,
    lit,
    regexp_extract,
    sha2,
    size,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType

from linkloom.functions.evaluation import evaluate_once
from linkloom.functions.json_text import parse_json_fields, cast_variant
from linkloom.functions.paths import ConfigRule, file_name, run_group
from linkloom.plans.scratch import materialize
from linkloom.plans.skew import lookup_join
from linkloom.sources.results import RUN_RECORD_SCHEMA

REQUIRED_FIELDS = (
    "num_nodes",
    "num_links",
    "total_time_seconds",
    "avg_iteration_time_seconds",
    "iteration_times",
)

# Count fields used in summary statistics.
GRAPH_SIZES = ("num_nodes", "num_links")

# Iteration times and their mean are each rounded to 0.01, so they can differ by about that much.
MEAN_TIME_TOLERANCE = 0.0105


def list_result_files(paths: DataFrame) -> DataFrame:
    """List each ``.json`` and ``.csv`` path with its file type, name, config and group size."""
    files = (
        paths.select("path", regexp_extract("path", r"\.(json|csv)\z", 1).alias("kind"))
        .where(col("kind") != "")
        .distinct()
        .withColumns({"source_file": file_name("path"), "config": run_group("path")})
    )
    group_keys = ["kind", "config"]
    group_counts = files.groupBy(*group_keys).agg(count("*").alias("group_files"))
    return lookup_join(files, group_counts, group_keys).select(
        *files.columns, "group_files"
    )


def parse_run_files(files: DataFrame, config_rule: ConfigRule = run_group) -> DataFrame:
    """Parse each ``.json`` file, adding ``config``, ``is_run`` and ``RUN_RECORD_SCHEMA`` fields.

    A run is a single valid, non-empty JSON object. Missing or mistyped fields become null without
    affecting other fields. ``sizes`` holds the ``GRAPH_SIZES`` fields as doubles, accepting any
    JSON number. Files for which ``config_rule`` returns null are dropped.
    """
    json_fields = col("members")
    field_cols = (
        cast_variant(json_fields[f.name], f.dataType).alias(f.name)
        for f in RUN_RECORD_SCHEMA
    )
    size_cols = (
        cast_variant(json_fields[name], DoubleType()).alias(name)
        for name in GRAPH_SIZES
    )
    is_run = json_fields.isNotNull().alias("is_run")
    parsed = parse_json_fields(col("content"), RUN_RECORD_SCHEMA.names)
    return (
        files.withColumn("config", config_rule(col("path")))
        .where(col("path").endswith(".json") & col("config").isNotNull())
        .withColumn("members", evaluate_once(parsed))
        .select(
            "path",
            "config",
            "content",
            is_run,
            *field_cols,
            struct(*size_cols).alias("sizes")
        )
    )


def get_valid_runs(parsed_files: DataFrame) -> DataFrame:
    """Return ``path``, ``config`` and the record fields for each valid run."""
    return parsed_files.where("is_run").select(
        "path", "config", *RUN_RECORD_SCHEMA.names
    )


def get_runs_for_stats(parsed_files: DataFrame) -> DataFrame:
    """Return valid runs for statistics, also accepting graph sizes like ``3000.0`` or ``2e3``."""
    return get_valid_runs(
        parsed_files.withColumns({name: col("sizes")[name] for name in GRAPH_SIZES})
    )


def get_skipped_run_files(parsed_files: DataFrame) -> DataFrame:
    """Return the ``path`` of each malformed or empty run file."""
    return parsed_files.where("NOT is_run").select("path")


def find_duplicate_runs(parsed_files: DataFrame) -> DataFrame:
    """Find runs with identical file content, shuffling digests instead of the full text."""
    digest = sha2("content", 256).alias("digest")
    runs = materialize(parsed_files.where("is_run").select("path", "config", digest))
    duplicate_groups = (
        runs.groupBy("digest")
        .agg(
            F.min("path").alias("first_path"),
            count("*").alias("copies"),
            count_distinct("config").alias("configs"),
        )
        .where("copies > 1")
    )
    return lookup_join(runs, duplicate_groups, ["digest"]).drop("digest")


def audit_runs(parsed_files: DataFrame) -> DataFrame:
    """Return ``path, problem`` for unreadable, incomplete or internally inconsistent records."""
    iteration_times = array_compact("iteration_times")
    total_time = aggregate(iteration_times, lit(0.0), lambda acc, x: acc + x)
    mean_time = try_divide(total_time, size(iteration_times))
    checks = {
        "unreadable": ~col("is_run"),
        "missing_field": col("is_run") & greatest(*map(isnull, REQUIRED_FIELDS)),
        "iteration_count": array_size("iteration_times") != col("num_iterations"),
        "mean_time": F.abs(col("avg_iteration_time_seconds") - mean_time)
        > MEAN_TIME_TOLERANCE,
    }
    problems = array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )
    return parsed_files.select("path", explode(problems).alias("problem"))
