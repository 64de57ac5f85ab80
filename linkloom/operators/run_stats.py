"""Compare run metrics across configurations, using population standard deviations throughout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    lit,
    posexplode,
    stddev_pop,
)

from linkloom.functions.numbers import format_fixed_point
from linkloom.plans.distribution import Distribution

# Fields used to compare configurations, keyed by their column prefix in the summary.
METRICS = {
    "nodes": "num_nodes",
    "links": "num_links",
    "total": "total_time_seconds",
    "iteration": "avg_iteration_time_seconds",
}


def summarize_runs(runs: DataFrame) -> DataFrame:
    """Compute run count, each metric's mean and stddev, and min/max total time per ``config``.

    Nulls are ignored. The aggregates are mergeable, so ``runs`` can be a streaming DataFrame.
    """
    metric_aggs = (
        agg_func(col(field).cast("double")).alias(f"{name}_{suffix}")
        for name, field in METRICS.items()
        for suffix, agg_func in (("mean", avg), ("std", stddev_pop))
    )
    return runs.groupBy("config").agg(
        count("*").alias("runs"),
        *metric_aggs,
        F.min(METRICS["total"]).alias("total_min"),
        F.max(METRICS["total"]).alias("total_max"),
    )


def format_summary(summary: DataFrame) -> DataFrame:
    """Format ``summarize_runs`` output as ``mean +/- std``: integer counts, two-decimal times."""

    def format_mean_std(metric: str, decimals: int) -> Column:
        mean, std = (
            format_fixed_point(col(f"{metric}_{suffix}"), decimals)
            for suffix in ("mean", "std")
        )
        return concat(mean, lit(" ± "), std)

    return summary.select(
        "config",
        "runs",
        format_mean_std("nodes", 0).alias("nodes"),
        format_mean_std("links", 0).alias("links"),
        format_mean_std("total", 2).alias("total_time"),
        format_mean_std("iteration", 2).alias("iteration_time"),
        format_fixed_point(col("total_min"), 2).alias("min_time"),
        format_fixed_point(col("total_max"), 2).alias("max_time"),
    )


def compare_metrics(runs: DataFrame) -> DataFrame:
    """Return ``config, metric, mean, std`` for bar charts with error bars, treating nulls as 0."""
    metric_cols = (coalesce(field, lit(0.0)).alias(field) for field in METRICS.values())
    return (
        runs.select("config", *metric_cols)
        .unpivot("config", None, "metric", "value")
        .groupBy("config", "metric")
        .agg(avg("value").alias("mean"), stddev_pop("value").alias("std"))
    )


def compute_iteration_stats(runs: DataFrame) -> DataFrame:
    """Compute timing stats per ``config`` and 1-based ``iteration`` over runs that include it."""
    keys = ["config", "iteration"]
    times = runs.select(
        "config", posexplode("iteration_times").alias("index", "seconds")
    )
    distribution = Distribution(
        times.withColumn("iteration", col("index") + 1), keys, "seconds"
    )
    renames = {
        "n": "runs",
        "mean": "mean_seconds",
        "least": "min_seconds",
        "greatest": "max_seconds",
    }
    quartiles = distribution.quantiles({"q1": 0.25, "q3": 0.75})
    return distribution.moments().withColumnsRenamed(renames).join(quartiles, keys)


def compute_runtime_box_stats(runs: DataFrame) -> DataFrame:
    """Compute box plot statistics of total runtime per ``config``."""
    return Distribution(runs, ["config"], METRICS["total"]).box_stats()
