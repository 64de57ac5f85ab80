"""Cost and scaling metrics for the clusters that executed the runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    first,
    max_by,
    struct,
    unix_micros,
    when,
)

from linkloom.plans.scratch import materialize
from linkloom.plans.skew import lookup_join

BASELINE_STRATEGY = "df"

_MICROS_PER_HOUR = 3_600_000_000


def attach_launches(runs: DataFrame, launches: DataFrame) -> DataFrame:
    """Join each run to the strategy, worker count and worker type of its launch.

    If an ``output_path`` has several launches, use the latest, since that retry produced the run
    record. Runs with no launch, or whose launch has no workers, are dropped.
    """
    cluster = struct("strategy", "num_workers", "worker_type")
    latest_launches = (
        launches.groupBy("output_path")
        .agg(max_by(cluster, struct("started_at", "launch_id")).alias("cluster"))
        .select("output_path", "cluster.*")
        .where("num_workers > 0")
    )
    return lookup_join(
        materialize(runs.dropna(subset="output_path")), latest_launches, ["output_path"]
    )


def compute_cluster_scaling(runs: DataFrame, launches: DataFrame) -> DataFrame:
    """Compute mean runtime, speed-up, efficiency and ``versus_df`` per input, strategy and size.

    Speed-up is relative to the smallest cluster that ran the same input and strategy. Window
    partitions contain only aggregated rows: one per cluster size, or one per strategy.
    """
    timed_runs = runs.where("input_path IS NOT NULL AND total_time_seconds > 0").select(
        "path", "input_path", "output_path", "total_time_seconds"
    )
    mean_seconds = col("mean_seconds")
    num_workers = col("num_workers")
    size_window = Window.partitionBy("input_path", "strategy").orderBy(num_workers)
    speedup = first(mean_seconds).over(size_window) / mean_seconds
    baseline = F.max(when(col("strategy") == BASELINE_STRATEGY, mean_seconds))
    return (
        attach_launches(timed_runs, launches)
        .dropna(subset="strategy")
        .groupBy("input_path", "strategy", "num_workers")
        .agg(count("*").alias("runs"), avg("total_time_seconds").alias("mean_seconds"))
        .select(
            "*",
            speedup.alias("speedup"),
            (speedup * first(num_workers).over(size_window) / num_workers).alias(
                "efficiency"
            ),
            (
                mean_seconds
                / baseline.over(Window.partitionBy("input_path", num_workers))
            ).alias("versus_df"),
        )
    )


def compute_cluster_cost(launches: DataFrame, prices: DataFrame) -> DataFrame:
    """Return ``launch_id, hours, vcpu_hours, cost`` for each launch's master and workers.

    Cost is the machine price plus the per-vCPU fee. Metrics are null if the duration, worker count
    or price they depend on is missing or invalid.
    """
    rate = struct("vcpus", expr("price_per_hour + vcpus * fee_per_vcpu_hour AS hourly"))
    with_rates = launches
    for role in ("master", "worker"):
        join_keys = [f"{role}_type", "cloud_region"]
        rates = prices.select("machine_type", "cloud_region", rate).toDF(
            *join_keys, role
        )
        with_rates = lookup_join(with_rates, rates, join_keys, "left")

    duration_micros = unix_micros("stopped_at") - unix_micros("started_at")
    hours = when(duration_micros >= 0, duration_micros / _MICROS_PER_HOUR)
    num_workers = when(col("num_workers") >= 0, col("num_workers").cast("double"))
    return with_rates.select(
        "launch_id",
        hours.alias("hours"),
        (hours * (col("master.vcpus") + num_workers * col("worker.vcpus"))).alias(
            "vcpu_hours"
        ),
        (hours * (col("master.hourly") + num_workers * col("worker.hourly"))).alias(
            "cost"
        ),
    )
