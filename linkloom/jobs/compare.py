"""Run both ranking strategies on one dump to compare their cost and verify matching results."""

import logging
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, size

from linkloom.jobs.rank import (
    RANKS_DIR,
    RUN_RECORD_FILE,
    TOP_RANKS_DIR,
    RankOptions,
    rank_job,
)
from linkloom.operators.pagerank import top_k
from linkloom.plans.metering import ResourceUsage, metered
from linkloom.sources.dumps import Dump
from linkloom.sources.rankings import read_written_ranks
from linkloom.sources.results import read_run_record
from linkloom.sources.tables import overwrite_table

RANK_TOLERANCE = 1e-9

log = logging.getLogger(__name__)


def build_strategy_options(options: RankOptions) -> dict[str, RankOptions]:
    """Return a copy of ``options`` for each ranking strategy, keyed by strategy name."""
    return {
        "planned": replace(options, copartitioned=False),
        "copartitioned": replace(options, copartitioned=True),
    }


def compare_strategies_job(
    spark: SparkSession,
    dump: Dump,
    output_path: str,
    options: RankOptions = RankOptions(),
) -> DataFrame:
    """Run the ranking job end to end for each strategy, writing to a subdirectory named after it.

    Overwrites and returns the ``comparison`` table, with one row per ``strategy``: graph size,
    rank summary, timings, stage count, shuffle bytes and mismatch count (``nodes_differing``).
    """
    usages = {}
    for strategy, strategy_options in build_strategy_options(options).items():
        with metered(spark) as usages[strategy]:
            rank_job(spark, dump, f"{output_path}/{strategy}", strategy_options)
        log.info("%s took %s", strategy, usages[strategy])
    rankings = (
        read_written_ranks(spark, f"{output_path}/{name}/{RANKS_DIR}")
        for name in usages
    )
    mismatch_count = lit(find_rank_mismatches(*rankings).count()).cast("bigint")
    run_summaries = (_describe_run(spark, output_path, *run) for run in usages.items())
    comparison_df = reduce(DataFrame.union, run_summaries).withColumn(
        "nodes_differing", mismatch_count
    )
    return overwrite_table(comparison_df, f"{output_path}/comparison")


def find_rank_mismatches(
    left_df: DataFrame, right_df: DataFrame, tolerance: float = RANK_TOLERANCE
) -> DataFrame:
    """Return nodes missing from one side or differing by over ``tolerance`` of the larger rank."""
    joined_df = left_df.join(
        right_df.withColumnRenamed("rank", "other_rank"), "node", "full"
    )
    abs_diff = F.abs(col("rank") - col("other_rank"))
    max_rank = greatest("rank", "other_rank")
    return joined_df.where(abs_diff.isNull() | (abs_diff > tolerance * max_rank))


def _describe_run(
    spark: SparkSession, output_path: str, strategy: str, usage: ResourceUsage
) -> DataFrame:
    run_dir = f"{output_path}/{strategy}"
    rank_sum = (
        read_written_ranks(spark, f"{run_dir}/{RANKS_DIR}")
        .agg(F.sum("rank"))
        .first()[0]
    )
    top_row = top_k(read_written_ranks(spark, f"{run_dir}/{TOP_RANKS_DIR}"), 1).first()
    return read_run_record(spark, f"{run_dir}/{RUN_RECORD_FILE}").select(
        lit(strategy).alias("strategy"),
        "num_nodes",
        "num_links",
        size("iteration_times").alias("timed_iterations"),
        lit(rank_sum).alias("rank_sum"),
        lit(top_row.node).alias("top_node"),
        lit(top_row.rank).alias("top_rank"),
        "total_time_seconds",
        "avg_iteration_time_seconds",
        "iteration_times",
        lit(usage.stages).cast("int").alias("stages"),
        lit(usage.shuffled_bytes).cast("bigint").alias("shuffled_bytes"),
    )
