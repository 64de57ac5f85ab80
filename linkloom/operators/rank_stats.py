"""Statistics on the pooled ``path, config, node, rank`` rows of repeated ranking runs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    percentile_approx,
)

from linkloom.functions.numbers import total
from linkloom.functions.ranks import rank_sort_keys
from linkloom.plans.distribution import Distribution
from linkloom.plans.ordering import take_top_k_per_group

TOP_PAGES = 20
HISTOGRAM_BINS = 50
RANK_TOLERANCE = 1e-9

# Accuracy for percentile_approx; the relative error in row position is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def pool_ranks(*dfs: DataFrame) -> DataFrame:
    """Union rank DataFrames, keeping duplicates so that repeated rows carry more weight."""
    aligned = (df.select("path", "config", "node", "rank") for df in dfs)
    return reduce(DataFrame.union, aligned)


def compute_mean_ranks(ranks: DataFrame) -> DataFrame:
    """Compute the mean rank, row count and file count per ``config`` and ``node``.

    A node missing from a file does not count as a zero in the mean.
    """
    return ranks.groupBy("config", "node").agg(
        avg("rank").alias("rank"),
        count("*").alias("n"),
        count_distinct("path").alias("files"),
    )


def top_pages(ranks: DataFrame, n: int = TOP_PAGES) -> DataFrame:
    """Return ``config, position, node, rank`` for each config's top ``n`` pages by mean rank."""
    mean_ranks = compute_mean_ranks(ranks).select("config", "node", "rank")
    top_pages = take_top_k_per_group(mean_ranks, ["config"], rank_sort_keys(), n)
    return top_pages.select("config", "position", "node", "rank")


def build_rank_distribution(ranks: DataFrame) -> Distribution:
    """Build each configuration's rank distribution for exact histograms and box plots."""
    return Distribution(ranks, ["config"], "rank")


def approx_rank_quantiles(ranks: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate percentiles as ``config, percent, n, rank``, in one pass with bounded sketches."""
    estimates = percentile_approx(
        "rank", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        ranks.groupBy("config")
        .agg(count("*").alias("n"), estimates.alias("rank"))
        .withColumn("percent", lit(list(percentiles)))
        .select("config", "n", inline(arrays_zip("percent", "rank")))
        .select("config", "percent", "n", "rank")
    )


def compute_run_agreement(ranks: DataFrame) -> DataFrame:
    """Measure page overlap and rank spread across files for each config with multiple files."""
    file_counts = (
        ranks.groupBy("config")
        .agg(count_distinct("path").alias("files"))
        .where("files > 1")
    )
    by_coverage = (
        ranks.groupBy("config", "node")
        .agg(
            count_distinct("path").alias("found_in"),
            expr("max(rank) - min(rank) AS spread"),
        )
        .groupBy("config", "found_in")
        .agg(
            count("*").alias("nodes"),
            count_if(col("spread") > RANK_TOLERANCE).alias("differing"),
            F.max("spread").alias("spread"),
        )
    )
    return (
        by_coverage.join(file_counts, "config")
        .groupBy("config", "files")
        .agg(
            F.sum("nodes").alias("nodes"),
            total("nodes", col("found_in") == col("files")).alias("nodes_in_all"),
            F.sum("differing").alias("nodes_differing"),
            F.max("spread").alias("max_spread"),
        )
    )
