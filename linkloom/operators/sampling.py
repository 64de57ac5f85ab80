"""Deterministic sampling and sharding by subject, keeping all or none of a subject's lines.

The same hash determines sample membership and shard. Each sample is a subset of every larger one.
At the default rate and shard count, each shard covers exactly one percent of the hash range.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    covar_pop,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    log,
    map_from_arrays,
    octet_length,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from linkloom.functions.evaluation import evaluate_once
from linkloom.functions.hashing import md5_bucket
from linkloom.functions.numbers import total
from linkloom.functions.ranks import (
    INITIAL_RANK,
    ITERATIONS,
    rank_sort_keys,
    apply_damping,
)
from linkloom.functions.triples import LINK_PREDICATE, subject_of
from linkloom.operators.graph import open_graph, receiver
from linkloom.operators.subjects import attach_explicit_subject, attach_subject
from linkloom.operators.triples import classify_lines, extract_links
from linkloom.plans.ordering import take_top_k_per_group
from linkloom.plans.scratch import ensure_checkpointed
from linkloom.plans.workspace import repeat

SAMPLE_RATE = 0.1
SHARDS = 10
PERCENT_BUCKETS = 100

_FULL_DUMP_SENTINEL = -1
_ZERO_SPREAD_TOLERANCE = 1e-12


def is_sampled(subject: Column, rate: float = SAMPLE_RATE) -> Column:
    """Return whether a subject is sampled. ``rate`` effectively rounds up to a whole percent."""
    if not 0 <= rate <= 1:
        raise ValueError(f"the sample rate must lie between 0 and 1, got {rate}")
    return md5_bucket(subject, PERCENT_BUCKETS) < rate * PERCENT_BUCKETS


def sample_by_subject(records: DataFrame, rate: float = SAMPLE_RATE) -> DataFrame:
    """Keep the lines whose ``subject`` is in the sample."""
    flagged = records.withColumn("_sampled", is_sampled(col("subject"), rate))
    return (
        flagged.withColumn("_sampled", evaluate_once(col("_sampled")))
        .where("_sampled")
        .drop("_sampled")
    )


def assign_shards(records: DataFrame, num_shards: int = SHARDS) -> DataFrame:
    """Add a ``shard`` column by hashing the subject, so a page's out-links are co-located."""
    return records.withColumn("shard", md5_bucket("subject", num_shards))


def sample_lines(
    lines: DataFrame,
    rate: float = SAMPLE_RATE,
    num_shards: int = SHARDS,
    multiline: bool = True,
) -> DataFrame:
    """Return the sampled lines of a dump with their ``subject`` and ``shard``.

    With ``multiline=False``, continuation lines are dropped and no shuffle is needed. Use this
    for streaming input or dumps with one statement per line.
    """
    if multiline:
        records = attach_subject(lines, partial(is_sampled, rate=rate)).drop(
            "record_pos"
        )
    else:
        records = sample_by_subject(attach_explicit_subject(lines), rate)
    return assign_shards(records, num_shards)


def compute_sample_stats(lines: DataFrame, rate: float = SAMPLE_RATE) -> DataFrame:
    """Return one row of line and subject counts for the full dump and the sample at ``rate``."""
    subjects = (
        attach_subject(lines)
        .groupBy("subject")
        .agg(count("*").alias("lines"))
        .withColumn("sampled", is_sampled(col("subject"), rate))
    )
    total_lines = lines.agg(count("*").alias("total_lines"))
    counts = subjects.unionByName(total_lines, allowMissingColumns=True).agg(
        total("total_lines").alias("total_lines"),
        count("subject").alias("subjects"),
        count_if("sampled").alias("sampled_subjects"),
        total("lines", col("sampled")).alias("sampled_lines"),
    )
    ratio = try_divide(col("sampled_subjects") * 100.0, "total_lines")
    return counts.withColumn("subjects_per_100_lines", ratio)


def compute_shard_sizes(records: DataFrame, num_shards: int = SHARDS) -> DataFrame:
    """Count lines, subjects, bytes and max lines per subject by shard, including empty shards."""
    sizes = (
        records.groupBy("shard", "subject")
        .agg(count("*").alias("lines"), F.sum(octet_length("value") + 1).alias("bytes"))
        .groupBy("shard")
        .agg(
            F.sum("lines").alias("lines"),
            count("*").alias("subjects"),
            F.sum("bytes").alias("bytes"),
            F.max("lines").alias("largest_subject_lines"),
        )
    )
    all_shards = records.sparkSession.range(num_shards).select(
        col("id").cast("int").alias("shard")
    )
    return all_shards.join(sizes, "shard", "left").fillna(0)


def sample_rate_sweep(
    lines: DataFrame, percents: Sequence[int], predicate: str = LINK_PREDICATE
) -> DataFrame:
    """Count the subjects, lines, edges and nodes in the sample at each of ``percents``.

    Samples are nested, so one pass is enough: each item is counted in the lowest hash bucket it
    appears in, and a sample's size is the sum over the buckets below its percentage.
    """

    def make_item(kind: str, first_key: str, second_key: Column) -> Column:
        return struct(
            lit(kind).alias("kind"), col(first_key).alias("a"), second_key.alias("b")
        )

    def aggregate_sample_size(percent: int) -> Column:
        def sum_in_sample(kind: str, count_col: str) -> Column:
            return total(count_col, (col("kind") == kind) & (col("bucket") < percent))

        return struct(
            lit(percent).alias("percent"),
            sum_in_sample("subject", "items").alias("subjects"),
            sum_in_sample("subject", "mentions").alias("lines"),
            sum_in_sample("edge", "items").alias("num_links"),
            sum_in_sample("node", "items").alias("num_nodes"),
        )

    items = array(
        make_item("subject", "subject", lit("")),
        make_item("edge", "src", col("dst")),
        make_item("node", "src", lit("")),
        make_item("node", "dst", lit("")),
    )
    return (
        classify_lines(_with_bucket(lines), predicate)
        .select("bucket", inline(items))
        .where(col("a").isNotNull())
        .groupBy("kind", "a", "b")
        .agg(F.min("bucket").alias("bucket"), count("*").alias("mentions"))
        .withColumn("items", lit(1))
        .agg(array(*map(aggregate_sample_size, percents)).alias("sizes"))
        .select(inline("sizes"))
    )


def sample_rank_fidelity(
    lines: DataFrame,
    percents: Sequence[int],
    predicate: str = LINK_PREDICATE,
    top_k: int = 100,
) -> DataFrame:
    """Compare each sample's PageRank results with those of the full dump.

    For each ``percent``, return the sample's node count, the overlap of the two ``top_k`` lists,
    and the Pearson ``correlation`` of the log ranks, which is null if either side is constant.
    """
    percent_col = explode(lit(list(percents))).alias("percent")
    bucket_limits = {_FULL_DUMP_SENTINEL: PERCENT_BUCKETS + 1} | {
        p: min(p, PERCENT_BUCKETS) for p in percents
    }
    rank_arrays = _rank_samples(
        _extract_bucketed_edges(lines, predicate), list(bucket_limits.values())
    )
    ranks = rank_arrays.select(
        "node",
        col("ranks")[0].alias("whole_rank"),
        explode(map_from_arrays(lit(list(bucket_limits)), "ranks")).alias(
            "percent", "rank"
        ),
    ).dropna(subset="rank")
    is_full_dump = col("percent") == _FULL_DUMP_SENTINEL
    x, y = log("rank"), log("whole_rank")
    has_variance = least(stddev_pop(x), stddev_pop(y)) > _ZERO_SPREAD_TOLERANCE
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    correlations = (
        ranks.where(~is_full_dump)
        .groupBy("percent")
        .agg(
            count("*").alias("nodes"), when(has_variance, pearson).alias("correlation")
        )
    )
    top_nodes = take_top_k_per_group(ranks, ["percent"], rank_sort_keys(), top_k)
    overlap = top_nodes.where(~is_full_dump).join(
        top_nodes.where(is_full_dump).select("node"), "node"
    )
    overlap_counts = overlap.groupBy("percent").agg(
        count("*").cast("int").alias("shared")
    )
    return (
        lines.sparkSession.range(1)
        .select(percent_col)
        .join(correlations, "percent", "left")
        .join(overlap_counts, "percent", "left")
        .fillna(0, ["nodes", "shared"])
        .select(
            "percent", "nodes", col("shared").alias(f"top{top_k}_shared"), "correlation"
        )
    )


def _extract_bucketed_edges(lines: DataFrame, predicate: str) -> DataFrame:
    """Return each edge with its lowest subject ``bucket``, or ``PERCENT_BUCKETS`` if it has none.

    Lines with an explicit subject can be processed independently, so only the subject terms and
    continuation lines need to be sorted.
    """
    value = col("value")
    starts_record = value.startswith("<")
    subject = subject_of(value)
    trimmed_value = when(starts_record, concat(lit("<"), subject, lit(">"))).otherwise(
        value
    )
    continuation_lines = _with_bucket(lines.withColumn("value", trimmed_value)).where(
        ~starts_record
    )
    bucket = when(col("subject") != "", md5_bucket("subject", PERCENT_BUCKETS))
    bucketed_lines = lines.withColumn("subject", evaluate_once(subject)).withColumn(
        "bucket", bucket
    )
    combined = bucketed_lines.select("value", "bucket").union(
        continuation_lines.select("value", "bucket")
    )
    min_bucket = coalesce(F.min("bucket"), lit(PERCENT_BUCKETS)).alias("bucket")
    return extract_links(combined, predicate).groupBy("src", "dst").agg(min_bucket)


def _rank_samples(edges: DataFrame, bucket_limits: Sequence[int]) -> DataFrame:
    """Compute PageRank over the edges with ``bucket`` below each limit, returning ``node, ranks``.

    A rank is null if the node is not in that sample. The samples are nested, so they share one
    graph, and each message carries the contributions for all samples.
    """
    rank_cols = [f"rank_{i}" for i in range(len(bucket_limits))]
    in_sample = {
        name: col("bucket") < limit for name, limit in zip(rank_cols, bucket_limits)
    }
    degree_aggs = [
        count_if(in_sample[name]).alias(f"{name}_links") for name in rank_cols
    ]
    contributions = [
        try_divide(name, f"{name}_links").alias(name) for name in rank_cols
    ]
    contribution_sums = [
        F.sum(when(in_sample[name], col(name))).alias(name) for name in rank_cols
    ]
    rank_updates = {
        name: when(
            isnotnull(name) | (col(f"{name}_links") > 0), apply_damping(col(name))
        )
        for name in rank_cols
    }
    with open_graph(edges, "bucket") as graph:
        arcs = graph.forward
        ids = graph.nodes.select("id")
        out_degrees = (
            arcs.send_in_place(ids).groupBy(col("src").alias("id")).agg(*degree_aggs)
        )
        nodes = graph.workspace.keep(ids.join(out_degrees, "id", "left"))

        def update_ranks(state: DataFrame) -> DataFrame:
            senders = (ensure_checkpointed(state) if arcs.hubs else state).select(
                "id", *contributions
            )
            received = (
                arcs.send_in_place(senders).groupBy(receiver()).agg(*contribution_sums)
            )
            return nodes.join(received, "id", "left").withColumns(rank_updates)

        initial_state = nodes.withColumns(dict.fromkeys(rank_cols, lit(INITIAL_RANK)))
        return graph.publish(
            repeat(update_ranks, initial_state, ITERATIONS),
            array(*rank_cols).alias("ranks"),
        )


def _with_bucket(lines: DataFrame) -> DataFrame:
    return attach_subject(lines).withColumn(
        "bucket", md5_bucket("subject", PERCENT_BUCKETS)
    )
