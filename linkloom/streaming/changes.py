"""Streaming jobs over link changes. None uses a watermark, so late changes are never dropped."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from linkloom.functions.numbers import utc_floor
from linkloom.jobs.changes import LinkTable
from linkloom.operators.changes import is_valid_change
from linkloom.operators.pagerank import find_top_ranked_pages
from linkloom.plans.ordering import take_top_k_per_group
from linkloom.sources.batches import BatchFolders, UpsertTable
from linkloom.sources.tables import SCHEMAS
from linkloom.streaming.base import StreamJob, deduplicate_stream

LATENESS_THRESHOLD = timedelta(minutes=10)
TREND_WINDOW = "24 hours"
TREND_SLIDE = "6 hours"


class LinkUpsertJob(StreamJob):
    """Upserts the latest state of every edited link, including removals, into a ``LinkTable``."""

    input_schema = SCHEMAS["link_changes"]

    def __init__(self, spark: SparkSession, output_path: str):
        super().__init__(spark, output_path)
        self.table = LinkTable(spark, output_path)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_df)

    def result(self) -> DataFrame:
        return self.table.states()


class LinkActivityJob(StreamJob):
    """Counts adds, removes, edited pages and late changes per UTC hour of event time."""

    input_schema = SCHEMAS["link_changes"]

    def __init__(self, spark: SparkSession, output_path: str):
        super().__init__(spark, output_path)
        schema = "hour_start timestamp, adds bigint, removes bigint, pages bigint, late bigint"
        self._hours = UpsertTable(spark, f"{output_path}/hours", schema, ["hour_start"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Explode each change into a change row and a page row, then deduplicate per hour.

        Streaming does not support distinct counts, and this avoids collecting pages into one row.
        """
        is_change = col("is_change")
        exploded_flag = explode(lit([True, False]))
        delay_micros = unix_micros("logged_at") - unix_micros("changed_at")
        is_late = delay_micros > LATENESS_THRESHOLD // timedelta(microseconds=1)
        change = struct("change_id", "op", is_late.alias("is_late"))
        exploded_df = stream_df.where(is_valid_change()).withColumn(
            "is_change", exploded_flag
        )
        return deduplicate_stream(
            exploded_df.select(
                utc_floor("changed_at", timedelta(hours=1)).alias("hour_start"),
                when(is_change, change).alias("change"),
                when(~is_change, col("src")).alias("page"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        deltas = batch_df.groupBy("hour_start").agg(
            count_if(col("change.op") == "add").alias("adds"),
            count_if(col("change.op") == "remove").alias("removes"),
            count("page").alias("pages"),
            count_if("change.is_late").alias("late"),
        )
        self._hours.upsert(
            _add_stored_counts(self._hours.read(), deltas, ["hour_start"]), batch_id
        )

    def result(self) -> DataFrame:
        return self._hours.read()


class TrendingTargetsJob(StreamJob):
    """Maintains the top ``k`` pages per sliding window by in-link gain (adds minus removes).

    A removal can drop a page from the top ``k``, so all gains are stored and the rankings are
    recomputed from them for every window in the time range that a batch affects.
    """

    input_schema = SCHEMAS["link_changes"]

    def __init__(self, spark: SparkSession, output_path: str, k: int = 10):
        super().__init__(spark, output_path)
        self._k = k
        gains_schema = "window_start timestamp, dst string, gain bigint"
        rankings_schema = "window_start timestamp, top array<struct<position int, dst string, gain bigint>>"
        self._gains = UpsertTable(
            spark, f"{output_path}/gains", gains_schema, ["window_start", "dst"]
        )
        self._lists = UpsertTable(
            spark, f"{output_path}/windows", rankings_schema, ["window_start"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream_df.where(is_valid_change()).drop("src", "logged_at")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        deltas = (
            batch_df.groupBy(window("changed_at", TREND_WINDOW, TREND_SLIDE), "dst")
            .agg(expr("sum(IF(op = 'add', 1, -1)) AS gain"))
            .selectExpr("window.start AS window_start", "dst", "gain")
        )
        start_micros = unix_micros("window_start")
        bounds = deltas.agg(F.min(start_micros), F.max(start_micros)).first()
        in_range = col("window_start").between(
            *(timestamp_micros(lit(bound)) for bound in bounds)
        )
        gains = _add_stored_counts(
            self._gains.read().where(in_range), deltas, ["window_start", "dst"]
        )
        self._gains.upsert(gains.sortWithinPartitions("window_start"), batch_id)

        order = [desc("gain"), "dst"]
        top_k = take_top_k_per_group(
            self._gains.read().where(in_range), ["window_start"], order, self._k
        )
        entry = when(col("gain") > 0, struct("position", "dst", "gain"))
        rankings = top_k.groupBy("window_start").agg(
            sort_array(collect_list(entry)).alias("top")
        )
        self._lists.upsert(rankings, batch_id)

    def result(self) -> DataFrame:
        return self._lists.read().select("window_start", inline("top"))


class RankRefreshJob(StreamJob):
    """Merges each batch into a stored graph, runs PageRank and publishes a top-``k`` snapshot.

    Every snapshot is computed from scratch, so it does not depend on batch boundaries.
    ``edges`` is the initial graph and is only stored on the first run.
    """

    input_schema = SCHEMAS["link_changes"]

    def __init__(
        self, spark: SparkSession, output_path: str, edges: DataFrame, k: int = 100
    ):
        super().__init__(spark, output_path)
        self._k = k
        schema = "position int, node string, rank double"
        self._publications = BatchFolders(spark, f"{output_path}/top", schema)
        self.table = LinkTable(spark, output_path)
        self.table.start_from(edges)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_df)
        self._publications.write(
            batch_id, find_top_ranked_pages(self.table.edges(), self._k)
        )

    def result(self) -> DataFrame:
        return self._publications.read_last()


def _add_stored_counts(
    stored: DataFrame, deltas: DataFrame, keys: list[str]
) -> DataFrame:
    """Return updated totals for the keys in ``deltas`` by adding their ``stored`` counts."""
    count_cols = [name for name in deltas.columns if name not in keys]
    previous_counts = stored.select(*keys, struct(*count_cols).alias("earlier"))
    totals = (
        expr(f"{name} + coalesce(earlier.{name}, 0) AS {name}") for name in count_cols
    )
    return deltas.join(previous_counts, keys, "left").select(*keys, *totals)
