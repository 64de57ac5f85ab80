"""Streaming jobs over dump lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.streaming import DataStreamReader

from linkloom.functions.triples import LINK_PREDICATE
from linkloom.operators.sampling import SAMPLE_RATE, SHARDS, sample_lines
from linkloom.operators.triples import classify_lines, line_count_aggregates
from linkloom.sources.batches import BatchFolders
from linkloom.sources.filesystem import FILE_URL_COLUMN, decode_file_url
from linkloom.sources.tables import SCHEMAS
from linkloom.streaming.base import (
    FileFeed,
    StreamJob,
    is_new_in_batch,
    with_arrival_time,
)


class EdgeExtractionJob(StreamJob):
    """Appends deduplicated edges from the input lines to ``edges/`` and line counts to ``counts/``.

    Previously seen edges are kept in the state store, so a batch never reads the output table.
    Each task holds its partition of a batch's edges in memory, so batch size is capped regardless
    of the backlog.
    """

    input_schema = "value string"
    batch_bytes_per_partition = 16 << 20
    single_pass = True
    # Tracking the state row count would cost an extra RocksDB lookup per edge, only for metrics.
    session_settings = {
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
    }

    def __init__(
        self, spark: SparkSession, output_path: str, predicate: str = LINK_PREDICATE
    ):
        super().__init__(spark, output_path)
        self._predicate = predicate
        self._edges = BatchFolders(
            spark, f"{output_path}/edges", "src string, dst string"
        )
        schema = "total_lines bigint, parsed_lines bigint, wikilink_lines bigint"
        self._counts = BatchFolders(spark, f"{output_path}/counts", schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Count lines per edge and per (batch, outcome) in one aggregation using grouping sets."""
        lines = with_arrival_time(classify_lines(stream_df, self._predicate))
        lines = lines.withColumn("batch", col("arrived"))
        edge_keys = ["src", "dst"]
        batch_keys = ["batch", "outcome"]
        grouped = lines.groupingSets([edge_keys, batch_keys], *edge_keys, *batch_keys)
        return grouped.agg(count("*").alias("mentions"), is_new_in_batch())

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write new edges and collect line counts in one pass, which also commits the state."""

        def select_new_edges(df: DataFrame) -> DataFrame:
            return df.where("src IS NOT NULL AND is_new").select("src", "dst")

        # Null out mentions on edge rows, because the outcome rows already count them.
        aggregates = batch_df.withColumn(
            "mentions", when(col("outcome").isNotNull(), col("mentions"))
        )
        counts = self._edges.write_measured(
            batch_id, aggregates, select_new_edges, line_count_aggregates()
        )
        self._counts.write_counts(batch_id, counts)

    def result(self) -> DataFrame:
        return self._edges.read().drop("batch")

    def batch_counts(self) -> DataFrame:
        """Return the counts of total, parsed and link-predicate lines per ``batch``."""
        return self._counts.read()


class ShardSamplingJob(StreamJob):
    """Samples a feed with one statement per line and appends the sample to ``shards/shard=N``.

    Shards are plain text that the ranking job can read; the ``lines/`` table also records each
    line's source. Lines arrive in any order, so those that do not start with ``<`` have no known
    subject. They are dropped and counted. For a ``text`` feed, ``pos`` is null.
    """

    input_schema = SCHEMAS["dump_lines"]
    single_pass = True

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        rate: float = SAMPLE_RATE,
        shards: int = SHARDS,
    ):
        super().__init__(spark, output_path)
        self._rate, self._shards = rate, shards
        self._lines = BatchFolders(
            spark, f"{output_path}/lines", f"{self.input_schema}, shard int"
        )
        self._counts = BatchFolders(
            spark, f"{output_path}/counts", "lines bigint, left_out bigint"
        )

    def read(self, reader: DataStreamReader, feed: FileFeed) -> DataFrame:
        if feed.format != "text":
            return super().read(reader, feed)
        file = decode_file_url(FILE_URL_COLUMN)
        pos = lit(None).cast("bigint")
        return reader.text(feed.folder).select(
            file.alias("file"), pos.alias("pos"), "value"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Overwrite this batch's partition of each shard, then write counts to mark it complete."""
        if batch_id <= self._counts.last_number():
            return

        def sample_batch(lines: DataFrame) -> DataFrame:
            return sample_lines(lines, self._rate, self._shards, multiline=False).drop(
                "subject"
            )

        metrics = {
            "lines": count("*"),
            "left_out": count_if(~col("value").startswith("<")),
        }
        counts = self._lines.write_measured(batch_id, batch_df, sample_batch, metrics)
        writer = (
            self._lines.read([batch_id])
            .select("shard", "batch", "value")
            .write.mode("overwrite")
        )
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            "shard", "batch"
        )
        writer.text(f"{self.output_path}/shards")
        self._counts.write_counts(batch_id, counts)

    def result(self) -> DataFrame:
        committed_lines = self._lines.read().where(
            col("batch") <= self._counts.last_number()
        )
        return committed_lines.select("file", "pos", "shard", "value")

    def batch_counts(self) -> DataFrame:
        """Return counts per ``batch``: total ``lines`` and ``left_out`` (no leading ``<``)."""
        return self._counts.read()
