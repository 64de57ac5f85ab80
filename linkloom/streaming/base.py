"""Shared base for streaming jobs: a file source, checkpointing and idempotent writes."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from linkloom.session import create_isolated_session

# Late rows are never dropped, so state grows without bound; RocksDB keeps it off the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def with_arrival_time(df: DataFrame) -> DataFrame:
    """Add the current timestamp as ``arrived``. In a stream, it identifies the micro-batch."""
    return df.withColumn("arrived", current_timestamp())


def is_new_in_batch() -> Column:
    """Return an aggregate that is true if all rows of a group arrived in the current batch.

    Requires the ``arrived`` column added by ``with_arrival_time``.
    """
    return (F.min("arrived") == F.max("arrived")).alias("is_new")


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the batch where it first appears.

    Unlike ``dropDuplicates``, this combines any number of duplicates before the shuffle.
    """
    return (
        with_arrival_time(df)
        .groupBy(*df.columns)
        .agg(is_new_in_batch())
        .where("is_new")
        .drop("is_new")
    )


@dataclass(frozen=True)
class FileFeed:
    """Source and trigger settings for streaming a directory. Files must be complete on arrival.

    Without a trigger ``interval``, such as ``"1 minute"``, a run processes the available files
    and stops. ``state_partitions`` defaults to the session's shuffle partitions and cannot change
    after the first run.
    """

    folder: str
    format: str = "parquet"
    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under one output directory.

    Spark replays an unfinished batch with the same ID and rows, and every write is keyed by that
    batch ID, so a job can be stopped at any point without losing or duplicating data.
    """

    input_schema: ClassVar[str]
    # If set, limits each batch to this many bytes of input files per state partition.
    batch_bytes_per_partition: ClassVar[int | None] = None
    # If set, batches are not cached. In a stateful job, ``write_batch`` must then consume the
    # batch even on a replay.
    single_pass: ClassVar[bool] = False
    # Job-specific settings for the isolated session, applied on top of the shared ones.
    session_settings: ClassVar[dict[str, str]] = {}

    def __init__(self, spark: SparkSession, output_path: str):
        self.spark = spark
        self.output_path = output_path

    def read(self, reader: DataStreamReader, feed: FileFeed) -> DataFrame:
        """Read ``feed`` as a streaming DataFrame with ``input_schema``."""
        return reader.schema(self.input_schema).load(feed.folder, feed.format)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming plan. It runs in update mode, so aggregations emit changed rows."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one batch of transformed rows. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, feed: FileFeed) -> StreamingQuery:
        """Start the streaming query on ``feed``, resuming from the checkpoint if there is one."""
        settings = _STATE_STORE_SETTINGS | self.session_settings
        if feed.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(feed.state_partitions)
        session = create_isolated_session(self.spark, settings)
        reader = session.readStream
        if feed.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", feed.files_per_batch)
        elif bytes_per_partition := self.batch_bytes_per_partition:
            num_partitions = int(session.conf.get("spark.sql.shuffle.partitions"))
            reader = reader.option(
                "maxBytesPerTrigger", bytes_per_partition * num_partitions
            )
        stream_df = self.read(reader.option("recursiveFileLookup", True), feed)
        trigger = (
            {"processingTime": feed.interval}
            if feed.interval
            else {"availableNow": True}
        )
        return (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.output_path}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._on_batch)
            .start()
        )

    def run(self, feed: FileFeed) -> DataFrame:
        """Process ``feed`` until the query terminates, and return the result."""
        self.start(feed).awaitTermination()
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.single_pass:
            self.write_batch(batch_df, batch_id)
            return
        # The count forces a state store commit even if a replay has nothing left to write.
        batch_df.persist().count()
        try:
            self.write_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()
