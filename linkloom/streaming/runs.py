"""Streaming jobs over run records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from linkloom.functions.paths import ConfigRule, run_group
from linkloom.operators.run_records import parse_run_files, get_valid_runs
from linkloom.operators.run_stats import summarize_runs
from linkloom.sources.batches import UpsertTable
from linkloom.sources.results import read_whole_json_files
from linkloom.sources.tables import SCHEMAS
from linkloom.streaming.base import FileFeed, StreamJob

_TIME_COLUMNS = ("total_mean", "total_std", "total_min", "total_max")


class RunSummaryJob(StreamJob):
    """Maintains run counts and total-time statistics per configuration, skipping invalid records.

    A ``json`` feed contains the raw record files; other formats contain ``path, content`` rows.
    """

    input_schema = SCHEMAS["run_files"]

    def __init__(
        self, spark: SparkSession, output_path: str, config: ConfigRule = run_group
    ):
        super().__init__(spark, output_path)
        self._config = config
        schema = "config string, runs bigint, " + ", ".join(
            f"{c} double" for c in _TIME_COLUMNS
        )
        self._summary = UpsertTable(spark, f"{output_path}/summary", schema, ["config"])

    def read(self, reader: DataStreamReader, feed: FileFeed) -> DataFrame:
        if feed.format == "json":
            return read_whole_json_files(reader, feed.folder)
        return super().read(reader, feed)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        summary = summarize_runs(
            get_valid_runs(parse_run_files(stream_df, self._config))
        )
        return summary.select("config", "runs", *_TIME_COLUMNS)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._summary.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._summary.read()
