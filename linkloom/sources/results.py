"""Readers and writers for results directories: JSON run records and CSV rankings at any depth."""

import re
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, regexp_replace
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from linkloom.sources.dumps import read_ordered_lines
from linkloom.sources.filesystem import (
    FILE_URL_COLUMN,
    list_input_files,
    decode_file_url,
)

# The fields of a run record, in the order in which they are written.
RUN_RECORD_SCHEMA = (
    StructType()
    .add("input_path", StringType())
    .add("output_path", StringType())
    .add("num_iterations", IntegerType())
    .add("num_nodes", LongType())
    .add("num_links", LongType())
    .add("total_lines", LongType())
    .add("parsed_lines", LongType())
    .add("wikilink_lines", LongType())
    .add("nodes_with_outlinks", LongType())
    .add("total_time_seconds", DoubleType())
    .add("avg_iteration_time_seconds", DoubleType())
    .add("iteration_times", ArrayType(DoubleType()))
    .add(
        "top_10",
        ArrayType(StructType().add("node", StringType()).add("rank", DoubleType())),
    )
)


def write_run_record(record: DataFrame, path: str) -> None:
    """Overwrite the directory ``path`` with the single-row ``record`` as a JSON file."""
    output_df = record.select(*RUN_RECORD_SCHEMA.names)
    output_df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_run_record(spark: SparkSession, path: str) -> DataFrame:
    """Read the record written to ``path`` by ``write_run_record``."""
    return spark.read.schema(RUN_RECORD_SCHEMA).json(path)


def read_paths(
    spark: SparkSession, folder: str, glob_filter: str | None = None
) -> DataFrame:
    """List the ``path`` of every file under ``folder``, including empty ones, without reading them."""
    scan = spark.read.text(folder, recursiveFileLookup=True, pathGlobFilter=glob_filter)
    return _build_paths_df(spark, list_input_files(scan))


def read_results(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the results of ``read_run_files``, ``read_rank_lines`` and ``read_paths`` for ``*.csv``.

    A recursive listing collects every file path on the driver regardless of the glob filter, so all
    three share a single listing.
    """
    scan = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    urls = list_input_files(scan)
    json_urls, csv_urls = (
        [url for url in urls if url.endswith(suffix)] for suffix in (".json", ".csv")
    )
    contents = _select_path_and_content(
        scan.where(col("_metadata.file_name").endswith(".json"))
    )
    escaped_csv_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(url)) for url in csv_urls
    ]
    return (
        _build_paths_df(spark, json_urls).join(contents, "path", "full"),
        read_rank_lines(spark, escaped_csv_paths),
        _build_paths_df(spark, csv_urls),
    )


def read_run_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``path, content`` for each ``.json`` file under ``folder``; content is null if empty."""
    files = read_whole_json_files(spark.read, folder)
    return _build_paths_df(spark, list_input_files(files)).join(files, "path", "full")


def read_whole_json_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read non-empty JSON files as raw text (batch or stream) so malformed ones can be reported."""
    files = reader.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    return _select_path_and_content(files)


def read_rank_lines(spark: SparkSession, folder: str | list[str]) -> DataFrame:
    """Read ``path, pos, value`` for each line of the ``.csv`` files in a directory or path list."""
    return read_ordered_lines(spark, folder, "*.csv").withColumnRenamed("file", "path")


def _select_path_and_content(files: DataFrame) -> DataFrame:
    return files.select(
        decode_file_url(FILE_URL_COLUMN).alias("path"), col("value").alias("content")
    )


def _build_paths_df(spark: SparkSession, file_urls: list[str]) -> DataFrame:
    """Build a ``path`` DataFrame from a file listing, which includes empty files that scans skip."""
    url_table = pa.table({"url": pa.array(file_urls, pa.string())})
    normalized_url = regexp_replace("url", r"\A([^:/]+):///", "$1:/").alias("url")
    urls_df = spark.createDataFrame(url_table).select(normalized_url)
    return urls_df.select(decode_file_url("url").alias("path"))
