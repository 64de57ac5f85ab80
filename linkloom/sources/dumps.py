"""Readers and writers for triple dumps and their shards, as plain or compressed text files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkloom.errors import LinkloomError
from linkloom.plans.ordering import Prefilter, number_scanned_rows
from linkloom.plans.scratch import materialize
from linkloom.session import create_isolated_session
from linkloom.sources.filesystem import (
    FILE_URL_COLUMN,
    list_child_names,
    get_input_bytes,
    list_input_files,
    decode_file_url,
    write_order_key,
)
from linkloom.sources.tables import SCHEMAS, create_empty_table

# Spark sizes splits by compressed bytes. A default bzip2 split takes minutes to decompress, and
# straggler tasks leave most cores idle. Request the smallest splits that justify the file open cost.
_SHORT_SPLITS = {"spark.sql.files.minPartitionNum": str(2**31 - 1)}

# Approximate size of a triple of IRIs, as plain text and compressed.
_LINE_BYTES = 128
_PACKED_LINE_BYTES = 8
_PACKED = (".bz2", ".deflate", ".gz", ".lz4", ".parquet", ".snappy", ".zst")


@dataclass(frozen=True)
class LineTable:
    """A dump that was already loaded into a Parquet table of ``file, pos, value``."""

    path: str

    def __str__(self) -> str:
        return self.path


# A plain string is the file path, directory or glob of a text dump.
Dump = str | LineTable


def read_lines(spark: SparkSession, dump: Dump) -> DataFrame:
    """Read the dump as one ``value`` per line. bzip2 files are read in parallel splits."""
    if isinstance(dump, LineTable):
        return spark.read.schema("value string").parquet(dump.path)
    return _read_text(spark, dump)


def estimate_lines(scan: DataFrame) -> int:
    """Estimate the row count of ``read_lines`` from file sizes, accurately enough to size tasks."""
    is_compressed = any(file.endswith(_PACKED) for file in list_input_files(scan))
    return get_input_bytes(scan) // (
        _PACKED_LINE_BYTES if is_compressed else _LINE_BYTES
    )


def read_named_lines(spark: SparkSession, dump: Dump) -> DataFrame:
    """Read each line with its source file as ``file, value``, without line numbers."""
    if isinstance(dump, LineTable):
        return spark.read.schema("file string, value string").parquet(dump.path)
    return _read_text(spark, dump).select(
        decode_file_url(FILE_URL_COLUMN).alias("file"), "value"
    )


def read_ordered_lines(
    spark: SparkSession,
    dump: Dump,
    names: str | None = None,
    thin: Prefilter | None = None,
) -> DataFrame:
    """Read the dump as ``file, pos, value``, where ``pos`` is the 1-based line number per file.

    ``names`` is a file name glob. Line numbers are derived from per-split line counts, so a file of
    any size is read in parallel without being materialized. If only some lines are needed, ``thin``
    prefilters them during the scan; the result is materialized and the dump is read only once.
    Decompressing bzip2 costs far more than materializing, so bzip2 input is read in small splits
    and always materialized.
    """
    if isinstance(dump, LineTable):
        lines = spark.read.schema(SCHEMAS["dump_lines"]).parquet(dump.path)
        return materialize(thin(lines, ["file"], "pos")) if thin else lines
    scan = _read_text(spark, dump, names)
    if any(file.endswith(".bz2") for file in list_input_files(scan)):
        scan = _read_text(create_isolated_session(spark, _SHORT_SPLITS), dump, names)
        thin = thin or _keep_all_lines
    lines = scan.withColumn("file", col(FILE_URL_COLUMN))
    split_offset = col("_metadata.file_block_start")
    numbered = number_scanned_rows(lines, split_offset, "pos", ["file"], thin, spark)
    return numbered.select(decode_file_url("file").alias("file"), "pos", "value")


def write_shards(
    records: DataFrame, path: str, shards: int, num_partitions: int | None = None
) -> None:
    """Overwrite ``path`` with one ``shard=N`` directory per non-empty shard.

    Lines are written verbatim and in order. By default, each shard is one file written by one task,
    regardless of size. With ``num_partitions``, lines are range-partitioned evenly across that many
    tasks instead, and reading a shard's files in name order preserves the line order.
    """
    sort_keys = ("shard", "file", "pos")
    lines = records.select(*sort_keys, "value")
    if num_partitions is None:
        partitioned = lines.repartitionById(shards, "shard")
    else:
        partitioned = lines.repartitionByRange(num_partitions, *sort_keys)
    writer = (
        partitioned.sortWithinPartitions(*sort_keys)
        .select("shard", "value")
        .write.mode("overwrite")
    )
    writer.option("partitionOverwriteMode", "static").partitionBy("shard").text(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read shards as ``shard, line, value``, where ``line`` is the line number within the shard."""
    if not list_shard_folders(spark, path):
        return create_empty_table(spark, "shard int, line bigint, value string")
    scan = spark.read.schema("value string, shard int").text(path)
    numbered = number_scanned_rows(scan, write_order_key(), "line", ["shard"])
    return numbered.select("shard", "line", "value")


def list_shard_folders(spark: SparkSession, path: str) -> dict[int, str]:
    """Return the directory of each non-empty shard under ``path``, keyed by shard number."""
    names = (
        name for name in list_child_names(spark, path) if name.startswith("shard=")
    )
    return {int(name.removeprefix("shard=")): f"{path}/{name}" for name in names}


def _keep_all_lines(lines: DataFrame, *_) -> DataFrame:
    return lines


def _read_text(spark: SparkSession, path: str, names: str | None = None) -> DataFrame:
    lines = spark.read.text(path, recursiveFileLookup=True, pathGlobFilter=names)
    if parquet_file := next(
        (file for file in list_input_files(lines) if file.endswith(".parquet")), None
    ):
        raise LinkloomError(
            f"{parquet_file} is not text; read a table of lines with --format parquet"
        )
    return lines
