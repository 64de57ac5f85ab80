"""File system and file metadata helpers that the DataFrame API does not provide."""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    replace,
    struct,
    url_decode,
    when,
)

FILE_URL_COLUMN = "_metadata.file_path"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly under ``folder``, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def list_input_files(scan: DataFrame) -> list[str]:
    """List a scan's input file URLs, including empty files, without a Py4J call per file."""
    string_utils = scan.sparkSession._jvm.org.apache.hadoop.util.StringUtils
    return [
        url
        for url in string_utils.join("\n", scan._jdf.inputFiles()).split("\n")
        if url
    ]


def get_input_bytes(scan: DataFrame) -> int:
    """Return the total on-disk size of a scan's input files, in bytes."""
    return int(str(scan._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    filesystem, marker = resolve_hadoop_path(spark, f"{folder}/_SUCCESS")
    return filesystem.exists(marker)


def decode_file_url(url_column: str) -> Column:
    """Percent-decode a column of file URLs, preserving literal plus signs."""
    decoded = url_decode(replace(url_column, lit("+"), lit("%2B")))
    return when(col(url_column).contains("%"), decoded).otherwise(col(url_column))


def write_order_key() -> Column:
    """Return a key that sorts the splits of a Spark output directory in write order."""
    file_name = col("_metadata.file_name")
    partition_id = regexp_extract(file_name, r"\Apart-(\d+)", 1).try_cast("int")
    return struct(partition_id, file_name, "_metadata.file_block_start")
