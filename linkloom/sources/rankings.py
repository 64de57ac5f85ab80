"""Read and write ranking CSVs: ``node,rank`` header, descending rank, node names verbatim."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.functions.ranks import rank_sort_keys
from linkloom.plans.ordering import SortKeys, number_scanned_rows
from linkloom.sources.filesystem import write_order_key

RANKS_SCHEMA = "node string, rank double"
DEFAULT_EXPORT_TOP_K = 100

# Standard CSV: quotes are doubled, backslashes are literal and whitespace is not trimmed from names.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_ranks(
    ranks: DataFrame,
    path: str,
    single_file: bool = False,
    order: SortKeys | None = None,
) -> None:
    """Overwrite ``path`` with all ranks, sorted in parallel into part files ordered by name.

    ``single_file`` writes everything from one task; use it only for small rankings.
    """
    df = ranks.select("node", "rank")
    order = order or rank_sort_keys()
    sorted_df = (
        df.repartition(1).sortWithinPartitions(*order)
        if single_file
        else df.sort(*order)
    )
    _write_csv(sorted_df, path)


def write_top_ranks(
    ranks: DataFrame,
    path: str,
    k: int = DEFAULT_EXPORT_TOP_K,
    order: SortKeys | None = None,
) -> None:
    """Overwrite ``path`` with a single CSV file of the top ``k`` ranks, avoiding a full sort."""
    _write_csv(
        ranks.select("node", "rank").sort(*(order or rank_sort_keys())).limit(k), path
    )


def read_written_ranks(spark: SparkSession, path: str) -> DataFrame:
    """Read ``node, rank`` from the output of ``write_ranks`` or ``write_top_ranks``."""
    return (
        spark.read.schema(RANKS_SCHEMA)
        .options(**_CSV_OPTIONS, multiLine="true")
        .csv(path)
    )


def read_ranks_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Read written ranks and add each row's 1-based ``position`` in file order."""
    return number_scanned_rows(
        read_written_ranks(spark, path), write_order_key(), "position"
    )


def _write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
