"""Shared loaders that read and clean query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import rank_files, run_records, triples
from linkloom.operators.edges import deduplicate_edges
from linkloom.sources.dumps import LineTable
from linkloom.sources.tables import WIKI_LINK_PREDICATE, read_table, get_table_path


def get_dump_table(data_dir: str) -> LineTable:
    """Return the triple dump as a ``LineTable`` for use as job input."""
    return LineTable(get_table_path(data_dir, "dump_lines"))


def dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines of the triple dump with columns ``file, pos, value``."""
    return read_table(spark, data_dir, "dump_lines")


def load_dump_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the link graph's edges from the triple dump."""
    return triples.extract_edges(dump_lines(spark, data_dir), WIKI_LINK_PREDICATE)


def load_link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated edges from the ``link_pairs`` table."""
    return deduplicate_edges(read_table(spark, data_dir, "link_pairs"))


def link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the change feed for the ``link_pairs`` graph."""
    return read_table(spark, data_dir, "link_changes")


def load_parsed_run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and parse all JSON files in the results directory, including invalid ones."""
    return run_records.parse_run_files(read_table(spark, data_dir, "run_files"))


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid run records from the results directory."""
    return run_records.get_valid_runs(load_parsed_run_files(spark, data_dir))


def load_runs_for_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid run records for statistics, accepting any numeric value in count fields."""
    return run_records.get_runs_for_stats(load_parsed_run_files(spark, data_dir))


def load_rank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows from all rank files in the results directory."""
    rank_lines = read_table(spark, data_dir, "rank_lines")
    return rank_files.get_valid_rank_rows(rank_files.parse_rank_lines(rank_lines))
