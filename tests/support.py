"""Helpers for building small DataFrames and comparing results."""

import inspect
import math
import os
from collections.abc import Callable, Iterable
from contextlib import contextmanager
from datetime import UTC, datetime
from types import ModuleType

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.sources.tables import SCHEMAS, get_table_path


def get_data_dir(scale: str) -> str:
    """Return the directory of the shared test tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_edges_df(spark: SparkSession, edges: Iterable[tuple[str, str]]) -> DataFrame:
    """Create a DataFrame of the distinct ``edges``."""
    return table(spark, sorted(set(edges)), "src string, dst string")


def create_lines_df(
    spark: SparkSession, files: dict[str, list[str]], file_col: str = "file"
) -> DataFrame:
    """Create a DataFrame with one row per line, numbered from 1 within each file."""
    rows = [
        (file, pos, line)
        for file, lines in files.items()
        for pos, line in enumerate(lines, 1)
    ]
    return table(spark, rows, f"{file_col} string, pos bigint, value string")


def rows_of(result: DataFrame) -> list[tuple]:
    """Collect all rows into a sorted list of tuples of Python values."""
    return sorted(_normalize_rows(result.toArrow()), key=_sort_key)


def collect_by_key(result: DataFrame) -> dict:
    """Collect a dict mapping the first column, which must be unique, to the remaining values."""
    rows = rows_of(result)
    values_by_key = {row[0]: row[1] if len(row) == 2 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def run_duckdb_query(folder: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``folder`` and return an Arrow table."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.read_parquet(get_table_path(folder, table_name)).create_view(
            table_name
        )
    return connection.sql(sql).to_arrow_table()


def fetch_duckdb_rows(folder: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB and return the rows as tuples of Python values."""
    return _normalize_rows(run_duckdb_query(folder, sql))


def load_link_edges(scale: str) -> set[tuple[str, str]]:
    """Load the distinct edges with non-empty endpoints from the shared ``link_pairs`` table."""
    return set(
        fetch_duckdb_rows(
            get_data_dir(scale), "FROM link_pairs WHERE src <> '' AND dst <> ''"
        )
    )


def assert_matches_sql(result: DataFrame, folder: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, within float tolerance."""
    actual = result.toArrow()
    expected = run_duckdb_query(folder, sql)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert actual_field.type.id == expected_field.type.id, (
            actual_field,
            expected_field,
        )
    assert_same_rows(_normalize_rows(actual), _normalize_rows(expected))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, within float tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _close(actual_row, expected_row), (actual_row, expected_row)
    assert len(actual) == len(expected)


def queries_with_sql(*modules: ModuleType) -> dict[Callable, str]:
    """Map each function with a matching ``<NAME>_SQL`` constant to that SQL."""
    return {
        function: getattr(module, f"{name.upper()}_SQL")
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if hasattr(module, f"{name.upper()}_SQL")
    }


def get_physical_plan(result: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return result._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Override the Spark session config for the duration of the ``with`` block."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _normalize_rows(arrow_table: pa.Table) -> list[tuple]:
    return [
        _normalize_value(row)
        for row in zip(*(column.to_pylist() for column in arrow_table.columns))
    ]


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        value for value in row if not isinstance(value, float | tuple | None)
    ]
    tiebreakers = [
        f"{value:.6e}" if isinstance(value, float) else repr(value) for value in row
    ]
    return [(type(value).__name__, value) for value in exact_values], tiebreakers


def _close(one, other) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_close, one, other))
    if isinstance(one, float) and isinstance(other, float | int):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
