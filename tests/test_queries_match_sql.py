"""Check that every built-in query with a SQL equivalent returns the same result as DuckDB."""

import pytest

from linkloom.queries.catalog import QUERY_MODULES
from tests.support import assert_matches_sql, get_data_dir, queries_with_sql

CASES = [
    pytest.param(
        sql, id=query.__name__, marks=pytest.mark.query(query.__name__, "sf0.001")
    )
    for query, sql in queries_with_sql(*QUERY_MODULES).items()
]


@pytest.mark.parametrize("sql", CASES)
def test_query_matches_reference_sql(answer, sql):
    assert_matches_sql(answer, get_data_dir("sf0.001"), sql)
