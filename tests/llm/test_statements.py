"""Test that queries expressible in SQL return exactly the same rows as their reference SQL."""

import pytest

from tests.compare import assert_matches_sql
from tidygrid.llm import queries

QUERIES_WITH_SQL = [
    queries.archived_pages,
    queries.benchmark_overlap,
    queries.repeated_bytes,
    queries.repeated_passages,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder), query, folder)
