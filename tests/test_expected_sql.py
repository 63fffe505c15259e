"""Verify that each query with reference SQL returns exactly the same results as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tidygrid.catalog import all_queries
from tidygrid.expected import expected_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = sorted(
    name for name, query in QUERIES.items() if expected_sql(query)
)


@pytest.fixture(scope="module")
def comparisons(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since query planning leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == test_query_matches_its_statement.__name__
    ]

    def compare(name: str, data_dir: str) -> int:
        return assert_matches_sql(
            QUERIES[name](spark, data_dir), QUERIES[name], data_dir
        )

    pool = ThreadPoolExecutor(4)
    yield {
        (case["data"], case["name"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["data"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["sample_data", "awkward_data", "empty_data"])
def test_query_matches_its_statement(comparisons, data, name):
    row_count = comparisons[data, name].result()
    assert row_count > 0 or data == "empty_data"
