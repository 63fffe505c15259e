"""Helpers for comparing a query's result with its reference SQL."""

import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tidygrid.expected import expected_sql


def run_sql(statement: str, folder: Path | str) -> pa.Table:
    """Run a statement in DuckDB over the tables in a folder."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return conn.sql(statement).to_arrow_table()


def assert_matches_sql(
    result_df: DataFrame, query: Callable, folder: Path | str
) -> int:
    """Assert that columns, types and rows match the query's reference SQL; return the row count."""
    actual, expected = result_df.toArrow(), run_sql(expected_sql(query), folder)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    non_float_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in non_float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for index, (left, right) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_equal(left, right), (
                actual.take([index]).to_pylist(),
                expected.take([index]).to_pylist(),
            )
    return actual.num_rows


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
