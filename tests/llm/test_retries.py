"""Test that results are unchanged when every Python task fails once after emitting its output."""

import pytest
from pyspark import TaskContext

from tests.llm.corpora import collect_multiset
from tidygrid.llm import queries


@pytest.mark.parametrize(
    "query",
    [
        queries.stored_tokens,
        queries.archived_pages,
        queries.quality_selection,
        queries.repeated_passages,
    ],
)
def test_task_retry_does_not_drop_or_duplicate_rows(
    spark, odd_corpus, monkeypatch, query
):
    expected = collect_multiset(query(spark, odd_corpus))
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

        return map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)
    assert collect_multiset(query(spark, odd_corpus)) == expected
