"""Stateful streaming reports: cost scales with batch size, and each delta is applied once."""

import os
from collections import Counter
from datetime import date
from functools import partial

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import collect_sorted_rows, staged, write_table
from tidygrid.model.inputs import STAGED_ROWS_SCHEMA
from tidygrid.sources.store import TableStore
from tidygrid.sources.tables import read_vocabulary
from tidygrid.streaming import state
from tidygrid.streaming.sink import BatchSink
from tidygrid.streaming.staged import (
    DAILY_INTAKE,
    SALES_TOTALS,
    start_daily_intake,
    start_sales_totals,
)

BATCHES, SOURCES = 20, 40
SALE = {"subject": "sales", "fecha": date(2020, 1, 1), "tipo_cliente": "Libre"}


def build_scattered_batch(batch_id: int) -> list[dict]:
    """Build sales for new sources across the id range, plus corrections to the previous batch."""
    return [
        staged(
            source_index * 2**50 + 2 * batch_id + lag,
            1 + lag,
            source_id=1000 * source_index + batch_id - lag,
        )
        | SALE
        for source_index in range(SOURCES)
        for lag in range(2 if batch_id else 1)
    ]


@pytest.fixture
def run_scattered(spark, configure, tmp_path):
    """Provide a runner that streams the scattered batches and returns tables and state metrics."""

    def run(start_query):
        configure("spark.sql.shuffle.partitions", "1")
        for batch_id in range(BATCHES):
            path = tmp_path / f"{batch_id:02}.parquet"
            write_table(path, "staged_rows", build_scattered_batch(batch_id) * 2)
            os.utime(path, (batch_id, batch_id))
        reader = spark.readStream.schema(STAGED_ROWS_SCHEMA).option(
            "maxFilesPerTrigger", 1
        )
        store = TableStore(spark)
        query = start_query(
            reader.parquet(str(tmp_path)), read_vocabulary(spark, {}), store
        )
        query.awaitTermination()
        return store.latest(), [
            progress.stateOperators[0] for progress in query.recentProgress
        ]

    return run


def assert_bounded_state_reads(state_metrics: list) -> None:
    lookup_counts = {
        metrics.customMetrics["rocksdbGetCount"] for metrics in state_metrics[1:]
    }
    assert (
        len(state_metrics) == BATCHES
        and len(lookup_counts) == 1
        and 0 < min(lookup_counts) <= 6 * SOURCES
    )
    assert {metrics.numRowsUpdated for metrics in state_metrics[1:]} == {2 * SOURCES}
    assert not any(
        metrics.customMetrics["rocksdbTotalBytesReadThroughIterator"]
        for metrics in state_metrics
    )
    assert state_metrics[-1].numRowsTotal >= BATCHES * SOURCES


def test_sales_totals_reads_state_only_for_batch_keys(run_scattered):
    tables, state_metrics = run_scattered(start_sales_totals)
    assert_bounded_state_reads(state_metrics)
    assert list(tables) == [SALES_TOTALS]
    assert collect_sorted_rows(tables[SALES_TOTALS]) == [
        (date(2020, 1, 1), "Libre", 800 + 760, 800, 760)
    ]


def test_daily_intake_reads_state_only_for_batch_keys(run_scattered):
    tables, state_metrics = run_scattered(start_daily_intake)
    assert_bounded_state_reads(state_metrics)
    assert list(tables) == [DAILY_INTAKE]
    assert collect_sorted_rows(tables[DAILY_INTAKE], "row_count", "invalid_rows") == [
        (800 + 760, 0)
    ]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(-30, 30), min_size=1), min_size=1, max_size=5))
def test_signed_diffs_sum_to_latest_versions_in_any_order(batches):
    def build_versions_table(seqs):
        rows = [
            {"key": n % 4, "value": n % 3, "first_seq": n, "last_seq": n} for n in seqs
        ]
        return pa.Table.from_pylist(rows)

    current_state = build_versions_table([0]).slice(0, 0)
    net_counts = Counter()
    for seqs in batches:
        updated_state = state.last_versions(
            pa.concat_tables([current_state, build_versions_table(seqs)]), ["key"]
        )
        for *version, sign in map(
            dict.values, state._signed_diff(current_state, updated_state).to_pylist()
        ):
            net_counts[tuple(version)] += sign
        current_state = updated_state
    seqs_by_key = (
        [n for seqs in batches for n in seqs if n % 4 == key] for key in range(4)
    )
    assert net_counts == Counter(
        (group[0] % 4, max(group) % 3, min(group), max(group))
        for group in seqs_by_key
        if group
    )


def test_hot_key_is_combined_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(state, "COMBINED_ROWS", 50_000)
    ids_df = spark.range(0, 120_000, 1, 1)
    hot_key_df = ids_df.selectExpr("1 AS key", "id AS first_seq", "id AS last_seq")
    assert collect_sorted_rows(
        state.combine_within_partitions(
            hot_key_df, partial(state.last_versions, keys=["key"])
        )
    ) == [(1, 0, 49_999), (1, 50_000, 99_999), (1, 100_000, 119_999)]


def test_combine_within_partitions_bounds_buffer_size(spark):
    def measure_buffer(buffer):
        return pa.table({"size": [buffer.nbytes], "text": [""]})

    df = spark.range(0, 200_000, 1, 1).selectExpr(
        "id AS size", "sha2(string(id), 256) AS text"
    )
    sizes = [
        size
        for (size,) in collect_sorted_rows(
            state.combine_within_partitions(df, measure_buffer), "size"
        )
    ]
    assert sum(sizes) > 200_000 * 64
    assert max(sizes) < 6 * 2**20


def test_accumulate_ignores_replayed_batches_and_resets_for_new_stream(spark):
    store, totals = TableStore(spark), []
    for batch_id in (0, 0, 1, 1, 2, 0):
        batch_sink = BatchSink(store, f"batch-{batch_id}", first=batch_id == 0)
        batch_sink.accumulate(
            "sum", spark.range(5), lambda df: df.agg(F.sum("id").alias("id"))
        )
        totals.append(
            store.publish(batch_sink.written, batch_sink.base)["sum"].first().id
        )
    assert totals == [10, 10, 20, 20, 30, 10]
