"""Streams produce the same tables regardless of batching, duplicate input or restarts."""

import os

import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.builders import (
    delivery,
    collect_sorted_rows,
    build_sheet_cells,
    staged,
    build_workbook_rows,
    write_table,
    write_tables,
)
from tests.compare import assert_matches_sql, run_sql
from tests.metrics import sum_plan_metric
from tidygrid.expected import expected_sql
from tidygrid.plans.loading.loads import fact_full_refresh
from tidygrid.sources.store import TableStore
from tidygrid.sources.tables import open_tables, read_vocabulary
from tidygrid.streaming import landing, sink
from tidygrid.streaming.runtime import read_stream
from tidygrid.streaming.staged import (
    CURRENT_VALUES,
    start_current_values,
    stream_current_values,
    stream_daily_intake,
    stream_sales_totals,
)
from tidygrid.streaming.star import stream_load_star


@pytest.mark.parametrize(
    "query", [stream_current_values, stream_sales_totals, stream_daily_intake]
)
def test_staged_rows_are_counted_exactly_once_in_any_order(
    spark, run_bumpily, awkward_data, tmp_path, query
):
    rows = generate_edge_case_tables()["staged_rows"]
    result = run_bumpily(
        query, "staged_rows", [rows[::3], rows[1::3], rows[2::3] + rows[:300]]
    )
    assert assert_matches_sql(result, query, awkward_data) > 0
    if query is stream_current_values:
        quarantined = collect_sorted_rows(
            open_tables(spark, tmp_path / "out")["invalid_rows"], "row_seq"
        )
        expected_intake = run_sql(expected_sql(stream_daily_intake), awkward_data)
        assert (
            len(quarantined)
            == len(set(quarantined))
            == sum(expected_intake["invalid_rows"].to_pylist())
        )


def test_readiness_depends_on_landing_times_only(run_bumpily, awkward_data):
    files = generate_edge_case_tables()["workbooks"]
    result = run_bumpily(
        landing.stream_source_ready, "workbooks", [files[::3], files[1::3], files[2::3]]
    )
    assert assert_matches_sql(result, landing.stream_source_ready, awkward_data) > 0


def test_upsert_writes_only_batch_rows_between_compactions(spark):
    store, written_counts = TableStore(spark), []
    table = sink.UpsertTable(
        "highest", lambda df: df.groupBy("id").agg(F.max("n").alias("n"))
    )
    for batch_id in range(20):
        batch_sink = sink.BatchSink(store, f"batch-{batch_id}")
        changes_df = spark.range(5 * batch_id, 5 * batch_id + 10, 1, 1).withColumn(
            "n", F.lit(batch_id)
        )
        batch_sink.upsert(table, changes_df)
        stored = store.publish(batch_sink.written, batch_sink.base).stored(table.name)
        previous_parts = batch_sink.base.stored(table.name).parts if batch_id else ()
        written_counts.append(stored.without(*previous_parts).read(spark).count())
    assert written_counts == [10] * 16 + [85 + 10] + [10] * 3
    assert collect_sorted_rows(table.read(store.latest())) == [
        (key, min(key // 5, 19)) for key in range(105)
    ]


@pytest.fixture
def after_batches(spark):
    """Provide a factory that seeds a table with 100 rows per batch and returns the next sink."""

    def create_sink(table_name, num_batches, *columns):
        store = TableStore(spark)
        df = spark.range(0, 100 * num_batches, 1, num_batches).selectExpr(*columns)
        store.publish({table_name: store.write(table_name, df)})
        return sink.BatchSink(store, "next")

    return create_sink


def build_batch_with_late_ids(spark, num_batches):
    """Return the next 100 ids, two duplicates from earlier batches and one very large outlier."""
    ids = [*range(100 * num_batches, 100 * num_batches + 100), 50, 250, 2**56]
    return spark.createDataFrame([(row_id,) for row_id in ids], "id bigint").coalesce(1)


@pytest.mark.parametrize("batches", [4, 40])
def test_detects_duplicates_without_full_quarantine_scan(spark, after_batches, batches):
    batch_sink = after_batches("quarantine", batches, "id")
    unseen_df = batch_sink.unseen(
        "quarantine", build_batch_with_late_ids(spark, batches), "id"
    )
    assert sum_plan_metric(unseen_df, "Scan parquet", "numOutputRows") == 2 * 100
    assert collect_sorted_rows(unseen_df, "count(*)", "min(id)") == [
        (101, 100 * batches)
    ]


def test_empty_file_in_watched_folder_is_quarantined_once(spark, tmp_path):
    folder = tmp_path / "landing" / "7"
    folder.mkdir(parents=True)
    valid_xlsx = build_workbook_rows(delivery(1))[0]["content"]
    for name, content in [
        ("ventas 1+1 100%.xlsx", b""),
        ("generación 1+1 100%.xlsx", valid_xlsx),
    ]:
        (folder / name).write_bytes(content)
        result = landing.stream_workbook_ingest(
            spark, folder.parent, str(tmp_path / "out")
        )
    assert collect_sorted_rows(result, "file_seq", "source_id", "layout", "status") == [
        (1, 7, "sales", "unreadable"),
        (2, 7, "generation", "staged"),
    ]


def test_compaction_preserves_current_values(
    spark, run_bumpily, awkward_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(sink, "LOOSE_PARTS", 2)
    rows = generate_edge_case_tables()["staged_rows"]
    result = run_bumpily(
        stream_current_values, "staged_rows", [rows[offset::4] for offset in range(4)]
    )
    assert assert_matches_sql(result, stream_current_values, awkward_data) > 0
    assert (
        len(open_tables(spark, tmp_path / "out").stored(CURRENT_VALUES.name).parts) == 3
    )


def test_batch_load_reads_streaming_ingest_output(spark, tmp_path):
    newer_cells = build_sheet_cells(
        "generation", {2: ["Año", "Solar"], 3: [2020, 6]}, file_seq=2**62
    )
    for batch_id, cells in enumerate([newer_cells, delivery(1)]):
        path = tmp_path / "workbooks.parquet" / f"{batch_id}.parquet"
        write_table(path, "workbooks", build_workbook_rows(cells) * 2)
        landing.stream_workbook_ingest(spark, tmp_path, str(tmp_path / "out"))
    assert collect_sorted_rows(
        fact_full_refresh(spark, tmp_path / "out"), "subject", "medida"
    ) == [("capacity", 1), ("capacity", 9), ("generation", 6), ("sales", 7)]


def test_star_load_includes_all_valid_files_from_complete_sources(
    spark, run_bumpily, tmp_path
):
    def build_region_cells(file_seq, region, value):
        return build_sheet_cells(
            "capacity_region",
            {0: [2020, "Solar"], 1: [region, value]},
            file_seq=file_seq,
        )

    complete_files = build_workbook_rows(delivery(1, ["Biobío"]))
    incomplete_files = build_workbook_rows(delivery(2, solar=-1))
    respelled_file, long_region_file = build_workbook_rows(
        build_region_cells(15, "BIOBIO", 4) + build_region_cells(16, "x" * 101, 3)
    )
    batches = [
        [respelled_file, *complete_files[:2], *build_workbook_rows(delivery(3))],
        [complete_files[2], long_region_file, *incomplete_files],
        [complete_files[3], complete_files[0]],
    ]
    result = run_bumpily(stream_load_star, "workbooks", batches)
    assert collect_sorted_rows(
        result, "source_id", "subject", "region_key", "medida"
    ) == [
        (source_id, *fact)
        for source_id, regional_fact in ((1, ("biobio", 4)), (3, ("maule", 1)))
        for fact in (
            ("capacity", *regional_fact),
            ("capacity", "todas las regiones", 9),
            ("generation", None, 5),
            ("sales", None, 7),
        )
    ]
    release = open_tables(spark, tmp_path / "out")
    assert collect_sorted_rows(release["dim_region"], "id_region", "region") == [
        (1, "Maule"),
        (2, "Todas las regiones"),
        (3, "BIOBIO"),
    ]
    assert collect_sorted_rows(
        release[landing.QUARANTINED_FILES], "file_seq", "detail"
    ) == [(16, "region"), (20, "negative")]


def test_loads_excel_files_from_watched_folder_into_star_schema(spark, tmp_path):
    correction = build_sheet_cells("generation", {2: ["Año", "Solar"], 3: [2020, 6]})
    for edition, (cells, solar) in enumerate([(delivery(1), 5), (correction, 6)]):
        folder = tmp_path / "landing" / "7" / f"edición {edition}"
        folder.mkdir(parents=True)
        for file in build_workbook_rows(cells):
            (folder / f"{file['layout']}.xlsx").write_bytes(file["content"])
        result = stream_load_star(spark, tmp_path / "landing", str(tmp_path / "out"))
        assert collect_sorted_rows(result, "source_id", "medida") == [
            (7, 1),
            (7, solar),
            (7, 7),
            (7, 9),
        ]


def test_append_compacts_parts_without_losing_or_duplicating_rows(spark, monkeypatch):
    monkeypatch.setattr(sink, "LOOSE_PARTS", 2)
    store = TableStore(spark)
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        batch_sink = sink.BatchSink(store, f"batch-{batch_id}")
        batch_sink.append("log", spark.range(batch_id, batch_id + 1))
        release = store.publish(batch_sink.written, batch_sink.base)
    assert collect_sorted_rows(release["log"]) == [(batch_id,) for batch_id in range(5)]
    assert set(release.stored("log").parts) == {"batch-4++", "batch-4"}


def test_running_stream_processes_files_with_old_modification_times(spark, tmp_path):
    input_dir = tmp_path / "staged_rows.parquet"
    store = TableStore(spark)
    write_table(input_dir / "first.parquet", "staged_rows", [staged(1, 5)])
    stream_df = read_stream(spark, tmp_path, "staged_rows")
    query = start_current_values(
        stream_df, read_vocabulary(spark, {}), store, every="1 second"
    )
    try:
        query.processAllAvailable()
        write_table(tmp_path / "late.parquet", "staged_rows", [staged(2, 6)])
        os.utime(tmp_path / "late.parquet", (0, 0))
        (input_dir / "late.parquet").hardlink_to(tmp_path / "late.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        CURRENT_VALUES.read(store.latest()), "row_seq", "medida"
    ) == [(2, 6)]


def test_stream_preserves_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    stream_daily_intake(spark, write_tables(tmp_path, staged_rows=[staged(1)]))
    assert spark.conf.getAll == original_conf
