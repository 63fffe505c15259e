"""Test successive warehouse loads and their failure handling."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.builders import (
    delivery,
    collect_sorted_rows,
    build_sheet_cells,
    staged,
    build_workbook_rows,
    write_tables,
)
from tests.compare import assert_matches_sql, run_sql
from tidygrid.errors import ConstraintViolationError
from tidygrid.expected import expected_sql
from tidygrid.model.star import (
    DIM_REGION,
    FACT_CAPACITY,
    FACT_GENERATION,
    FACT_SALES,
    TABLES,
)
from tidygrid.model.terms import NATIONAL_GRID
from tidygrid.operators import constraints
from tidygrid.operators.facts import union_facts
from tidygrid.plans.audits.integrity import unique_grain
from tidygrid.plans.extraction.tidy import stage_readings
from tidygrid.plans.loading import loads, replace
from tidygrid.plans.loading.create import create_warehouse, open_working_copy
from tidygrid.plans.loading.merge import fact_merge
from tidygrid.plans.loading.parts import PART_ROWS_CONF
from tidygrid.sources.scratch import Scratch
from tidygrid.sources.store import TableStore
from tidygrid.sources.tables import open_tables


def test_create_adds_only_missing_tables_unless_drop_existing(
    spark, awkward_data, tmp_path
):
    warehouse = open_working_copy(
        spark, open_tables(spark, awkward_data), str(tmp_path), [FACT_SALES]
    )
    release = create_warehouse(spark, warehouse.location)
    assert {name: df.columns for name, df in release.items()} == {
        table.name: table.columns for table in TABLES
    }
    assert release[FACT_SALES.name].count() == 700
    assert create_warehouse(spark, warehouse.location).number == release.number
    assert union_facts(
        create_warehouse(spark, warehouse.location, drop_existing=True)
    ).isEmpty()
    assert open_tables(spark, awkward_data)[FACT_SALES.name].count() == 700


def test_reload_preserves_surrogate_keys_and_replaces_only_incoming_sources(
    spark, tmp_path
):
    warehouse = str(tmp_path / "warehouse")
    cells = delivery(1, ["Ñuble", "Maule", "Biobío"]) + delivery(2) + delivery(3)
    first_release = loads.load_sheets(
        spark, write_tables(tmp_path / "first", sheet_cells=cells), warehouse
    )
    assert collect_sorted_rows(first_release["dim_date"]) == [
        (1, date(2020, 1, 1), 2020, 1, 1, "Enero"),
        (2, date(2020, 12, 31), 2020, 4, 12, "Diciembre"),
    ]
    assert collect_sorted_rows(first_release["dim_sistema"]) == [
        (1, "SIC", "Sistema interconectado histórico", "Chile"),
        (2, NATIONAL_GRID, "Nacional consolidado", "Chile"),
    ]
    assert collect_sorted_rows(first_release["dim_tecnologia"]) == [
        (1, "Solar", "Renovable no convencional", "Sol", True)
    ]

    cells = delivery(1, ["Biobio", "Atacama"], solar=6) + delivery(
        2, ["Aysén"], solar=-1
    )
    second_release = loads.load_sheets(
        spark, write_tables(tmp_path / "second", sheet_cells=cells), warehouse
    )
    assert collect_sorted_rows(
        second_release[DIM_REGION.name], "id_region", "region", "zona_geografica"
    ) == [
        (1, "Biobío", "Sin clasificar"),
        (2, "Maule", "Centro Sur"),
        (3, "Todas las regiones", "Nacional"),
        (4, "Ñuble", "Centro Sur"),
        (5, "Atacama", "Norte"),
    ]
    generation_df = union_facts(second_release).where("subject = 'generation'")
    assert collect_sorted_rows(generation_df, "fact_id", "source_id", "medida") == [
        (2, 2, 5),
        (3, 3, 5),
        (4, 1, 6),
    ]


def test_rejection_reasons_are_reported_per_source(spark, tmp_path):
    correction = build_sheet_cells(
        "generation", {2: ["Año", "Solar"], 3: [2020, 1]}, source_id=4, file_seq=49
    )
    files = build_workbook_rows(
        delivery(1)
        + [cell for cell in delivery(2, solar=-1) if cell["layout"] != "sales"]
        + delivery(3)
        + delivery(4, solar="1e20")
        + correction
        + delivery(5, ["Biobío", "BIOBIO"])
        + delivery(6, ["x" * 101])
        + build_sheet_cells(None, {0: ["?"]}, source_id=1, file_seq=19)
    )
    # Simulate truncated workbooks with synthetic content.
    files = [
        file | {"content": b"PK"} if file["file_seq"] in (19, 30) else file
        for file in files
    ]
    data_dir = write_tables(tmp_path / "data", workbooks=files)
    summary_df = loads.load_star_from_workbooks(spark, data_dir, str(tmp_path / "out"))
    capacity_df = summary_df.where("subject = 'capacity'")
    assert collect_sorted_rows(
        capacity_df, "source_id", "status", "fact_rows", "total"
    ) == [
        (1, "loaded", 2, 10),
        (2, "missing_input", 0, None),
        (3, "unreadable", 0, None),
        (4, "rejected", 0, None),
        (5, "conflict", 0, None),
        (6, "conflict", 0, None),
    ]
    rejected_df = open_tables(spark, tmp_path / "out")[replace.REFUSED_SOURCES]
    assert collect_sorted_rows(
        rejected_df.where("source_id <> 3"), "source_id", "detail"
    ) == [
        (2, "negative"),
        (2, "sales"),
        (4, "overflow"),
        (5, "colliding_grains"),
        (6, "region"),
    ]


def test_workbook_load_matches_cell_load(spark, awkward_data, tmp_path):
    data_dir = write_tables(
        tmp_path,
        workbooks=build_workbook_rows(generate_edge_case_tables()["sheet_cells"]),
    )
    expected_facts = defaultdict(list)
    for fact in run_sql(expected_sql(loads.load_star_fresh), awkward_data).to_pylist():
        expected_facts[fact["source_id"], fact["subject"]].append(
            (fact["fecha"], fact["medida"])
        )
    assert collect_sorted_rows(
        loads.load_star_from_workbooks(spark, data_dir).where("fact_rows > 0")
    ) == [
        (
            *key,
            "loaded",
            len(rows),
            sum(value for _, value in rows),
            min(rows)[0],
            max(rows)[0],
        )
        for key, rows in sorted(expected_facts.items())
    ]


def test_failed_load_is_atomic_and_can_be_retried(
    spark, awkward_data, tmp_path, monkeypatch
):
    original_write_parts = TableStore.write_parts

    def fail_on_capacity_write(store, name, *args):
        if name == FACT_CAPACITY.name:
            raise OSError("disk full")
        return original_write_parts(store, name, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(TableStore, "write_parts", fail_on_capacity_write)
        loads.fact_full_refresh(spark, awkward_data, str(tmp_path))
    assert list(tmp_path.glob(f"data/{FACT_SALES.name}/*/*/*.parquet"))
    original_rows = collect_sorted_rows(union_facts(open_tables(spark, awkward_data)))
    assert (
        collect_sorted_rows(union_facts(open_tables(spark, tmp_path))) == original_rows
    )

    retry_df = loads.fact_full_refresh(spark, awkward_data, str(tmp_path))
    assert_matches_sql(retry_df, loads.fact_full_refresh, awkward_data)


def test_load_is_correct_when_every_write_task_is_retried(
    spark, awkward_data, many_partitions, monkeypatch
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    def inject_failure(df):
        return df.mapInArrow(fail_first_attempt, df.schema.toNullable())

    def make_flaky(write):
        return lambda self, name, df, *args: write(
            self, name, inject_failure(df), *args
        )

    original_keep = Scratch.keep
    monkeypatch.setattr(
        Scratch, "keep", lambda self, df: original_keep(self, inject_failure(df))
    )
    monkeypatch.setattr(TableStore, "write", make_flaky(TableStore.write))
    monkeypatch.setattr(TableStore, "write_parts", make_flaky(TableStore.write_parts))
    facts_df = loads.fact_full_refresh(spark, awkward_data)
    assert_matches_sql(facts_df, loads.fact_full_refresh, awkward_data)


def test_facts_violating_constraints_are_not_published(spark, tmp_path, monkeypatch):
    original_resolve_keys = replace.resolve_keys
    monkeypatch.setattr(
        replace,
        "resolve_keys",
        lambda *args: original_resolve_keys(*args).withColumn("id_date", F.expr("99L")),
    )
    data_dir = write_tables(
        tmp_path / "data", staged_rows=[staged(1), staged(2, fecha=date(2021, 12, 31))]
    )
    warehouse = TableStore(spark, str(tmp_path / "out"))
    with pytest.raises(
        ConstraintViolationError, match="is in dim_date fails 2 .* unique key fails 1"
    ):
        loads.load_staged_rows(open_tables(spark, data_dir), warehouse)
    assert warehouse.latest().number == 0


def test_dimension_with_missing_members_is_not_published(spark, tmp_path, monkeypatch):
    original_write = TableStore.write

    def write_with_empty_dim_date(store, name, df):
        stored_table = original_write(store, name, df)
        return stored_table.only([]) if name == "dim_date" else stored_table

    monkeypatch.setattr(TableStore, "write", write_with_empty_dim_date)
    data_dir = write_tables(
        tmp_path, staged_rows=[staged(1), staged(2, fecha=date(2021, 12, 31))]
    )
    warehouse = TableStore(spark)
    with pytest.raises(
        ConstraintViolationError, match="^every date has its member fails 2 times$"
    ):
        loads.load_staged_rows(open_tables(spark, data_dir), warehouse)
    assert warehouse.latest().number == 0


def test_all_constraint_types_are_validated(spark, tmp_path):
    regions = [
        (1, "Chile", None, "Maule"),
        (1, None, None, "x" * 101),
        (2, "CHILE", None, " maulé"),
    ]
    data_dir = write_tables(tmp_path, dim_region=regions)
    region_df = open_tables(spark, data_dir)[DIM_REGION.name]
    row_violations = (
        region_df.agg(*constraints.violation_count_aggs(DIM_REGION, F.lit(True)))
        .first()
        .asDict()
    )
    key_violations_df = constraints.count_key_violations(
        constraints.find_duplicate_keys({DIM_REGION: region_df})
    )
    assert sorted(
        entry
        for entry in [*row_violations.items(), *collect_sorted_rows(key_violations_df)]
        if entry[1]
    ) == [
        ("dim_region: length(region) <= 100", 1),
        ("dim_region: pais IS NOT NULL", 1),
        ("dim_region: primary key", 1),
        ("dim_region: unique key", 1),
    ]
    with pytest.raises(ConstraintViolationError, match="dim_region: primary key"):
        unique_grain(spark, data_dir)


def test_row_constraints_are_checked_on_write_for_new_rows_only(
    spark, tmp_path, monkeypatch
):
    original_resolve_keys = replace.resolve_keys

    def resolve_and_negate_measure(*args):
        return original_resolve_keys(*args).withColumn("medida", -F.col("medida"))

    monkeypatch.setattr(replace, "resolve_keys", resolve_and_negate_measure)
    terms = [(NATIONAL_GRID, "system", "x" * 101), ("Solar", "technology", "Renovable")]
    invalid_facts = [(7, 2, 99, 99, 99, Decimal(-1))]
    data_dir = write_tables(
        tmp_path,
        staged_rows=[staged(1)],
        vocabulary=terms,
        fact_generacion_electrica=invalid_facts,
    )
    with pytest.raises(ConstraintViolationError) as exc_info:
        loads.fact_full_refresh(spark, data_dir)
    assert str(exc_info.value).split("; ") == [
        "dim_sistema: length(tipo_sistema) <= 100 fails 1 times",
        "fact_generacion_electrica: energia_generada_gwh >= 0 fails 1 times",
    ]


def test_staged_load_matches_direct_sheet_load(spark, tmp_path):
    cells = [
        cell
        for cell in generate_edge_case_tables()["sheet_cells"]
        if cell["source_id"] in (1, 2, 3, 7)
    ]
    data_dir = write_tables(tmp_path / "data", sheet_cells=cells)
    stage_readings(spark, data_dir, str(tmp_path / "staged"))
    facts_df = loads.fact_full_refresh(spark, tmp_path / "staged")
    assert assert_matches_sql(facts_df, loads.reload_star, data_dir) > 0


def test_merge_is_idempotent(spark, awkward_data, tmp_path):
    first_df = fact_merge(spark, awkward_data, str(tmp_path))
    second_df = fact_merge(spark, awkward_data, str(tmp_path))
    assert set(collect_sorted_rows(first_df, "action")) == {
        ("inserted",),
        ("updated",),
        ("unchanged",),
    }
    assert collect_sorted_rows(second_df) == collect_sorted_rows(
        first_df.withColumn("action", F.lit("unchanged"))
    )


@pytest.mark.parametrize("job", [loads.fact_full_refresh, fact_merge])
def test_single_source_load_rewrites_only_its_partition(
    spark, tmp_path, configure, job
):
    warehouse = str(tmp_path / "warehouse")
    partition_dirs = []
    batches = [
        [staged(source, source_id=source) for source in range(100)],
        [staged(500, 9)],
    ]
    configure(PART_ROWS_CONF, "16")
    for index, rows in enumerate(batches):
        facts_df = job(
            spark, write_tables(tmp_path / str(index), staged_rows=rows), warehouse
        )
        partition_dirs.append(
            set(
                open_tables(spark, warehouse)
                .stored(FACT_GENERATION.name)
                .parts.values()
            )
        )
    assert [len(dirs) for dirs in partition_dirs] == [6, 6]
    assert len(partition_dirs[0] & partition_dirs[1]) == 5
    assert collect_sorted_rows(facts_df, "count(*)", "sum(medida)") == [(100, 108)]
    if job is fact_merge:
        assert collect_sorted_rows(facts_df.groupBy("action").count()) == [
            ("unchanged", 99),
            ("updated", 1),
        ]


def test_latest_file_version_is_loaded_at_extreme_file_seq_values(spark, tmp_path):
    def build_version(file_seq, *values):
        grid = {2: ["Año", "Solar", "Solar"], 3: [2020, *values]}
        return build_sheet_cells("generation", grid, file_seq=file_seq)

    cells = (
        delivery(1)
        + build_version(-(2**63), 1, 2)
        + build_version(2**63 - 2, 3, 4)
        + build_version(2**63 - 1, 8)
    )
    facts_df = loads.load_star_fresh(spark, write_tables(tmp_path, sheet_cells=cells))
    assert collect_sorted_rows(facts_df.where("subject = 'generation'"), "medida") == [
        (8,)
    ]
