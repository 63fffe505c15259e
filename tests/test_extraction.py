"""Tests for row extraction, using hand-written sheets and expected rows."""

from datetime import date
from decimal import Decimal

from tests.builders import (
    delivery,
    collect_sorted_rows,
    build_sheet_cells,
    write_tables,
)
from tidygrid.model.terms import NATIONAL_GRID
from tidygrid.model.vocabulary import build_default_vocabulary
from tidygrid.operators.layouts import YearMatrixLayout
from tidygrid.operators.readings import extract_readings
from tidygrid.plans.extraction import findings, tidy
from tidygrid.plans.loading.loads import dry_run
from tidygrid.sources.tables import open_tables, read_vocabulary

MATRIX = {
    2: {1: "Año", 2: "Diesel", 3: "Solar", 4: "Petróleo", 5: "Nuclear", 15: "Total"},
    3: {1: 2020, 2: 10, 3: 0, 4: 7, 15: 17},
    4: {1: 2021, 2: "-", 3: 5, 15: 5},
    5: ["Nota", -1],
}


def test_matrix_keeps_zeros_and_drops_non_numeric_cells_footnotes_and_totals(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, sheet_cells=build_sheet_cells("generation", MATRIX) * 2
    )
    generation_df = tidy.extract_generation(spark, data_dir)
    assert collect_sorted_rows(
        generation_df, "year(fecha)", "tecnologia", "energia_gwh"
    ) == [
        (2020, "Diésel", 7),
        (2020, "Diésel", 10),
        (2020, "Solar", 0),
        (2021, "Solar", 5),
    ]
    overwritten_df = findings.overwritten_readings(spark, data_dir)
    assert collect_sorted_rows(
        overwritten_df, "col_no", "medida", "winner_col_no", "winner_medida"
    ) == [(2, 10, 4, 7)]


def test_rejected_readings_are_quarantined_with_position_and_reason(spark, tmp_path):
    grid = MATRIX | {6: [2022, -3, "1e14", None, -1, 4]}
    data_dir = write_tables(
        tmp_path / "data", sheet_cells=build_sheet_cells("generation", grid)
    )
    assert tidy.extract_generation(spark, data_dir, str(tmp_path / "out")).count() == 4
    quarantine_df = open_tables(spark, tmp_path / "out")["generation_rejected"]
    assert collect_sorted_rows(
        quarantine_df, "row_no", "col_no", "header", "cell_value", "reason"
    ) == [
        (6, 2, "Diesel", "-3", "negative"),
        (6, 3, "Solar", "1e14", "overflow"),
        (6, 5, "Nuclear", "-1", "unknown_technology"),
        (6, 6, None, "4", "unknown_technology"),
    ]


def test_ledger_forward_fills_years_and_uses_totals_only_as_fallback(spark, tmp_path):
    ledger = {
        2: [2013, "Mes"],
        3: [None, "Enero", 1],
        4: [2014, "Enero", None, None, 100, 8],
        5: [None, "Febrero", 0, None, -5],
        6: [2018, "Total", 9, 9, 18],
        7: {2: "Setiembre", 9: 40},
        8: {1: "2019*", 2: "Septiembre", 9: 41},
    }
    sales_df = tidy.extract_sales(
        spark, write_tables(tmp_path, sheet_cells=build_sheet_cells("sales", ledger))
    )
    assert collect_sorted_rows(
        sales_df, "fecha", "sistema", "tipo_cliente", "energia_gwh"
    ) == [
        (date(2014, 1, 1), "SIC", "Total", 100),
        (date(2014, 1, 1), "SING", "Distribuidor", 8),
        (date(2014, 2, 1), "SIC", "Distribuidor", 0),
        (date(2018, 9, 1), NATIONAL_GRID, "Libre", 40),
        (date(2018, 9, 1), NATIONAL_GRID, "Libre", 41),
    ]


def test_panels_are_parsed_independently_with_per_block_headers(spark, tmp_path):
    blocks = {
        0: ["Maule", 9],
        1: [2015, "Solar", "Gas"],
        2: {1: " Atacama\xa0", 2: 1, 3: 2, 13: 2016, 14: "Eólico"},
        3: {1: "TOTAL", 2: 1, 3: 2, 13: "Maule", 14: 3},
        4: {1: 2017, 2: "Gas", 3: "Solar", 13: 42, 14: 8},
        5: {1: "Atacama", 2: 4, 13: "Total SEN", 14: 5},
    }
    data_dir = write_tables(
        tmp_path, sheet_cells=build_sheet_cells("capacity_region", blocks)
    )
    capacity_df = tidy.extract_capacity_region(spark, data_dir)
    assert collect_sorted_rows(
        capacity_df, "year(fecha)", "region", "tecnologia", "capacidad_mw"
    ) == [
        (2015, "Atacama", "Gas Natural", 2),
        (2015, "Atacama", "Solar", 1),
        (2016, "Maule", "Eólica", 3),
        (2016, "Total SEN", "Eólica", 5),
        (2017, "Atacama", "Gas Natural", 4),
    ]


def test_extracts_readings_from_custom_layout(spark, tmp_path):
    island_layout = YearMatrixLayout(
        number=9,
        name="island",
        subject="generation",
        sheets=(0,),
        systems=("Isla",),
        panels=(4, 8),
        header_row=0,
        width=2,
    )
    grid = {0: {5: "Solar", 9: "Gas"}, 1: {4: 2020, 5: 1, 6: 99, 8: 2021, 9: 2}}
    tables = open_tables(
        spark,
        write_tables(
            tmp_path, sheet_cells=build_sheet_cells("island", grid, sheet_no=0)
        ),
    )
    readings_df = extract_readings(
        tables["sheet_cells"], read_vocabulary(spark, {}), [island_layout]
    )
    assert collect_sorted_rows(
        readings_df, "year(fecha)", "sistema", "item", "medida"
    ) == [
        (2020, "Isla", "Solar", 1),
        (2021, "Isla", "Gas Natural", 2),
    ]


def test_dry_run_flags_alias_of_undefined_technology(spark, tmp_path):
    vocabulary = [
        term
        for term in build_default_vocabulary()
        if term[:2] != ("Solar", "technology")
    ]
    data_dir = write_tables(tmp_path, sheet_cells=delivery(1), vocabulary=vocabulary)
    assert collect_sorted_rows(dry_run(spark, data_dir), "status") == [("invalid",)]


def test_cells_are_deduplicated_and_cleansed_by_type(answer):
    values = [" Setiembre ", "2.02e3", ("number", "0.0000025"), "1,5", -1, "1e14", True]
    cleansed_rows = answer(
        tidy.cleanse_cells, sheet_cells=build_sheet_cells(None, {0: values}) * 2
    )
    assert [row[4:] for row in cleansed_rows] == [
        ("setiembre", "not_numeric", None, None, 9),
        ("2.02e3", "ok", 2020, 2020, None),
        (None, "ok", Decimal("0.000002"), None, None),
        ("1,5", "not_numeric", None, None, None),
        (None, "negative", None, None, None),
        ("1e14", "overflow", None, None, None),
        (None, "not_numeric", None, None, None),
    ]


def test_renewable_share_uses_latest_readings_and_excludes_rejected_sources(answer):
    def build_edition(source_id, file_seq, *year_rows):
        grid = dict(enumerate([["Año", "Solar", "Carbón"], *year_rows], 2))
        return build_sheet_cells(
            "generation", grid, source_id=source_id, file_seq=file_seq
        )

    cells = build_edition(1, 1, [2020, 99, 30], [2021, 0, 0]) + build_edition(
        1, 2, [2020, 20]
    )
    cells += build_edition(2, 3, [2020, "-", 30], [2022, "-", 5]) + build_edition(
        3, 4, [2020, 7], [2021, -1]
    )
    assert answer(tidy.renewable_share_from_sheets, sheet_cells=cells) == [
        (2020, 2, 80, 20, 0.25),
        (2021, 1, 0, 0, None),
        (2022, 1, 5, 0, 0.0),
    ]


def test_layout_counts_as_delivered_regardless_of_cell_content(answer):
    cells = [
        *build_sheet_cells("generation", {2: ["Año", "Solar"]}, file_seq=1),
        *build_sheet_cells("sales", {3: [("number", None)]}, file_seq=2),
        *build_sheet_cells("capacity_system", {0: ["Portada"]}, file_seq=3, sheet_no=0),
        *build_sheet_cells(
            "capacity_region", {5: {12: "between the panels"}}, file_seq=4
        ),
        *build_sheet_cells(None, {3: [2020, 1]}, file_seq=5, source_id=2),
        *build_sheet_cells("Sales", {3: [2020, "Enero", 7]}, file_seq=6, source_id=2),
    ]
    assert answer(dry_run, sheet_cells=cells) == [
        (1, "ok", 0, *[0] * 7),
        (2, "missing_input", 4, *[0] * 7),
    ]
