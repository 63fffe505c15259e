"""Tests that shifted sheets are detected and realigned to yield the same readings as unshifted ones."""

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    delivery,
    collect_sorted_rows,
    build_sheet_cells,
    write_tables,
)
from tidygrid.model.inputs import POSITION_KEYS
from tidygrid.operators.alignment import SHEET_KEYS, locate_tables, realign
from tidygrid.operators.readings import extract_readings
from tidygrid.plans.extraction.recovery import layout_recovery, recovered_readings
from tidygrid.plans.loading.loads import load_sheets
from tidygrid.sources.scratch import Scratch
from tidygrid.sources.tables import open_tables


def shift_cells(cells, row_offset, col_offset):
    return [
        cell
        | {"row_no": cell["row_no"] + row_offset, "col_no": cell["col_no"] + col_offset}
        for cell in cells
    ]


def test_locates_tables_despite_year_like_values(spark, tmp_path):
    matrix = {
        0: ["Solar"],
        2: [None, "Gas", "Solar"],
        3: [2020, 1999, 2],
        4: [2021, 3, 4],
        5: ["2022*", 2000],
    }
    ledger = {3: [2020, "Ene", 1], 4: [None, "Febrero", 2021], 5: [None, "Marzo", 3]}
    blocks = {
        0: {1: 2020, 2: "Gas", 13: 2021, 14: "Solar"},
        1: {1: "Maule", 2: 2000, 13: "Maule", 14: 1},
    }
    cells = (
        build_sheet_cells("generation", matrix, file_seq=1)
        + shift_cells(build_sheet_cells("generation", matrix, file_seq=2), 1, 0) * 2
        + shift_cells(build_sheet_cells("sales", ledger, file_seq=3), -2, -1)
        + shift_cells(build_sheet_cells("capacity_region", blocks, file_seq=4), 500, 30)
        + build_sheet_cells("sales", {3: ["Sin datos", ("number", None)]}, file_seq=5)
        + build_sheet_cells(None, matrix, file_seq=6)
    )
    data_dir = write_tables(tmp_path, sheet_cells=cells)
    report_df = layout_recovery(spark, data_dir).drop(
        "sheet_no", "source_id", "layout", "votes"
    )
    assert collect_sorted_rows(report_df) == [
        (1, "in_place", 2, 1, "1", 0, 0, None, None, None, None),
        (2, "shifted", 3, 1, "1", 1, 0, 0, 4, 4, 0),
        (3, "shifted", 0, 0, "0", -2, -1, 0, 0, 2, 0),
        (4, "shifted", 500, 31, "31,43", 0, 30, 0, 0, 2, 0),
        (5, "not_found", *[None] * 9),
    ]
    recovered_df = recovered_readings(spark, data_dir).where("file_seq = 4")
    assert collect_sorted_rows(
        recovered_df, "row_no", "col_no", "year(fecha)", "item", "medida"
    ) == [
        (501, 32, 2020, "Gas Natural", 2000),
        (501, 44, 2021, "Solar", 1),
    ]


def test_realign_restores_shifted_sample_sheets(spark, sample_data):
    tables = open_tables(spark, sample_data)
    scratch = Scratch(spark)
    vocabulary_df = tables["vocabulary"]
    locations_df = scratch.keep(locate_tables(tables["sheet_cells"], vocabulary_df))
    aligned_df = locations_df.where("status = 'in_place'")
    assert aligned_df.count() > 0.95 * locations_df.count()

    cells_df = scratch.keep(
        tables["sheet_cells"].join(aligned_df, list(SHEET_KEYS), "semi")
    )
    shifted_row_no = F.expr(
        "row_no + if(layout = 'capacity_region', 0, pmod(hash(file_seq, sheet_no), 9))"
    )
    shifted_df = cells_df.withColumns(
        {
            "row_no": shifted_row_no,
            "col_no": F.expr("col_no + pmod(hash(file_seq), 6) - 1"),
        }
    )
    realigned_df = realign(
        shifted_df, scratch.keep(locate_tables(shifted_df, vocabulary_df))
    )
    compare_cols = (
        *POSITION_KEYS,
        "fecha",
        "sistema",
        "item",
        "region",
        "medida",
        "reason",
    )
    expected = collect_sorted_rows(
        extract_readings(cells_df, vocabulary_df), *compare_cols
    )
    assert (
        collect_sorted_rows(
            extract_readings(realigned_df, vocabulary_df), *compare_cols
        )
        == expected
    )


def test_load_accepts_shifted_sheets_only_with_realignment(spark, tmp_path):
    data_dir = write_tables(tmp_path, sheet_cells=shift_cells(delivery(1), 1, 0))
    for realign_sheets, status in ((False, "rejected"), (True, "ok")):
        summary_df = load_sheets(
            spark, data_dir, dry_run=True, realign_sheets=realign_sheets
        )
        assert collect_sorted_rows(summary_df, "status", "readings") == [(status, 4)]


def panels(*panel_specs):
    """Build a regional sheet from (start column, block count) pairs, with two readings per block."""
    grid = {}
    for panel, (start_col, block_count) in enumerate(panel_specs):
        for block in range(block_count):
            rows = ([2000 + 5 * panel + block, "Solar", "Gas"], ["Maule", 1, 2])
            for row_no, row in enumerate(rows, 2 * block):
                grid.setdefault(row_no, {}).update(enumerate(row, start_col))
    return build_sheet_cells("capacity_region", grid, file_seq=13)


@pytest.mark.parametrize(
    "layout, report, regional_readings",
    [
        ([(1, 1), (14, 1)], ("shifted", "1,14", 2, 4), 4),
        ([(1, 1), (14, 2)], ("shifted", "1,14", 2, 6), 6),
        ([(2, 2), (12, 1)], ("shifted", "2,12", 0, 6), 6),
        ([(15, 1)], ("shifted", "15", 0, 2), 2),
        ([(1, 1), (14, 2), (27, 2)], ("unsafe", "14,27", 2, 8), 2),
    ],
)
def test_realigns_panels_independently_unless_readings_would_be_lost(
    spark, tmp_path, layout, report, regional_readings
):
    other_cells = [cell for cell in delivery(1) if cell["layout"] != "capacity_region"]
    data_dir = write_tables(tmp_path, sheet_cells=other_cells + panels(*layout))
    report_df = layout_recovery(spark, data_dir).where("file_seq = 13")
    assert collect_sorted_rows(
        report_df, "status", "panel_cols", "accepted_as_sent", "accepted_realigned"
    ) == [report]
    summary_df = load_sheets(spark, data_dir, dry_run=True, realign_sheets=True)
    assert collect_sorted_rows(summary_df, "status", "capacity_region_rows") == [
        ("ok", regional_readings)
    ]
