"""Tests for diagnostic reports, using small input sheets and hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

from tests.builders import delivery, build_sheet_cells, build_workbook_rows
from tests.stars import SEN, generated, star
from tidygrid.plans.extraction import findings, outline, tidy
from tidygrid.plans.landing import deliveries
from tidygrid.plans.loading import loads
from tidygrid.streaming.landing import stream_source_ready

LEDGER = {
    3: [2020, "Enero", 0, None, 9],
    4: ["2021*", "Febrero", "1,5", None, 8],
    5: [None, "Mar", 1, 2],
}


def test_layout_with_cells_or_non_null_content_is_not_missing(answer):
    cells = [cell for cell in delivery(1) if "capacity" in cell["layout"]]
    generation, sales, *_ = build_workbook_rows(delivery(1))
    files = [generation | {"content": b""}, sales | {"content": None}]
    warehouse_tables = star([generated(2, 2020, "Solar", 1)])
    assert answer(
        deliveries.missing_inputs,
        sheet_cells=cells,
        workbooks=files,
        **warehouse_tables
    ) == [
        (1, "sales", False),
        *(
            (2, layout, True)
            for layout in ("capacity_region", "capacity_system", "generation", "sales")
        ),
    ]


def test_source_is_ready_as_soon_as_all_layouts_arrive(answer):
    files = build_workbook_rows(
        delivery(1) + build_sheet_cells("sales", {0: [1]}, file_seq=19) + delivery(2)
    )
    landed_files = [
        file | {"landed_at": datetime(2025, 1, day)}
        for day, file in enumerate(files, 1)
    ]
    landed_files[-1]["content"] = landed_files[-3]["layout"] = None
    assert answer(stream_source_ready, workbooks=landed_files) == [
        (1, 5, 4, "", datetime(2025, 1, 4)),
        (2, 2, 2, "capacity_region,sales", None),
    ]


def test_edition_changes_ignores_column_order_and_header_aliases(answer):
    editions = {
        1: {2: ["Año", "Gas", "Solar", "Carbón"], 3: [2020, 1, 2, 3]},
        5: {
            2: ["Año", "Solar", "Gas Natural", "Eólica", "Carbón"],
            3: [2020, 7, 1, 4, -3],
        },
        9: {0: ["Sin datos"]},
    }
    cells = [
        cell
        for file_seq, grid in editions.items()
        for cell in build_sheet_cells("generation", grid, file_seq=file_seq)
    ]
    assert [
        row[2:] for row in answer(deliveries.edition_changes, sheet_cells=cells)
    ] == [(5, 1, 1, 1, 1, 1, 5), (9, 5, 0, 3, 0, 0, 0)]


def test_duplicate_workbooks_match_on_exact_cells_regardless_of_source(answer):
    cells = (
        build_sheet_cells("sales", {0: [5, "a"]}, file_seq=1)
        + build_sheet_cells(
            None, {0: [5, "a", ("number", None)]}, file_seq=2, source_id=9
        )
        * 2
        + build_sheet_cells("sales", {0: [5.0, "a"]}, file_seq=3)
        + [
            cell
            for file_seq in (4, 5)
            for cell in build_sheet_cells(
                "sales", {0: [("number", None)]}, file_seq=file_seq
            )
        ]
    )
    assert answer(deliveries.duplicate_workbooks, sheet_cells=cells) == [(2, 1, 2, 2)]


def test_printed_total_tolerance_is_inclusive(answer):
    rows = {
        3: {3: 1, 4: 2, 5: 3.01},
        4: {3: 5, 4: -2, 5: 3.02},
        5: {5: 9},
        6: {3: 1, 4: "1e20", 5: 1},
    }
    assert answer(
        findings.printed_total_check, sheet_cells=build_sheet_cells("sales", rows) * 2
    ) == [(1, "sales", 1, 1, 4, Decimal("3.02"), 3, 2, Decimal("0.02"))]


def test_total_is_reported_as_skipped_only_when_needed_as_fallback(answer):
    rows = {3: [2020, "Enero", 0, " ", "s/i"], 4: [None, "Febrero", "1,5", None, "-"]}
    skipped = answer(
        findings.skipped_cells, sheet_cells=build_sheet_cells("sales", rows) * 2
    )
    assert [(row[3], row[6].month, *row[8:]) for row in skipped] == [
        (4, 1, " ", False),
        (3, 2, "1,5", True),
        (5, 2, "-", False),
    ]


HEADERS = {
    2: ["Año", "EÓLICA*", " eolica", "Gas  Natural", None, "Nada"],
    3: [2020, 1, -2, 3, 4],
}


def test_header_inventory_counts_only_columns_with_readings(answer):
    assert answer(
        findings.header_inventory,
        sheet_cells=build_sheet_cells("generation", HEADERS) * 2,
    ) == [
        ("generation", None, None, 0, 1, 1, 1),
        ("generation", "eolica", "Eólica", 2, 1, 1, 2),
        ("generation", "gas  natural", None, 1, 1, 1, 1),
    ]


def test_sheet_headers_includes_unknown_header_without_readings(answer):
    headers = answer(
        outline.sheet_headers, sheet_cells=build_sheet_cells("generation", HEADERS)
    )
    assert [(row[3], row[-1]) for row in headers] == [
        (2, "Eólica"),
        (3, "Eólica"),
        (4, None),
        (6, None),
    ]


def test_capacity_uses_separate_sheet_and_headers_per_system(answer):
    sheets = {
        1: {2: {2: "Solar", 11: "Gas"}, 3: {1: 2020, 2: 0, 11: 5}, 4: ["2021*", 3]},
        3: {2: ["Año", "Carbón", "Solar"], 3: [2019, 4, -1]},
        4: {2: ["Año", "Solar"], 3: [2020, 6]},
    }
    cells = [
        cell
        for sheet_no, grid in sheets.items()
        for cell in build_sheet_cells("capacity_system", grid, sheet_no=sheet_no)
    ]
    assert [
        row[5:] for row in answer(tidy.extract_capacity_system, sheet_cells=cells)
    ] == [
        (date(2020, 12, 31), SEN, "Solar", "Todas las regiones", "SISTEMA", 0),
        (date(2019, 12, 31), "SING", "Carbón", "Todas las regiones", "SISTEMA", 4),
    ]


def test_staged_readings_are_ordered_by_layout_then_edition(answer):
    cells = delivery(1) + build_sheet_cells(
        "capacity_system", {2: ["Año", "Solar"], 3: [2020, 8]}, file_seq=99
    )
    rows = answer(tidy.stage_readings, sheet_cells=cells)
    assert [(row[0], row[-1]) for row in rows] == [
        (1, 5),
        (2, 7),
        (3, 9),
        (4, 8),
        (5, 1),
    ]


def test_forward_fill_ignores_malformed_year(answer):
    years = answer(
        outline.carried_years, sheet_cells=build_sheet_cells("sales", LEDGER)
    )
    assert [row[4:] for row in years] == [(1, 2020, 3, None), (2, 2020, 3, "2021*")]


def test_zero_detail_value_suppresses_total_fallback(answer):
    assert answer(
        outline.total_fallbacks, sheet_cells=build_sheet_cells("sales", LEDGER)
    ) == [(1, 1, 2020, 1, 1)]


BLOCKS = {
    0: ["Maule", 1],
    1: [2020, "Solar"],
    2: ["Maule", 1],
    3: ["TOTAL", 1],
    4: [2021, "Solar"],
}


def test_region_block_ends_at_next_year_header(answer):
    blocks = answer(
        outline.region_blocks, sheet_cells=build_sheet_cells("capacity_region", BLOCKS)
    )
    assert [row[3:] for row in blocks] == [
        (1, 1, 2020, 1, 2, 2),
        (4, 1, 2021, 0, None, None),
    ]


def test_dropped_rows_include_reason(answer):
    cells = build_sheet_cells("sales", LEDGER) + build_sheet_cells(
        "capacity_region", BLOCKS, file_seq=2
    )
    assert [
        (row[3], *row[6:]) for row in answer(outline.dropped_rows, sheet_cells=cells)
    ] == [
        (5, "no_month", None, 2),
        (0, "no_year", "Maule", 1),
        (3, "total", "TOTAL", 1),
    ]


def test_source_with_invalid_reading_is_rejected_despite_later_correction(answer):
    correction = build_sheet_cells(
        "generation", {2: ["Año", "Solar"], 3: [2020, 1]}, source_id=2, file_seq=29
    )
    cells = delivery(1, ["Biobío", "BIOBIO"]) * 2 + delivery(2, solar=-1) + correction
    cells += build_sheet_cells(None, {0: [1]}, source_id=3, file_seq=30)
    assert answer(loads.dry_run, sheet_cells=cells) == [
        (1, "ok", 0, 5, 0, 1, 1, 3, 2, 1),
        (2, "rejected", 0, 5, 1, 1, 1, 2, 1, 1),
        (3, "missing_input", 4, 0, 0, 0, 0, 0, 0, 0),
    ]
    assert answer(loads.load_refusals, sheet_cells=cells)[:3] == [
        (1, "conflict", "colliding_grains", 1),
        (2, "rejected", "negative", 1),
        (3, "missing_input", "capacity_region", 1),
    ]
