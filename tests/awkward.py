"""A small dataset with a high density of edge cases and invalid values.

All of the data is synthetic, including the corrupted text.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from random import Random

from tests.builders import Grid, build_sheet_cells, staged, build_workbook_rows
from tidygrid.functions.periods import MONTH_NAMES
from tidygrid.model.terms import NATIONAL_GRID

MAX_MEASURE_TEXT = "99999999999999.999999"

VALID_MEASURES = [
    0,
    3,
    12.5,
    2020,
    " 7.25\xa0",
    "+.5",
    "5.",
    "1e1",
    "0.0000025",
    "-0.0000005",
    MAX_MEASURE_TEXT,
]
NON_NUMERIC_VALUES = [
    None,
    "",
    " ",
    "-",
    "1,5",
    "1d",
    "NaN",
    True,
    ("error", "#N/A"),
    ("number", None),
]
OUT_OF_RANGE_MEASURES = [-1, "-6E-7", "1E+21", "-9.9E+307", "99999999999999.9999995"]
HEADERS = [
    "Solar",
    " EÓLICA* ",
    "Petróleo",
    "Diesel",
    "Gas\xa0Natural",
    "carbo\u0301n",
    "Biomasa",
]
INVALID_HEADERS = [None, "Nuclear", "Gas  Natural", "*", 5]
YEARS = [
    2018,
    2019,
    2019,
    2020,
    "2021.0",
    " 2.022e3",
    "2018*",
    2020.5,
    1899,
    None,
    "Nota",
]
REGIONS = [
    "Maule",
    "Ñuble",
    "Biobío",
    "Atacama",
    "Atacma",
    "Atcma",
    "Todas las regiones",
    "",
]
EDGE_CASE_REGIONS = [
    "BIOBIO",
    "Biobi\u0301o",
    " maule\t",
    "x" * 101,
    "\U0001f50c" * 100,
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate rows for every input table except the vocabulary."""
    rng = Random(seed)
    cells = _cells(rng)
    workbooks = build_workbook_rows(cells)
    for workbook, content in zip(
        workbooks[::-7], (None, b"", b"<html>", workbooks[0]["content"][:200])
    ):
        workbook["content"] = content
    for workbook in workbooks:
        workbook["landed_at"] = _random_timestamp(rng)
    tables = {
        "sheet_cells": cells + rng.sample(cells, 200),
        "workbooks": workbooks,
        "staged_rows": _random_staged_rows(rng),
        **_warehouse(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _random_timestamp(rng: Random) -> datetime:
    quarter_boundaries = [
        datetime(2024, 4, 1),
        datetime(2024, 7, 1),
        datetime(2025, 10, 1),
    ]
    return rng.choice(quarter_boundaries) + timedelta(
        seconds=rng.choice([-1, 0, 86400])
    )


def _cells(rng: Random) -> list[dict]:
    """Generate cells: sources 1-4 are valid, 5-6 misspell regions, the rest have invalid values."""
    file_seqs = count(1)
    cells = []
    for source_id in range(1, 10):
        for layout in (
            "capacity_region",
            "generation",
            "sales",
            "capacity_system",
            "other",
            None,
        ):
            if (source_id, layout) in ((4, "sales"), (9, "generation")):
                continue
            for _ in range(rng.choice([1, 2, 3]) if layout else 1):
                file_metadata = {"file_seq": next(file_seqs), "source_id": source_id}
                for sheet_no in range(5) if layout == "capacity_system" else (1,):
                    grid = _random_grid(rng, layout, source_id)
                    cells += build_sheet_cells(
                        layout, grid, sheet_no=sheet_no, **file_metadata
                    )
    for original_seq in (2, 2, 5):
        duplicate_seq = next(file_seqs)
        cells += [
            cell | {"file_seq": duplicate_seq}
            for cell in cells
            if cell["file_seq"] == original_seq
        ]
    for layout in ("generation", "sales", "capacity_system", "capacity_region"):
        for source_id in (1, 10):
            cover_sheet = {
                "file_seq": next(file_seqs),
                "source_id": source_id,
                "sheet_no": 0,
            }
            cells += build_sheet_cells(
                layout, {1: ["Sin datos", ("date", "2024-02-29")]}, **cover_sheet
            )
    return cells


def _random_grid(rng: Random, layout: str | None, source_id: int) -> Grid:
    measures = (
        VALID_MEASURES * 2
        + NON_NUMERIC_VALUES
        + (OUT_OF_RANGE_MEASURES if source_id > 6 else [])
    )
    headers = HEADERS * 2 + (INVALID_HEADERS if source_id > 7 else [])
    if layout == "sales":
        months = [*MONTH_NAMES[:3], "SETIEMBRE ", "Sep", "Total", 1, None]
        return {
            row: [rng.choice(YEARS + [None] * 9), rng.choice(months)]
            + rng.choices(measures + [None] * 20, k=8)
            for row in range(1, 14)
        }
    if layout != "capacity_region":
        body = {
            row: [rng.choice(YEARS), *rng.choices(measures, k=15)]
            for row in range(1, 7)
        }
        return body | {2: [2017, *rng.choices(headers, k=15)]}

    labels = REGIONS + [" TOTAL", "Total SEN", "42", 42, None]
    labels += {
        2: ["Tarapacá"],
        3: ["TARAPACA"],
        5: EDGE_CASE_REGIONS[:3] * 3,
        6: EDGE_CASE_REGIONS,
    }.get(source_id, [])

    def generate_panel_row() -> list:
        if rng.random() < 0.25:
            return [rng.choice(YEARS[:6]), *rng.choices(headers, k=11)]
        return [rng.choice(labels), *rng.choices(measures, k=11)]

    return {row: generate_panel_row() + generate_panel_row() for row in range(12)}


def _random_staged_rows(rng: Random) -> list[dict]:
    """Generate rows: sources 1-3 are valid, 4 misspells regions, the rest also fail validation."""
    invalid_values = {
        "subject": ["Sales", ""],
        "fecha": [None, date(1899, 12, 31), date(2101, 1, 1)],
        "sistema": [None, "\xa0", "sic", "y" * 101],
        "tecnologia": [None, "", "solar", "Libre"],
        "tipo_cliente": [None, " ", "Solar"],
        "region": [None, "x" * 101],
        "nivel_geografico": [None, "region", "z" * 21],
        "medida": [None, Decimal("-0.000001")],
    }
    dates = [
        date(1900, 1, 1),
        date(2020, 1, 1),
        date(2020, 1, 15),
        date(2020, 12, 31),
        date(2100, 12, 31),
    ]
    rows = []
    for row_seq in rng.sample(range(-50, 5000), 1500):
        source_id = rng.choice([1, 1, 1, 2, 3, 4, 4, 5, 6])
        subjects = ["sales"] if source_id == 3 else ["generation", "sales", "capacity"]
        row = staged(
            row_seq,
            rng.choice(["0", "1.5", "1.5", "2", MAX_MEASURE_TEXT]),
            source_id=source_id,
            staged_at=_random_timestamp(rng),
            subject=rng.choice(subjects),
            fecha=rng.choice(dates),
            sistema=rng.choice([NATIONAL_GRID, "SING"]),
            tecnologia=rng.choice(["Solar", "Eólica", "Petcoke"]),
            tipo_cliente=rng.choice(["Libre", "Total", "Distribuidor"]),
            region=rng.choice(
                {
                    2: ["BIOBIO", "ñuble", "", EDGE_CASE_REGIONS[-1]],
                    4: EDGE_CASE_REGIONS[:2],
                }.get(source_id, REGIONS[:3])
            ),
            nivel_geografico=rng.choice(["SISTEMA", "REGION"]),
        )
        if source_id > 4:
            row |= {
                column: rng.choice(values)
                for column, values in invalid_values.items()
                if rng.random() < 0.1
            }
        rows.append(row)
    return rows + rng.choices(rows, k=100) + [staged(9000, None, source_id=7)]


def _warehouse(rng: Random) -> dict[str, list]:
    days = [
        date(year, month, 1)
        for year in (2019, 2020, 2021, 2023)
        for month in range(1, 13)
    ]
    days += [
        date(2020, 1, 1),
        date(2020, 12, 31),
        date(1899, 12, 31),
        date(2100, 12, 31),
    ]
    dimensions = {
        "dim_date": [
            (
                3 * index,
                day,
                rng.choice([day.year] * 9 + [0]),
                index % 6,
                index % 14,
                MONTH_NAMES[day.month - 1],
            )
            for index, day in enumerate(days)
        ],
        "dim_sistema": [
            (0, " sistema electrico nacional", None, "Perú"),
            (4, "SIC", "Antigua", "Chile"),
            (5, "sic", None, "Chile"),
        ],
        "dim_tecnologia": [
            (1, "Solar", "Renovable no convencional", "Sol", True),
            (2, "EOLICA", None, None, True),
            (7, "Eólica", None, "Viento", False),
            (8, "Gas\xa0Natural", "Térmica fósil", None, False),
            (9, "Olas", "Térmica fósil", "Sol", False),
        ],
        "dim_tipo_cliente": [(1, "total ", None, None), (2, "Libre", "", "d" * 300)],
        "dim_region": [
            (1, "Perú", EDGE_CASE_REGIONS[-1], "Maule"),
            (2, "CHILE", None, "Biobio"),
            (3, "Chile", "Centro Sur", "Biobío"),
            (6, "Chile", "Centro Sur", "Maule"),
        ],
    }

    def sample_foreign_key(table: str) -> int:
        return 999 if rng.random() < 0.01 else rng.choice(dimensions[table])[0]

    def generate_fact_rows(
        n_rows: int, *dim_tables: str, with_geo_level: bool = False
    ) -> list[tuple]:
        measures = [
            "0",
            "-2",
            "0.5",
            "1",
            "2",
            "2",
            "2",
            "2",
            "2.000001",
            "8",
            "8.000001",
            MAX_MEASURE_TEXT,
        ]
        return [
            (
                fact_id,
                rng.choice([1] * 40 + [2] * 12 + [3, 4, 5, 10, 11]),
                *map(sample_foreign_key, ("dim_date", "dim_sistema", *dim_tables)),
                *(
                    [rng.choice(["SISTEMA", "REGION"] * 5 + ["REGION ", ""])]
                    if with_geo_level
                    else []
                ),
                Decimal(rng.choice(measures)),
            )
            for fact_id in rng.sample(range(10 * n_rows), n_rows)
        ]

    return dimensions | {
        "fact_generacion_electrica": generate_fact_rows(500, "dim_tecnologia"),
        "fact_ventas_energia": generate_fact_rows(700, "dim_tipo_cliente"),
        "fact_capacidad_instalada": generate_fact_rows(
            900, "dim_tecnologia", "dim_region", with_geo_level=True
        ),
    }
