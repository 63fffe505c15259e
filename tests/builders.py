"""Builders for small test inputs: rows, sheets and .xlsx files. All test values are synthetic."""

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from itertools import groupby
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tidygrid.model import DECLARED_SCHEMAS
from tidygrid.model.terms import NATIONAL_GRID
from tidygrid.model.vocabulary import build_default_vocabulary

LANDED_AT = datetime(2025, 1, 15, 12)

# Maps row number to values: a sequence starting at column 1, or a mapping keyed by column number.
Grid = Mapping[int, Sequence | Mapping[int, object]]


def write_table(
    path: Path, table_name: str, rows: Iterable[Mapping | Sequence]
) -> None:
    """Write rows, given by column name or in column order, with a table's declared schema."""
    schema = to_arrow_schema(DECLARED_SCHEMAS[table_name].toNullable())
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: Iterable) -> Path:
    """Write every input table to `folder`. Omitted tables are empty, except for the vocabulary."""
    tables = {"vocabulary": build_default_vocabulary(), **tables}
    for name in DECLARED_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return folder


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def build_sheet_cells(
    layout: str | None,
    grid: Grid,
    *,
    file_seq: int = 1,
    source_id: int = 1,
    sheet_no: int = 1,
) -> list[dict]:
    """Build one sheet's cell records. Values are strings, numbers, bools, None or (kind, text)."""
    sheet_metadata = {
        "source_id": source_id,
        "layout": layout,
        "file_seq": file_seq,
        "file_path": f"landing/{source_id}/{file_seq}.xlsx",
        "landed_at": LANDED_AT,
        "sheet_no": sheet_no,
    }
    return [
        sheet_metadata | {"row_no": row_no, "col_no": col_no} | _to_typed_cell(value)
        for row_no, row in grid.items()
        for col_no, value in (
            row.items() if isinstance(row, Mapping) else enumerate(row, 1)
        )
        if value is not None
    ]


def _to_typed_cell(value: object) -> dict:
    match value:
        case (kind, text):
            return {"kind": kind, "cell_value": text}
        case bool():
            return {"kind": "bool", "cell_value": str(value).upper()}
    return {
        "kind": "text" if isinstance(value, str) else "number",
        "cell_value": str(value),
    }


def delivery(
    source_id: int, regions: Sequence[str] = ("Maule",), solar: object = 5
) -> list[dict]:
    """Build the cells of a source's four workbooks, with one measure per region and subject."""
    region_grid = {0: [2020, "Solar"]} | {
        row: [name, row] for row, name in enumerate(regions, 1)
    }
    grids = {
        "generation": {2: ["Año", "Solar"], 3: [2020, solar]},
        "sales": {3: [2020, "Enero", 7]},
        "capacity_system": {2: ["Año", "Solar"], 3: [2020, 9]},
        "capacity_region": region_grid,
    }
    return [
        cell
        for index, (layout, grid) in enumerate(grids.items())
        for cell in build_sheet_cells(
            layout, grid, source_id=source_id, file_seq=10 * source_id + index
        )
    ]


def staged(row_seq: int, medida: object = 1, **overrides: object) -> dict:
    """Build a staged generation row with valid defaults, then apply `overrides`."""
    return {
        "row_seq": row_seq,
        "source_id": 1,
        "staged_at": LANDED_AT,
        "subject": "generation",
        "fecha": date(2020, 12, 31),
        "sistema": NATIONAL_GRID,
        "tecnologia": "Solar",
        "medida": None if medida is None else Decimal(medida),
    } | overrides


def build_workbook_rows(cells: Iterable[dict]) -> list[dict]:
    """Build the `workbooks` rows whose .xlsx content parses to the given cells."""
    metadata_columns = ("file_seq", "source_id", "layout", "file_path", "landed_at")
    cells_by_file: dict[int, list[dict]] = {}
    for cell in cells:
        cells_by_file.setdefault(cell["file_seq"], []).append(cell)
    return [
        {name: file_cells[0][name] for name in metadata_columns}
        | {"content": build_xlsx_from_cells(file_cells)}
        for file_cells in cells_by_file.values()
    ]


def build_xlsx_from_cells(cells: Sequence[dict]) -> bytes:
    """Serialize the cells to an .xlsx workbook."""
    cells_by_position = {
        (cell["sheet_no"], cell["row_no"], cell["col_no"]): cell for cell in cells
    }
    sheets = [""] * (max(cells_by_position)[0] + 1)
    for (sheet_no, row_no), positions in groupby(
        sorted(cells_by_position), key=lambda pos: pos[:2]
    ):
        cells_xml = "".join(_cell_xml(cells_by_position[pos]) for pos in positions)
        sheets[sheet_no] += f'<row r="{row_no + 1}">{cells_xml}</row>'
    return build_xlsx_archive(sheets)


def _cell_xml(cell: dict) -> str:
    high, low = divmod(cell["col_no"], 26)
    address = f"{chr(64 + high) if high else ''}{chr(65 + low)}{cell['row_no'] + 1}"
    text = cell["cell_value"]
    match cell["kind"]:
        case _ if text is None:
            fragment = "><f>A1</f>"
        case "text":
            fragment = (
                f't="inlineStr"><is><t xml:space="preserve">{escape(text)}</t></is>'
            )
        case "bool":
            fragment = f't="b"><v>{int(text == "TRUE")}</v>'
        case "error":
            fragment = f't="e"><v>{text}</v>'
        case "date":
            fragment = (
                f's="1"><v>{(date.fromisoformat(text) - date(1899, 12, 30)).days}</v>'
            )
        case _:
            fragment = f"><v>{text}</v>"
    return f'<c r="{address}" {fragment}</c>'


def build_xlsx_archive(sheets: Sequence[str], shared_strings: str = "") -> bytes:
    """Build a workbook from each sheet's row XML. Style 1 is a date, and style 2 a percentage.

    Worksheet parts are numbered in reverse to simulate a workbook whose tabs have been reordered.
    """
    schema_url = "http://schemas.openxmlformats.org"
    main_xmlns = f'xmlns="{schema_url}/spreadsheetml/2006/main"'
    rels_ns = f"{schema_url}/officeDocument/2006/relationships"

    def build_relationships_xml(targets: Iterable[tuple[str, str]]) -> str:
        entries_xml = "".join(
            f'<Relationship Id="r{index}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        )
        namespace = f"{schema_url}/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{entries_xml}</Relationships>'

    sheet_paths = [
        f"worksheets/sheet{len(sheets) - index}.xml" for index in range(len(sheets))
    ]
    sheets_xml = "".join(
        f'<sheet name="Hoja{index}" r:id="r{index}"/>' for index in range(len(sheets))
    )
    formats_xml = "".join(f'<xf numFmtId="{format_id}"/>' for format_id in (0, 14, 9))
    parts = {
        "_rels/.rels": build_relationships_xml([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            [("worksheet", path) for path in sheet_paths]
            + [("styles", "styles.xml"), ("sharedStrings", "/xl/strings.xml")]
        ),
        "xl/styles.xml": f"<styleSheet {main_xmlns}><cellXfs>{formats_xml}</cellXfs></styleSheet>",
        "xl/strings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
    } | {
        f"xl/{path}": f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>"
        for path, rows_xml in zip(sheet_paths, sheets)
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, text in parts.items():
            archive.writestr(path, text)
    return buffer.getvalue()
