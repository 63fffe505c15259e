"""Decode the stored cell values of .xlsx files inside Spark tasks.

This module is sent to the executors with the task, so it imports nothing else from the package.
"""

import io
import posixpath
import re
import zipfile
from collections import deque
from collections.abc import Iterable, Iterator
from datetime import date, timedelta
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.parsers import expat

import pyarrow as pa

Cell = tuple[int, int, int, str, str]

# IDs of the built-in date and time number formats.
DATE_FORMAT_IDS = range(14, 23)

# A task flushes its buffer when it reaches this many cells or characters of cell text.
BATCH_ROWS = 100_000
MAX_BATCH_CHARS = 2**23

# Values of a decoded row's `route`. `EARLY` cells were flushed before their file was fully read.
CELL = "cell"
EARLY = "early"
READABLE = "readable"
UNREADABLE = "unreadable"

_ESCAPED_CONTROL_PATTERN = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")
_PARSER_OUT_OF_MEMORY = expat.errors.codes[expat.errors.XML_ERROR_NO_MEMORY]
_NULL_CELL = (None,) * 5

_CELL_STRUCT = pa.struct(
    {
        "sheet_no": pa.int32(),
        "row_no": pa.int32(),
        "col_no": pa.int32(),
        "kind": pa.string(),
        "cell_value": pa.string(),
    }
)
_STATUS_STRUCT = pa.struct(
    {"route": pa.string(), "problem": pa.string(), "cell_count": pa.int64()}
)


class UnreadableWorkbookError(Exception):
    """Raised when the content is not a complete, valid .xlsx file."""


class _CellChunk(NamedTuple):
    """Rows from one file that share a status, with their total character count."""

    status: tuple[str, str | None, int | None]
    cells: list[tuple]
    characters: int = 0


def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode each file's `content` into one row per cell, followed by a trailer row with no cell.

    The trailer holds the `cell_count` of the preceding rows and, for an unreadable file, the
    `problem`. Any cells emitted for such a file are `EARLY`, and the consumer must drop them.
    """
    for batch in batches:
        file_metadata = batch.drop_columns(["content"])
        file_indices = []
        chunks = []
        row_count = 0
        char_count = 0
        for index, content in enumerate(batch["content"]):
            for chunk in _iter_cell_chunks(content.as_py()):
                file_indices.append(index)
                chunks.append(chunk)
                row_count = row_count + len(chunk.cells)
                char_count = char_count + chunk.characters
                if row_count >= BATCH_ROWS or char_count >= MAX_BATCH_CHARS:
                    yield _to_record_batch(file_metadata.take(file_indices), chunks)
                    file_indices = []
                    chunks = []
                    row_count = 0
                    char_count = 0
        if chunks:
            yield _to_record_batch(file_metadata.take(file_indices), chunks)


def is_readable(content: bytes | None) -> bool:
    """Return whether the whole file can be decoded, without keeping any cells in memory."""
    try:
        deque(read_cells(content), maxlen=0)
    except UnreadableWorkbookError:
        return False
    return True


def _iter_cell_chunks(content: bytes | None) -> Iterator[_CellChunk]:
    buffer, char_count, flushed_count = [], 0, 0
    try:
        for cell in read_cells(content):
            buffer.append(cell)
            char_count += len(cell[-1])
            if len(buffer) >= BATCH_ROWS or char_count >= MAX_BATCH_CHARS:
                yield _CellChunk((EARLY, None, None), buffer, char_count)
                buffer, char_count, flushed_count = [], 0, flushed_count + len(buffer)
    except UnreadableWorkbookError as error:
        yield _CellChunk((UNREADABLE, str(error), flushed_count), [_NULL_CELL])
    else:
        yield _CellChunk((CELL, None, None), buffer, char_count)
        yield _CellChunk((READABLE, None, flushed_count + len(buffer)), [_NULL_CELL])


def _to_record_batch(
    file_metadata: pa.RecordBatch, chunks: list[_CellChunk]
) -> pa.RecordBatch:
    """Flatten chunks into one record batch. `file_metadata` has one row per chunk."""
    cells = pa.array([chunk.cells for chunk in chunks], pa.list_(_CELL_STRUCT))
    chunk_indices = cells.value_parent_indices()
    statuses = pa.array([chunk.status for chunk in chunks], _STATUS_STRUCT).take(
        chunk_indices
    )
    return pa.record_batch(
        file_metadata.take(chunk_indices).columns
        + cells.flatten().flatten()
        + statuses.flatten(),
        names=file_metadata.schema.names + _CELL_STRUCT.names + _STATUS_STRUCT.names,
    )


def read_cells(content: bytes | None) -> Iterator[Cell]:
    """Yield each non-blank cell as (sheet, row, column, kind, value), zero-indexed in tab order.

    Only the file, its shared strings and one sheet row are held in memory. Raises
    `UnreadableWorkbookError` when iteration reaches corrupt data. Running out of memory is not
    treated as corruption, and fails the task.
    """
    if not content:
        raise UnreadableWorkbookError("the file has no content")
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            yield from _workbook_cells(archive)
    except MemoryError:
        raise
    except Exception as error:
        # Each codec and parser has its own exceptions, and one bad file must not block the others.
        if getattr(error, "code", None) == _PARSER_OUT_OF_MEMORY:
            raise MemoryError(str(error)) from error
        raise UnreadableWorkbookError(f"{type(error).__name__}: {error}") from error


def _workbook_cells(archive: zipfile.ZipFile) -> Iterator[Cell]:
    workbook_part = dict(_read_relationships(archive, "").values())["officeDocument"]
    relationships = _read_relationships(archive, workbook_part)
    parts_by_type = dict(relationships.values())
    sheets = _parse_xml_part(archive, workbook_part).findall("{*}sheets/{*}sheet")
    if not sheets:
        raise ValueError("the document has no sheets")

    shared_strings, date_styles = [], set()
    if "sharedStrings" in parts_by_type:
        shared_strings = [
            _extract_text(item)
            for item in _iter_elements(archive, parts_by_type["sharedStrings"], "si")
        ]
    if "styles" in parts_by_type:
        styles = _parse_xml_part(archive, parts_by_type["styles"]).iterfind(
            "{*}cellXfs/{*}xf"
        )
        format_ids = [int(style.get("numFmtId", 0)) for style in styles]
        date_styles = {
            str(index)
            for index, format_id in enumerate(format_ids)
            if format_id in DATE_FORMAT_IDS
        }

    for sheet_no, sheet in enumerate(sheets):
        (relationship_id,) = [
            value for name, value in sheet.items() if name.endswith("}id")
        ]
        _, sheet_part = relationships[relationship_id]
        for row_no, col_no, cell in _iter_cell_positions(
            _iter_elements(archive, sheet_part, "row")
        ):
            if value := _parse_cell_value(cell, shared_strings, date_styles):
                yield sheet_no, row_no, col_no, *value


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Return a part's relationships as a mapping from ID to (type, target path in the archive)."""
    folder, name = posixpath.split(part)
    return {
        relationship.attrib["Id"]: (
            posixpath.basename(relationship.attrib["Type"]),
            posixpath.normpath(
                posixpath.join(folder, relationship.attrib["Target"])
            ).lstrip("/"),
        )
        for relationship in _parse_xml_part(
            archive, posixpath.join(folder, "_rels", f"{name}.rels")
        )
    }


def _parse_xml_part(archive: zipfile.ZipFile, part: str) -> Element:
    return ElementTree.fromstring(archive.read(part))


def _iter_elements(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Stream the elements with the given tag, so a large sheet's tree is never fully in memory."""
    suffix = "}" + tag
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    with archive.open(part) as xml:
        parent = None
        for _, element in ElementTree.iterparse(
            xml, parser=ElementTree.XMLParser(target=builder)
        ):
            if element.tag.endswith(suffix):
                yield element
                if parent is None or element not in parent:
                    parent = next(node for node in document.iter() if element in node)
                parent.remove(element)


def _iter_cell_positions(rows: Iterable[Element]) -> Iterator[tuple[int, int, Element]]:
    """Yield (row index, column index, element) for each cell.

    Addresses are optional. A row without one uses its first cell's, or follows the previous row.
    """
    row_no = -1
    column_indices: dict[str, int] = {}
    for row in rows:
        row_no = _parse_row_index(row.get("r")) if "r" in row.attrib else row_no + 1
        col_no = -1
        for cell in row:
            if address := cell.get("r"):
                letters = address.rstrip("0123456789")
                if letters not in column_indices:
                    column_indices[letters] = _parse_column_index(letters)
                if col_no < 0:
                    row_no = _parse_row_index(address.removeprefix(letters))
                col_no = column_indices[letters]
            else:
                col_no += 1
            yield row_no, col_no, cell


def _parse_row_index(digits: str) -> int:
    if not 0 < int(digits) < 2**30:
        raise ValueError(f"{digits!r} is no row")
    return int(digits) - 1


def _parse_column_index(letters: str) -> int:
    """Convert column letters to a zero-based index: 0 for A, 25 for Z, 26 for AA."""
    if not re.fullmatch("[A-Z]{1,3}", letters):
        raise ValueError(f"{letters!r} is no column")
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1


def _parse_cell_value(
    cell: Element, shared_strings: list[str], date_styles: set[str]
) -> tuple[str, str] | None:
    """Return a cell's (kind, text), or None if it is blank or a formula with no cached value."""
    namespace = cell.tag.removesuffix("c")
    cell_type = cell.get("t")
    if cell_type == "inlineStr":
        item = cell.find(namespace + "is")
        return None if item is None else ("text", _extract_text(item))
    raw_value = cell.findtext(namespace + "v")
    if cell_type == "str" and raw_value is not None:
        return "text", _unescape_control_chars(raw_value)
    if not raw_value:
        return None
    match cell_type:
        case "s":
            return "text", shared_strings[int(raw_value)]
        case "b":
            return "bool", "TRUE" if raw_value in ("1", "true") else "FALSE"
        case "e":
            return "error", raw_value
        case "d":
            return "date", raw_value.partition("T")[0]
    return (
        ("date", _serial_to_iso_date(raw_value))
        if cell.get("s", "0") in date_styles
        else ("number", raw_value)
    )


def _extract_text(item: Element) -> str:
    """Concatenate the runs of a plain or rich text string, excluding phonetic hints."""
    runs = [item, *(child for child in item if child.tag.endswith("}r"))]
    fragments = [
        node.text or "" for run in runs for node in run if node.tag.endswith("}t")
    ]
    return _unescape_control_chars("".join(fragments))


def _unescape_control_chars(text: str) -> str:
    """Decode escapes such as _x000D_, used because XML cannot hold control characters."""
    return _ESCAPED_CONTROL_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _serial_to_iso_date(serial: str) -> str:
    """Convert a serial to an ISO date in Excel's 1900 date system, which counts 29 February 1900."""
    try:
        days = int(float(serial))
        if days == 60:
            return "1900-02-29"
        return (date(1899, 12, 31 if days < 60 else 30) + timedelta(days)).isoformat()
    except (OverflowError, ValueError):
        return serial
