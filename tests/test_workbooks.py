"""Tests for reading .xlsx files. The corrupt files are synthetic."""

import io
import os
import tracemalloc
import zipfile
from random import Random

import pyarrow as pa
import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import (
    delivery,
    collect_sorted_rows,
    build_sheet_cells,
    build_workbook_rows,
    write_tables,
    build_xlsx_archive,
    build_xlsx_from_cells,
)
from tidygrid.errors import MissingInputError
from tidygrid.plans.landing.scan import workbook_scan
from tidygrid.plans.loading.loads import load_star_from_workbooks
from tidygrid.sources import xlsx
from tidygrid.sources.tables import open_tables
from tidygrid.sources.workbooks import read_workbook_folder
from tidygrid.streaming.landing import stream_workbook_ingest

NUMBER_ROW = "<row><c><v>1</v></c></row>"


def read_cell_values(cells_xml: str, shared_strings: str = "") -> list[tuple[str, str]]:
    content = build_xlsx_archive([f"<row>{cells_xml}</row>"], shared_strings)
    return [cell[3:] for cell in xlsx.read_cells(content)]


def test_workbook_scan_round_trips_cells(spark, tmp_path):
    cells = generate_edge_case_tables()["sheet_cells"]
    scanned_df = workbook_scan(
        spark, write_tables(tmp_path, workbooks=build_workbook_rows(cells))
    )
    non_null_cells = [cell for cell in cells if cell["cell_value"] is not None]
    assert collect_sorted_rows(scanned_df) == sorted(
        {tuple(cell[name] for name in scanned_df.columns) for cell in non_null_cells}
    )


def test_rich_text_runs_are_concatenated_and_text_is_preserved():
    shared_strings = "<si><t> a\n</t></si><si><r><t>Eó</t></r><r><t>lica</t></r><rPh><t>hint</t></rPh></si>"
    cells_xml = (
        '<c t="s"><v>1</v></c><c t="s"><v>0</v></c><c t="str"><f>A1</f><v>x_x000D_</v></c>'
        '<c t="inlineStr"><is><t>_x005F_x000D_</t></is></c><c t="inlineStr"><is><t/></is></c>'
    )
    assert [value for _, value in read_cell_values(cells_xml, shared_strings)] == [
        "Eólica",
        " a\n",
        "x\r",
        "_x000D_",
        "",
    ]


def test_numbers_keep_raw_text_and_formulas_require_cached_value():
    cells_xml = '<c><v>1.10E+2</v></c><c s="2"><f>A1</f><v>0.5</v></c>'
    blanks_xml = '<c><f>A1</f></c><c><v/></c><c s="1"/>'
    assert read_cell_values(cells_xml + blanks_xml) == [
        ("number", "1.10E+2"),
        ("number", "0.5"),
    ]


def test_dates_use_1900_date_system():
    dates_by_serial = {
        "1": "1900-01-01",
        "59": "1900-02-28",
        "61": "1900-03-01",
        "45351.75": "2024-02-29",
    }
    cells_xml = "".join(f'<c s="1"><v>{serial}</v></c>' for serial in dates_by_serial)
    assert read_cell_values(cells_xml) == [
        ("date", iso_date) for iso_date in dates_by_serial.values()
    ]


def test_cell_position_comes_from_reference_or_previous_cell():
    rows_xml = '<row r="3"><c r="AB3"><v>1</v></c><c><v>2</v></c></row><row><c><v>3</v></c></row>'
    cells = xlsx.read_cells(build_xlsx_archive(["", rows_xml]))
    assert [cell[:3] for cell in cells] == [(1, 2, 27), (1, 2, 28), (1, 3, 0)]


def test_corruption_raises_unreadable_error_or_leaves_cells_unchanged():
    valid_xlsx = build_xlsx_from_cells(
        build_sheet_cells("sales", {3: [2020, "Enero", 7]})
    )
    rng = Random(0)
    for _ in range(2000):
        corrupt_xlsx = bytearray(valid_xlsx)
        corrupt_xlsx[rng.randrange(len(valid_xlsx))] = rng.randrange(256)
        try:
            assert list(xlsx.read_cells(bytes(corrupt_xlsx))) == list(
                xlsx.read_cells(valid_xlsx)
            )
        except xlsx.UnreadableWorkbookError:
            continue


def test_unreadable_files_are_quarantined_without_partial_output(spark, tmp_path):
    valid_file, *other_files = build_workbook_rows(delivery(1) + delivery(2))
    partially_valid_xlsx = build_xlsx_archive(
        ["<row><c><v>1</v></c></row>", '<row><c t="s"><v>7</v></c></row>']
    )
    contents = [
        None,
        b"",
        b"<html>Error</html>",
        valid_file["content"][:-30],
        partially_valid_xlsx,
    ]
    unreadable_files = [
        file | {"content": content} for file, content in zip(other_files, contents)
    ]
    data = write_tables(tmp_path / "data", workbooks=[valid_file, *unreadable_files])
    cells_df = workbook_scan(spark, data, str(tmp_path / "out"))
    assert set(collect_sorted_rows(cells_df, "file_seq")) == {(valid_file["file_seq"],)}
    quarantine_df = open_tables(spark, tmp_path / "out")["unreadable_workbooks"].where(
        "problem <> ''"
    )
    assert collect_sorted_rows(quarantine_df, "file_seq") == [
        (file["file_seq"],) for file in unreadable_files
    ]


def test_corrupt_lzma_member_fails_only_its_own_file(answer):
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_LZMA) as writer:
        writer.writestr("_rels/.rels", "<Relationships/>" * 50)
    files = build_workbook_rows(delivery(1) + delivery(2))
    files[0]["content"] = (
        archive.getvalue()[:49] + b"\xff" * 20 + archive.getvalue()[69:]
    )
    with pytest.raises(xlsx.UnreadableWorkbookError, match="LZMAError"):
        list(xlsx.read_cells(files[0]["content"]))

    assert len({row[0] for row in answer(workbook_scan, workbooks=files)}) == 7
    loaded = answer(load_star_from_workbooks, workbooks=files)
    assert {(row[0], row[2]) for row in loaded} == {(1, "unreadable"), (2, "loaded")}
    ingested = answer(stream_workbook_ingest, workbooks=files)
    assert [row[3] for row in ingested] == ["unreadable", *["staged"] * 7]


def test_scans_workbook_larger_than_one_batch(spark, tmp_path):
    row_xml = "<row>" + "<c><v>1</v></c>" * 10 + "</row>"
    file = build_workbook_rows(delivery(1))[0] | {
        "content": build_xlsx_archive([row_xml * (xlsx.BATCH_ROWS // 10 + 1)])
    }
    cells_df = workbook_scan(spark, write_tables(tmp_path, workbooks=[file]))
    assert cells_df.distinct().count() == xlsx.BATCH_ROWS + 10


def test_decode_batches_uses_bounded_memory(monkeypatch):
    monkeypatch.setattr(xlsx, "BATCH_ROWS", 500)

    def measure_peak_bytes(num_rows: int) -> int:
        files = pa.record_batch(
            {"no": [1], "content": [build_xlsx_archive([NUMBER_ROW * num_rows])]}
        )
        tracemalloc.start()
        try:
            assert (
                sum(batch.num_rows for batch in xlsx.decode_batches([files]))
                == num_rows + 1
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(30_000) < 1.5 * measure_peak_bytes(3000)


def test_large_file_corrupted_near_end_yields_no_cells(spark, tmp_path):
    # Use long strings so that a small number of cells fills a batch.
    shared_strings = f"<si><t>{'n' * 30_000}</t></si>"
    rows_xml = '<row><c t="s"><v>0</v></c></row>' * 300
    contents = [
        build_xlsx_archive([rows_xml + last_row], shared_strings)
        for last_row in (NUMBER_ROW, "<row><c><v>")
    ]
    files = build_workbook_rows(delivery(1))
    files[:2] = [file | {"content": content} for file, content in zip(files, contents)]
    data = write_tables(tmp_path / "data", workbooks=files)
    cells_df = workbook_scan(spark, data, str(tmp_path / "out"))
    release = open_tables(spark, tmp_path / "out")
    expected_counts = [(10, 301), (12, 4), (13, 4)]
    assert collect_sorted_rows(cells_df.groupBy("file_seq").count()) == expected_counts
    assert (
        collect_sorted_rows(release["scanned_workbooks"], "file_seq", "cell_count")
        == expected_counts
    )
    assert collect_sorted_rows(release["unreadable_workbooks"], "file_seq") == [(11,)]


def test_memory_error_is_not_treated_as_corruption(monkeypatch):
    def raise_memory_error(archive):
        raise MemoryError

    monkeypatch.setattr(xlsx, "_workbook_cells", raise_memory_error)
    with pytest.raises(MemoryError):
        xlsx.is_readable(build_xlsx_archive([NUMBER_ROW]))


def test_folder_scan_infers_source_layout_and_sequence_from_path_and_mtime(
    spark, tmp_path
):
    expected_by_path = {
        "7/2024/Ventas (copia).xlsx": (7, "sales"),
        "7/generation/envío de Rosales.xlsx": (7, "generation"),
        "Capacidad por región y tecnología.xlsx": (0, "capacity_region"),
        "cap_tecnologia.xlsx": (0, "capacity_system"),
        "Generación por tecnología.xlsx": (0, "generation"),
        "8/otro.xlsx": (8, None),
    }
    landing_dir = tmp_path / "sales" / "99"
    for mtime_offset, name in enumerate(
        [*expected_by_path, "notes.txt", "7/~$lock.xlsx"]
    ):
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(
            build_xlsx_from_cells(build_sheet_cells(None, {0: [name]}))
        )
        os.utime(landing_dir / name, (0, 1_700_000_000 + mtime_offset))
    cells_df = workbook_scan(spark, landing_dir)
    assert collect_sorted_rows(
        cells_df, "file_seq", "cell_value", "source_id", "layout"
    ) == [
        (file_seq, name, *expected_by_path[name])
        for file_seq, name in enumerate(expected_by_path, 1)
    ]


def test_folder_scan_quarantines_empty_file(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "año 1+1 100%.xlsx").write_bytes(
        build_xlsx_from_cells(build_sheet_cells(None, {0: [1]}))
    )
    (landing_dir / "año 2+2 100%.xlsx").write_bytes(b"")
    assert workbook_scan(spark, landing_dir, str(tmp_path / "out")).count() == 1
    quarantine_df = open_tables(spark, tmp_path / "out")["unreadable_workbooks"]
    assert collect_sorted_rows(quarantine_df, "file_path") == [
        (f"file:{landing_dir}/año 2+2 100%.xlsx",)
    ]


def test_folder_without_workbooks_raises_missing_input_error(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("nothing here")
    for folder in (tmp_path, tmp_path / "absent"):
        with pytest.raises(MissingInputError):
            read_workbook_folder(spark, str(folder))
