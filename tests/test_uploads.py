"""Tests for failed-upload notices. The invalid file contents are synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import LANDED_AT, collect_sorted_rows, build_xlsx_archive
from tidygrid.errors import MissingInputError
from tidygrid.operators import skew
from tidygrid.operators.layouts import LAYOUT_NAMES
from tidygrid.sources.tables import open_tables
from tidygrid.sources.xlsx import is_readable
from tidygrid.streaming.uploads import FAILED_UPLOADS, stream_failed_uploads

VALID_XLSX = build_xlsx_archive([""])
CONTENTS = [
    VALID_XLSX,
    VALID_XLSX,
    None,
    b"",
    VALID_XLSX[:-20],
    b"P",
    b"<html>Error</html>",
]


def upload_row(
    file_seq, content, source_id=1, layout="sales", file_path="same.xlsx"
) -> dict:
    return {
        "file_seq": file_seq,
        "source_id": source_id,
        "layout": layout,
        "file_path": file_path,
        "landed_at": LANDED_AT,
        "content": content,
    }


def reference_notices(files: list[dict]) -> list[tuple]:
    readable_files = [file for file in files if is_readable(file["content"])]
    notices = []
    for file in (file for file in files if file not in readable_files):
        file_seq, source_id, layout, *_, content = file.values()
        source_files = [
            other for other in readable_files if other["source_id"] == source_id
        ]
        candidate_seqs = [
            other["file_seq"]
            for other in source_files
            if other["layout"] == layout in LAYOUT_NAMES
        ]
        replaced_by = min(
            (seq for seq in candidate_seqs if seq > file_seq), default=None
        )
        state = (
            "replaced"
            if replaced_by is not None
            else "stale" if candidate_seqs else "missing"
        )
        problem = "damaged" if content and content.startswith(b"PK") else "not_workbook"
        notices.append(
            (
                *list(file.values())[:-1],
                None if content is None else len(content),
                {None: "absent", b"": "empty"}.get(content, problem),
                replaced_by,
                state if layout in LAYOUT_NAMES else "unassigned",
            )
        )
    return sorted(notices)


def test_sample_data_notices_match_python_reference(spark, sample_data):
    files = pq.read_table(sample_data / "workbooks.parquet").to_pylist()
    assert (
        collect_sorted_rows(stream_failed_uploads(spark, sample_data))
        == reference_notices(files)
        != []
    )


def test_notices_are_unaffected_by_order_duplicates_crashes_and_skew(
    run_bumpily, configure
):
    configure(skew.MAX_GROUP_ROWS_CONF, "10")
    rng = Random(0)
    layouts = ["sales", "sales", "sales", "generation", "Sales", None]
    files = [
        upload_row(
            seq, rng.choice(CONTENTS), max(rng.randint(-9, 9), 0), rng.choice(layouts)
        )
        for seq in [-(2**63), 2**63 - 1, *rng.sample(range(-100, 100), 150)]
    ]
    batches = [files[::3], files[1::3], files[2::3] + files[:30]]
    expected = reference_notices(files)
    assert (
        len({notice[-1] for notice in expected})
        == len({notice[-3] for notice in expected})
        == 4
    )
    assert (
        collect_sorted_rows(run_bumpily(stream_failed_uploads, "workbooks", batches))
        == expected
    )


def test_watched_folder_reports_empty_and_missing_files_until_resolved(spark, tmp_path):
    landing_dir = tmp_path / "año 100%"
    output_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    with pytest.raises(MissingInputError, match="announced_files"):
        stream_failed_uploads(spark, landing_dir, output_dir)

    announced_files = [
        upload_row(1, None, file_path="a b.xlsx"),
        upload_row(2, None, file_path=f"{landing_dir}/late.xlsx"),
        upload_row(3, None, file_path=f"file://{landing_dir}/page.xlsx"),
        upload_row(4, None, file_path="never.xlsx"),
    ]
    manifest = pa.Table.from_pylist(announced_files).drop_columns("content")
    pq.write_table(manifest, landing_dir / "announced_files.parquet")

    def upload_and_collect_notices(files: dict[str, bytes]) -> list[tuple]:
        for name, content in files.items():
            (landing_dir / name).write_bytes(content)
        result = stream_failed_uploads(spark, landing_dir, output_dir)
        return collect_sorted_rows(
            result, "file_seq", "size_bytes", "problem", "replaced_by", "state"
        )

    assert upload_and_collect_notices(
        {"a b.xlsx": b"", "page.xlsx": b"<html>", "unannounced.xlsx": VALID_XLSX}
    ) == [
        (1, 0, "empty", None, "missing"),
        (2, None, "absent", None, "missing"),
        (3, 6, "not_workbook", None, "missing"),
        (4, None, "absent", None, "missing"),
    ]
    assert FAILED_UPLOADS.read(open_tables(spark, output_dir)).count() == 4
    assert upload_and_collect_notices({"late.xlsx": VALID_XLSX}) == [
        (1, 0, "empty", 2, "replaced"),
        (3, 6, "not_workbook", None, "stale"),
        (4, None, "absent", None, "stale"),
    ]
