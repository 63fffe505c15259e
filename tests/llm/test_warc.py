"""Tests for WARC round trips, the on-disk format, and recovery from corrupt records."""

import base64
import gzip
import hashlib
import io
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    collect_multiset,
    create_test_df,
    generate_text,
    ranked,
    read_rows,
    encode_utf8,
)
from tidygrid.llm import warc
from tidygrid.llm.queries import archived_pages
from tidygrid.llm.warc import find_archives, read_records, read_warc, write_warc
from tidygrid.operators.lookups import BROADCAST_THRESHOLD_CONF
from tidygrid.operators.skew import MAX_GROUP_ROWS_CONF


def member(block: bytes, *fields: str, length: int | None = None) -> bytes:
    """Build a gzip member with one synthetic WARC record, mimicking a third-party writer."""
    content_length = len(block) if length is None else length
    header = "\r\n".join(
        [
            "WARC/1.0",
            "warc-type: resource",
            *fields,
            f"Content-Length: {content_length}",
        ]
    )
    return gzip.compress(header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def test_pages_round_trip_as_response_or_revisit_records(spark, folder):
    ids_by_payload = defaultdict(list)
    for page_id, _, html in read_rows(folder, "pages"):
        ids_by_payload[encode_utf8(html)].append(page_id)
    expected = Counter()
    for payload, ids in ids_by_payload.items():
        digest = base64.b32encode(hashlib.sha1(payload).digest())
        first_id = min(ids, key=ranked)
        for page_id in ids:
            type_and_ref = (
                ("response", None) if page_id == first_id else ("revisit", first_id)
            )
            expected[page_id, len(payload), digest.decode(), *type_and_ref, None] += 1
    assert collect_multiset(archived_pages(spark, folder)) == expected


def test_payloads_and_references_round_trip_in_separate_gzip_members(spark, tmp_path):
    warc_like_html = "ñ\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    pages = [
        (2, "http://a/x y", warc_like_html),
        (1, None, warc_like_html),
        (3, "u", "ab"),
        (4, "v", "ab"),
    ]
    write_warc(
        create_test_df(spark, pages, "pages"),
        str(tmp_path / "my archives"),
        least_revisit_bytes=3,
    )
    records = {
        row.page_id: row
        for row in read_warc(find_archives(spark, str(tmp_path))).collect()
    }
    assert {
        page_id: (row.record_type, row.url, row.payload)
        for page_id, row in records.items()
    } == {
        1: ("response", "about:blank", warc_like_html.encode()),
        2: ("revisit", "http://a/x%20y", None),
        3: ("response", "u", b"ab"),
        4: ("response", "v", b"ab"),
    }
    assert records[2].refers_to_record == records[1].record_id
    for row in records.values():
        with open(row.path.removeprefix("file:"), "rb") as file:
            record_bytes = zlib.decompressobj(31).decompress(file.read()[row.offset :])
        assert (
            record_bytes.startswith(b"WARC/1.1\r\n")
            and record_bytes.count(b"WARC-Record-ID") == 1
        )


def test_skewed_payload_is_distributed_across_archives(
    spark, tmp_path, configure, many_partitions
):
    configure(BROADCAST_THRESHOLD_CONF, "0")
    configure(MAX_GROUP_ROWS_CONF, "10")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    pages_df = create_test_df(
        spark, [(n, "u", "same" if n % 4 else str(n)) for n in range(400)], "pages"
    )
    archives_df = write_warc(pages_df, str(tmp_path))
    assert max(row.records for row in archives_df.collect()) < 300
    assert collect_multiset(read_warc(archives_df), "refers_to") == {
        (None,): 101,
        (1,): 299,
    }


def test_large_partition_is_split_into_size_limited_archives(spark, tmp_path):
    pages = [(page_id, "u", generate_text(page_id, 100)) for page_id in range(60)]
    pages_df = create_test_df(spark, pages, "pages").coalesce(1)
    archives_df = write_warc(pages_df, str(tmp_path), archive_bytes=5000)
    sizes = [file.stat().st_size for file in tmp_path.glob("*.warc.gz")]
    assert len(sizes) > 5 and max(sizes) < 6000
    assert sum(row.records for row in archives_df.collect()) == len(pages)
    assert collect_multiset(
        read_warc(archives_df), "page_id", "payload", "problem"
    ) == Counter((page_id, html.encode(), None) for page_id, _, html in pages)


# LARGE_MEMBER is valid; each entry in CORRUPT_MEMBERS is deliberately corrupted.
LARGE_MEMBER = member(random.Random(0).randbytes(100_000))
CORRUPT_MEMBERS = {
    "corrupt": LARGE_MEMBER[:-8] + bytes(8),
    "malformed": member(b"abc", length=2),
    "block_digest": member(b"abc", "WARC-Block-Digest: sha1:AAAA"),
    "payload_digest": member(b"abc", "WARC-Payload-Digest: sha256:00"),
}


@pytest.mark.parametrize("problem", CORRUPT_MEMBERS)
def test_reader_resumes_after_corrupt_member(problem):
    valid_member = member(
        b"abc", f"WARC-Block-Digest:\r\n md5:{hashlib.md5(b'abc').hexdigest()}"
    )
    records = list(
        read_records(io.BytesIO(LARGE_MEMBER + CORRUPT_MEMBERS[problem] + valid_member))
    )
    assert [(record.offset, record.problem) for record in records] == [
        (0, None),
        (len(LARGE_MEMBER), problem),
        (len(LARGE_MEMBER) + len(CORRUPT_MEMBERS[problem]), None),
    ]
    assert records[2].payload == b"abc"


@pytest.mark.parametrize(
    "content, problems",
    [
        (b"", []),
        (b"no gzip", ["corrupt"]),
        (LARGE_MEMBER + LARGE_MEMBER[:50_000], [None, "truncated"]),
    ],
    ids=["empty", "foreign", "cut off"],
)
def test_reader_handles_empty_non_gzip_and_truncated_files(content, problems):
    assert [record.problem for record in read_records(io.BytesIO(content))] == problems


@pytest.mark.parametrize("read_bytes", [4, 7, 2**14])
def test_record_framing_is_independent_of_read_size(monkeypatch, read_bytes):
    monkeypatch.setattr(warc, "_READ_BYTES", read_bytes)
    blocks = [b"", b"WARC/1.0\r\n\r\n", b"abc"]
    uncompressed = b"".join(gzip.decompress(member(block)) for block in blocks)

    # Three records in one member, then injected errors: bad checksum, truncation, negative length.
    members = [
        gzip.compress(uncompressed),
        member(b"x")[:-8] + bytes(8),
        gzip.compress(uncompressed[:-1]),
    ]
    records = read_records(io.BytesIO(b"".join(members) + member(b"", length=-4)))
    assert [record.problem or record.payload for record in records] == [
        *blocks,
        "corrupt",
        *blocks[:2],
        "malformed",
        "malformed",
    ]


@pytest.mark.parametrize(
    "lead, problems", [(b"", {None: 200}), (b"no record", {"malformed": 1})]
)
def test_single_member_archive_is_streamed_with_bounded_memory(lead, problems):
    stream = io.BytesIO(gzip.compress(lead + gzip.decompress(LARGE_MEMBER) * 200, 0))
    tracemalloc.start()
    try:
        problem_counts = Counter(record.problem for record in read_records(stream))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert problem_counts == problems
    assert peak_bytes < 10 * len(LARGE_MEMBER)


def test_record_without_supported_digest_is_unverified():
    sha1_header = f"WARC-Block-Digest: sha1:{hashlib.sha1(b'abc').hexdigest()}"
    archive = (
        member(b"abc")
        + member(b"abc", "WARC-Block-Digest: crc9:00")
        + member(b"abc", sha1_header)
    )
    actual = [
        (record.problem, record.verified)
        for record in read_records(io.BytesIO(archive))
    ]
    assert actual == [(None, False), (None, False), (None, True)]


def test_duplicate_rows_get_unique_record_ids(spark, tmp_path):
    pages = [
        (1, "u", "same"),
        (2, "u", "same"),
        (3, "u", "other"),
        (None, "u", "third"),
    ] * 2
    records = read_warc(
        write_warc(create_test_df(spark, pages, "pages"), str(tmp_path))
    ).collect()
    records_by_id = {row.record_id: row for row in records}
    assert len(records_by_id) == len(pages) and all(row.verified for row in records)
    assert [
        records_by_id[row.refers_to_record].page_id
        for row in records
        if row.page_id == 2
    ] == [1, 1]
