"""Read and write WARC 1.1 web archives with one gzip member per record.

Archives are read sequentially, one task per file. Members are decompressed incrementally, records
are framed by their Content-Length, and both digests are verified. The parser buffers one record at
a time.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidygrid.llm.chunks import CHUNK_BYTES, Batches, Columns, map_batches
from tidygrid.llm.storage import (
    create_file,
    open_file,
    group_by_file_size,
    validate_output_folder,
    write_index,
)
from tidygrid.operators import windows
from tidygrid.operators.skew import skew_aware_join, get_shuffle_partitions
from tidygrid.sources.scratch import Scratch

RECORD_SCHEMA = (
    "path string, offset bigint, problem string, record_type string, record_id string, "
    "url string, date string, page_id bigint, refers_to bigint, refers_to_record string, "
    "payload_digest string, payload_bytes bigint, payload binary, verified boolean"
)

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**14


class WarcRecord(NamedTuple):
    """A row of `RECORD_SCHEMA`, without the `path` column."""

    offset: int
    problem: str | None
    record_type: str | None = None
    record_id: str | None = None
    url: str | None = None
    date: str | None = None
    page_id: int | None = None
    refers_to: int | None = None
    refers_to_record: str | None = None
    payload_digest: str | None = None
    payload_bytes: int | None = None
    payload: bytes | None = None
    verified: bool = False


def write_warc(
    pages: DataFrame,
    folder: str,
    least_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 1,
    archive_bytes: int = 10**9,
) -> DataFrame:
    """Archive rows of `page_id`, `url` and `html`; return `file`, `path` and `records` per archive.

    Payloads of at least `least_revisit_bytes` are deduplicated: the page with the smallest id is
    the response and the others are revisits of it. Every row produces a record. Rows tied for the
    smallest id are all responses, and null ids sort last. Null html is written as empty, a null
    url becomes `about:blank`, and spaces and control characters in a url are percent-encoded.
    Empty input produces no archives, and other columns are ignored. A task holds a few copies of
    a large page in memory.

    Each archive is read by a single task, so the writer rolls over to a new file once the current
    one reaches `archive_bytes`, regardless of the partition sizes of `pages`.
    """
    spark = pages.sparkSession
    folder = validate_output_folder(spark, folder)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    hashed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "binary(coalesce(url, 'about:blank')) AS url",
        "binary(coalesce(html, '')) AS payload",
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))

    def compress_records(batches: Batches) -> Iterator[bytes]:
        for batch in batches:
            for page in zip(*(column.to_pylist() for column in batch.columns)):
                compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
                yield compressor.compress(
                    _format_record(*page, date)
                ) + compressor.flush()

    def write_partition(batches: Batches) -> Iterator[Columns]:
        for archive in group_by_file_size(
            compress_records(batches), len, archive_bytes
        ):
            file_name, stream = create_file(folder, ".warc.gz")
            record_count = 0
            with stream:
                for member in archive:
                    stream.write(member)
                    record_count += 1
            yield [file_name], [record_count]

    with Scratch(spark) as scratch:
        originals = scratch.keep(
            hashed_pages.where(F.length("payload") >= least_revisit_bytes)
            .groupBy("content", "page_id")
            .count()
            .groupBy("content")
            .agg(
                F.min("page_id").alias("original"),
                F.min_by("count", "page_id").alias("responses"),
                F.count("*").alias("ids"),
            )
            .where("ids > 1")
        )
        joined = skew_aware_join(hashed_pages, originals, ["content"], "left")
        if not originals.where("responses > 1").isEmpty():
            joined = _deduplicate_originals(joined)
        records = joined.select("page_id", "url", "payload", "original")
        return write_index(
            map_batches(records, write_partition, "file string, records bigint"), folder
        )


def _deduplicate_originals(df: DataFrame) -> DataFrame:
    """Break ties between revisit targets by url, clearing `original` on all but the first."""
    is_tied = F.expr("(responses > 1 AND page_id = original) IS TRUE")
    row_number = windows.row_number()
    ranked = windows.with_window_columns(
        df.where(is_tied), ["content"], ["url"], place=row_number
    )
    resolved = ranked.withColumn(
        "original", F.expr("if(place = 1, original, NULL)")
    ).drop("place")
    return df.where(~is_tied).unionByName(resolved)


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of every .warc.gz file in an externally written folder."""
    files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.warc.gz"
    )
    return files.select("path")


def read_warc(archives: DataFrame) -> DataFrame:
    """Read the archives listed in the `path` column into rows of `RECORD_SCHEMA`.

    `offset` is the start of the record's gzip member. A revisit has no payload, but carries the
    digest and size of the original. `problem` is null for a valid record, `corrupt` or `truncated`
    for a damaged member, `malformed` for invalid framing, and `block_digest` or `payload_digest`
    for a digest mismatch. Reading resumes at the next member, so corrupt data never fails the
    job. Archives gzipped as a single member are also supported; their records share one `offset`.
    A record is `verified` only if a digest confirms it, not if all are missing or unsupported.
    """

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with open_file(path) as stream:
                for records in _batch_records(read_records(stream)):
                    yield pa.repeat(path, len(records)), *map(list, zip(*records))

    partitioned_paths = archives.select("path").repartition(
        get_shuffle_partitions(archives), "path"
    )
    return map_batches(partitioned_paths, read_partition, RECORD_SCHEMA)


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield an archive's records in order, with one `problem` record per damaged byte range."""
    offset, pending, recovering = 0, b"", False
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parser = _RecordParser(offset)
        problem = "truncated"
        try:
            while pending and not decompressor.eof:
                for record in parser.feed(
                    decompressor.decompress(pending), decompressor.eof
                ):
                    recovering = False
                    yield record
                pending = (
                    decompressor.unused_data
                    if decompressor.eof
                    else stream.read(_READ_BYTES)
                )
        except zlib.error:
            problem = "corrupt"
        if decompressor.eof:
            offset = stream.tell() - len(pending)
            recovering = False
        else:
            if not recovering:
                yield WarcRecord(offset, problem)
            offset = _seek_next_member(stream, offset + 1)
            pending = b""
            recovering = True


class _RecordParser:
    """Incremental parser for one decompressed gzip member. Buffers only the current record."""

    def __init__(self, offset: int) -> None:
        self._offset = offset
        self._held = bytearray()
        self._lost = False

    def feed(self, data: bytes, is_last: bool) -> Iterator[WarcRecord]:
        """Yield the records completed by `data`. After a framing error, skip the remaining data."""
        if not self._lost:
            self._held += data
            while record := self._take(is_last):
                yield record
        if is_last and self._held:
            yield WarcRecord(self._offset, "malformed")

    def _take(self, is_last: bool) -> WarcRecord | None:
        buffer = self._held
        self._lost = not _WARC_MAGIC.startswith(buffer[: len(_WARC_MAGIC)])
        if self._lost or (header_size := buffer.find(_BLANK_LINE)) < 0:
            return None
        fields = _parse_headers(buffer[:header_size])
        content_length = _parse_bigint(fields.get("content-length"))
        if content_length is None or content_length < 0:
            self._lost = True
            return None

        # If no data follows the record yet, wait for the checksum at the end of the gzip member.
        block_start = header_size + len(_BLANK_LINE)
        record_size = block_start + content_length + len(_BLANK_LINE)
        if len(buffer) < record_size or (len(buffer) == record_size and not is_last):
            return None
        if buffer[block_start + content_length : record_size] != _BLANK_LINE:
            self._lost = True
            return None
        block = bytes(buffer[block_start : block_start + content_length])
        del buffer[:record_size]
        return _parse_and_verify_record(self._offset, fields, block)


def _seek_next_member(stream: BinaryIO, position: int) -> int:
    """Seek to the first gzip magic number at or after `position`, or to EOF; return the offset."""
    while True:
        stream.seek(position)
        data = stream.read(_READ_BYTES)
        if (magic_index := data.find(_GZIP_MAGIC)) >= 0:
            return stream.seek(position + magic_index)
        if len(data) < _READ_BYTES:
            return stream.tell()
        position += _READ_BYTES - len(_GZIP_MAGIC)


def _batch_records(records: Iterable[WarcRecord]) -> Iterator[list[WarcRecord]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record.payload or b"") + 512
        if batch_bytes >= CHUNK_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _format_record(
    page_id: int | None, url: bytes, payload: bytes, original_id: int | None, date: str
) -> bytes:
    is_revisit = original_id is not None and original_id != page_id
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b" % (len(payload), b"" if is_revisit else payload)
    )
    payload_digest = _compute_digest(payload)
    is_revisit_target = original_id is not None and not is_revisit
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": (
            _make_record_id(page_id, payload_digest)
            if is_revisit_target
            else f"<{uuid4().urn}>"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            url.decode(errors="replace"),
        ),
        "WARC-Page-ID": page_id,
        "WARC-Block-Digest": _compute_digest(block),
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        fields["WARC-Refers-To"] = _make_record_id(original_id, payload_digest)
        fields["WARC-Refers-To-Page-ID"] = original_id
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1", header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _parse_and_verify_record(
    offset: int, fields: dict[str, str], block: bytes
) -> WarcRecord:
    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    payload_digest = fields.get("warc-payload-digest")
    payload_bytes = len(payload)
    if fields.get("warc-type") == "revisit":
        payload = None
        payload_bytes = _parse_bigint(_parse_headers(http_header).get("content-length"))

    digest_checks = {
        "block_digest": _digest_matches(fields.get("warc-block-digest"), block)
    }
    if payload is not None:
        digest_checks["payload_digest"] = _digest_matches(payload_digest, payload)
    problem = next(
        (name for name, matches in digest_checks.items() if matches is False), None
    )
    return WarcRecord(
        offset,
        problem,
        *map(
            fields.get, ("warc-type", "warc-record-id", "warc-target-uri", "warc-date")
        ),
        _parse_bigint(fields.get("warc-page-id")),
        _parse_bigint(fields.get("warc-refers-to-page-id")),
        fields.get("warc-refers-to"),
        payload_digest,
        payload_bytes,
        payload,
        problem is None and any(digest_checks.values()),
    )


def _parse_headers(header: bytes) -> dict[str, str]:
    """Parse headers by lowercase name, skipping the first line and unfolding continuation lines."""
    unfolded = (
        header.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ").decode(errors="replace")
    )
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def _parse_bigint(text: str | None) -> int | None:
    """Parse a header value as a bigint, or return None if it is missing or invalid."""
    if text and re.fullmatch("-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63:
        return int(text)
    return None


def _make_record_id(page_id: int | None, payload_digest: str) -> str:
    """Build a deterministic id, so a revisit can reference a response written by another task."""
    return f"<{uuid5(NAMESPACE_URL, f'{page_id} {payload_digest}').urn}>"


def _compute_digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def _digest_matches(expected_digest: str | None, data: bytes) -> bool | None:
    """Check `data` against a base32 or hex digest; return None if it is missing or unsupported."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    digest = hashlib.new(algorithm, data).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return value.rstrip("=") in (base32_digest.rstrip("="), digest.hex())
