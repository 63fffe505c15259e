"""Find duplicate windows in a corpus without shuffling every window.

A `Matcher` assigns each window an *anchor*, a hash that depends only on the window's content, so
equal windows have equal anchors. Adjacent windows usually share an anchor and are shuffled together
as a *segment*. The algorithm makes three passes over the corpus:

1. Count anchors, shuffling a few bytes per segment, to filter out segments with a unique anchor.
2. Shuffle the candidate segments and their text by anchor, and have the matcher find exact matches.
3. Join the duplicate spans back to their documents.

Equal segments are combined map-side before both shuffles, leaving one representative. Later exact
duplicates of a whole text emit no candidates. If an anchor is still too large for one task, its
segments are split by secondary anchors that cover progressively more of the window, until no hot
anchors remain. Hashes only determine partitioning; window equality is always checked on the text.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tidygrid.llm.arrays import (
    expand_segments,
    first_occurrence_mask,
    build_list_array,
    mix,
    numbers_of,
    list_parent_indices,
    run_boundaries,
    sliding_minima,
    factorize,
)
from tidygrid.llm.chunks import (
    Batches,
    Columns,
    add_computed_columns,
    split_by_label,
    coalesce_batches,
    rename_conflicting_columns,
    map_batches,
    split_batches_by_size,
)
from tidygrid.llm.corpus import cast_corpus_columns, row_hash
from tidygrid.llm.texts import (
    SPANS_TYPE,
    PhraseHashes,
    Spans,
    Texts,
    Units,
    merge_spans,
    slice_bytes,
    spans_to_column,
    spans_from_column,
    to_text_buffer,
    remove_spans,
)
from tidygrid.operators import union_all
from tidygrid.operators.skew import skew_aware_join, get_shuffle_partitions
from tidygrid.sources.scratch import Scratch

_TEXT_BYTES_PER_BUCKET = 16 * 2**20
_COMBINE_BUFFER_BYTES = 8 * 2**20
_WINDOWS_PER_BATCH = 2**17
_NULL_ID_SENTINEL = 2**63 - 1

# Hot anchors are tracked by this many low bits, which caps their list at 64 MiB. An anchor that
# merely collides with a hot one is recounted and then left unsplit.
_HOT_ANCHOR_BITS = 24
_MIN_HOT_ANCHOR_COUNT = 256

# Each round of hot-anchor splitting shrinks the part of a window outside its anchor by this factor.
_REDUCTION_FACTOR = 5

# Values of `form`: the segment either carries its text or is already marked for removal.
_TEXT, _SETTLED = range(2)

_SEGMENT_COUNTS_SCHEMA = "bucket int, keys array<int>, addresses array<bigint>, numbers array<int>, copies array<int>"
_CANDIDATES_SCHEMA = "address bigint, number int, crowd int"
_MARKS_SCHEMA = "doc_id bigint, row_hash bigint, first int, count int"

# `shifts` holds the offsets from a segment to its duplicates in the same document, if any.
_SEGMENTS_SCHEMA = (
    f"{_MARKS_SCHEMA}, anchor bigint, form tinyint, body binary, shifts array<int>"
)


class Matcher(ABC):
    """Base class for duplicate matching strategies. `window` is in units (words or bytes)."""

    # If true, keep a repeated window in the document with the smallest id; else remove every copy.
    spares_first: bool

    # The typical size of a unit, and the maximum number of windows per anchor to pass to `classes`.
    unit_bytes: int
    most_windows: int

    def __init__(self, window: int, crowd_size: int | None) -> None:
        if window < 1:
            raise ValueError("A window needs at least one unit.")
        self.window = window
        self.crowd_size = crowd_size

    @abstractmethod
    def units(self, texts: Texts) -> Units:
        """Split the texts into units."""

    @abstractmethod
    def unit_hashes(self, texts: Texts, units: Units) -> np.ndarray:
        """Return an unsigned 64-bit hash for each unit. Equal units must have equal hashes."""

    @abstractmethod
    def anchors(self, texts: Texts, units: Units) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's anchor and the indices of windows that may repeat in their segment.

        Windows that cross a text boundary may have an arbitrary anchor.
        """

    @abstractmethod
    def classes(
        self, texts: Texts, units: Units, starts: np.ndarray, anchors: np.ndarray
    ) -> np.ndarray:
        """Return a small group id per window, equal iff windows match. Input is anchor-sorted."""

    def losers(self, group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the windows to remove from each group of equal windows."""
        if not self.spares_first:
            return np.bincount(group_ids)[group_ids] > 1
        min_doc_ids = np.full(len(group_ids), _NULL_ID_SENTINEL)
        np.minimum.at(min_doc_ids, group_ids, doc_ids)
        return doc_ids > min_doc_ids[group_ids]

    def spelling(self, segment: bytes) -> bytes:
        """Normalize a segment's bytes for comparison."""
        return segment

    def crowd_limit(self, bytes_per_task: float) -> int:
        """Return the hot-anchor threshold, based by default on one task's share of the corpus."""
        segments_per_task = max(
            int(bytes_per_task / (2 * self.window * self.unit_bytes)),
            _MIN_HOT_ANCHOR_COUNT,
        )
        return self.crowd_size or min(
            segments_per_task, max(self.most_windows // self.window, 1)
        )


class _Segments(NamedTuple):
    """Segments in text order. `starts` indexes the batch's units, `numbers` a text's segments."""

    rows: np.ndarray
    numbers: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    echoes: np.ndarray


_SegmentSelector = Callable[[pa.RecordBatch, _Segments], np.ndarray]


def remove_repeats(
    docs: DataFrame,
    matcher: Matcher,
    size: str,
    kept_field: str,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Replace `text` in every row with its size in units, the `removed` spans and the kept content.

    `size` names the size column. `kept_field` is the DDL of the kept column, string or binary.
    """

    def apply_removals(batch: pa.RecordBatch) -> Columns:
        units = matcher.units(to_text_buffer(batch["text"]))
        sizes = np.diff(units.bounds)
        rows, starts, ends = spans_from_column(batch["removed"])
        ends = np.minimum(ends, sizes[rows])
        has_full_window = ends - starts >= matcher.window
        removed = merge_spans(
            Spans(rows[has_full_window], starts[has_full_window], ends[has_full_window])
        )
        remaining_text = remove_spans(batch["text"], units, removed)
        return sizes, spans_to_column(removed, batch.num_rows), remaining_text

    corpus = rename_conflicting_columns(cast_corpus_columns(docs), "removed")
    marked_docs = _with_removed_spans(
        corpus, matcher, scratch or Scratch(docs.sparkSession)
    )
    added_schema = f"{size} bigint, removed {SPANS_TYPE}, {kept_field}"
    return add_computed_columns(
        marked_docs, apply_removals, added_schema, dropped=["text", "removed"]
    )


def _with_removed_spans(
    docs: DataFrame, matcher: Matcher, scratch: Scratch
) -> DataFrame:
    """Add `removed`, the spans of duplicate windows, which may overlap or run past the text."""
    content_hash = F.unhex(F.sha2("text", 256)).alias("content")
    doc_metadata = scratch.keep(
        docs.select(
            _id_nulls_last(),
            row_hash(),
            content_hash,
            F.octet_length("text").alias("size"),
        )
    )
    doc_count, text_bytes = doc_metadata.agg(F.count("*"), F.sum("size")).first()
    exact_duplicates = _find_exact_duplicates(doc_metadata, scratch)
    num_buckets = max(
        math.ceil((text_bytes or 0) / _TEXT_BYTES_PER_BUCKET),
        2 * get_shuffle_partitions(docs),
    )
    limit = matcher.crowd_limit((text_bytes or 0) / get_shuffle_partitions(docs))

    # Join results back on a truncated row hash, which distributes rows even if they share an id.
    # The few rows whose keys collide check some extra segments, then filter to their own marks.
    def to_join_key(hash_col: Column) -> Column:
        return hash_col.bitwiseAND(2 ** (doc_count.bit_length() + 6) - 1).alias(
            "address"
        )

    def find_candidates(bucket: pa.Table) -> pa.Table:
        return _find_candidate_segments(bucket, limit)

    keyed_texts = docs.select(to_join_key(row_hash()), "text")
    segment_counts = map_batches(
        keyed_texts,
        lambda batches: _count_segments(batches, matcher, num_buckets),
        _SEGMENT_COUNTS_SCHEMA,
    )
    candidates = scratch.keep(
        segment_counts.groupBy("bucket").applyInArrow(
            find_candidates, _CANDIDATES_SCHEMA
        )
    )
    hot_slots = (
        candidates.select("crowd").dropna().distinct().toArrow()["crowd"].to_numpy()
    )
    hot_slots_bc = docs.sparkSession.sparkContext.broadcast(hot_slots)

    # Both joins use whole documents so that Spark can reuse a single shuffle of the corpus.
    packed_docs = docs.select(
        _id_nulls_last(), row_hash(), F.struct("*").alias("document")
    )
    packed_docs = packed_docs.select("*", to_join_key(F.col("row_hash")))
    doc_key = F.struct("doc_id", "row_hash")
    later_duplicates = exact_duplicates.where("is_later").select(
        to_join_key(F.col("row_hash")), doc_key.alias("copy")
    )
    segment_requests = _group_by_address(
        candidates.drop("crowd").unionByName(later_duplicates, allowMissingColumns=True)
    ).agg(
        F.collect_set("number").alias("wanted"), F.collect_set("copy").alias("excused")
    )
    requested_numbers = F.when(~F.array_contains("excused", doc_key), F.col("wanted"))
    segments = map_batches(
        packed_docs.join(segment_requests, "address", "left")
        .withColumn("wanted", requested_numbers)
        .drop("excused"),
        lambda batches: _deduplicate_payloads(
            _build_candidate_payloads(batches, matcher, hot_slots_bc.value), matcher
        ),
        _SEGMENTS_SCHEMA,
    )
    if len(hot_slots):
        hot_segments = map_batches(
            docs.select(_id_nulls_last(), row_hash(), "text"),
            lambda batches: _deduplicate_payloads(
                _build_hot_anchor_payloads(batches, matcher, hot_slots_bc.value),
                matcher,
            ),
            _SEGMENTS_SCHEMA,
        )
        segments = union_all(
            [segments, *_without_crowds(hot_segments, matcher, limit, scratch)]
        )
    sorted_segments = segments.repartition("anchor").sortWithinPartitions(
        "anchor", "doc_id"
    )
    marks = map_batches(
        sorted_segments,
        lambda batches: _find_duplicate_windows(batches, matcher),
        _MARKS_SCHEMA,
    )

    def belongs_to_row(mark: Column) -> Column:
        return (mark["doc_id"] == F.col("doc_id")) & (
            mark["row_hash"] == F.col("row_hash")
        )

    def to_span(mark: Column) -> Column:
        end = mark["first"] + mark["count"] + (matcher.window - 1)
        return F.struct(mark["first"].alias("start"), end.alias("end"))

    fully_removed_docs = (
        exact_duplicates.where("is_later") if matcher.spares_first else exact_duplicates
    )
    all_windows = F.lit(0), F.lit(2**31 - 1 - matcher.window)
    marks = marks.union(fully_removed_docs.select("doc_id", "row_hash", *all_windows))
    marks = marks.select(to_join_key(F.col("row_hash")), F.struct("*").alias("mark"))
    grouped_marks = _group_by_address(marks).agg(F.collect_set("mark").alias("marks"))
    removed = F.transform(F.filter("marks", belongs_to_row), to_span)
    marked_docs = packed_docs.join(grouped_marks, "address", "left").withColumn(
        "removed", removed
    )
    return marked_docs.select("document.*", "removed")


def _without_crowds(
    stretches: DataFrame, matcher: Matcher, limit: int, scratch: Scratch
) -> Iterator[DataFrame]:
    """Split segments until every anchor has at most `limit` segments or only equal windows.

    For a passage shared by many documents, each round leaves only its boundary windows on a hot
    anchor. Windows inside it become identical segments, and those further out get distinct anchors.
    """
    stretches = scratch.keep(stretches)
    slack = matcher.window
    while slack:
        anchor_counts = (
            stretches.where(F.col("form") == _TEXT).groupBy("anchor").count()
        )
        hot_anchors = scratch.keep(
            anchor_counts.where(F.col("count") > limit).select("anchor")
        )
        if hot_anchors.isEmpty():
            break
        yield skew_aware_join(stretches, hot_anchors, ["anchor"], "anti")
        slack //= _REDUCTION_FACTOR
        split_segments = partial(
            _split_by_secondary_anchors, matcher=matcher, slack=slack
        )
        hot_segments = skew_aware_join(stretches, hot_anchors, ["anchor"], "semi")
        stretches = scratch.keep(
            map_batches(hot_segments, split_segments, _SEGMENTS_SCHEMA)
        )
    yield stretches


def _find_exact_duplicates(doc_metadata: DataFrame, scratch: Scratch) -> DataFrame:
    """Return rows whose entire text is duplicated, with `is_later` set if a smaller id has it."""
    duplicate_hashes = scratch.keep(
        doc_metadata.groupBy("content")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    duplicates = skew_aware_join(doc_metadata, duplicate_hashes, ["content"], "inner")
    return scratch.keep(
        duplicates.selectExpr("doc_id", "row_hash", "doc_id > first AS is_later")
    )


def _id_nulls_last() -> Column:
    """Return `doc_id` with nulls replaced by a sentinel that sorts last."""
    return F.coalesce("doc_id", F.lit(_NULL_ID_SENTINEL)).alias("doc_id")


def _group_by_address(rows: DataFrame) -> GroupedData:
    """Repartition, then group by address: tasks hold too few rows per key to combine map-side."""
    return rows.repartition("address").groupBy("address")


def _split_into_segments(
    texts: Texts, units: Units, matcher: Matcher, slack: int | None = None
) -> _Segments:
    """Group each text's consecutive windows by anchor into segments of at most `window` windows.

    Uses the matcher's anchors, or secondary anchors if `slack` is given.
    """
    window, bounds = matcher.window, units.bounds
    has_full_window = np.diff(bounds) >= window
    if not has_full_window.any():
        return _Segments(
            *np.empty((4, 0), np.int64), np.empty(0, np.uint64), np.empty(0, bool)
        )
    if slack is None:
        anchors, repeat_indices = matcher.anchors(texts, units)
    else:
        anchors = further_anchors(matcher.unit_hashes(texts, units), window, slack)
        repeat_indices = []
    is_boundary = run_boundaries(anchors)
    is_boundary[bounds[:-1][has_full_window]] = is_boundary[
        bounds[1:][has_full_window] - window + 1
    ] = True
    split_points = np.flatnonzero(is_boundary)
    starts, ends = split_points[:-1], split_points[1:]
    rows = np.repeat(
        np.arange(len(has_full_window)), np.diff(np.searchsorted(starts, bounds))
    )
    may_self_repeat = np.diff(np.searchsorted(repeat_indices, split_points)) > 0

    in_bounds = starts + window <= bounds[rows + 1]
    run_indices, part_indices = expand_segments(
        in_bounds * -((starts - ends) // window)
    )
    rows = rows[run_indices]
    starts = starts[run_indices] + part_indices * window
    _, segment_numbers = expand_segments(np.bincount(rows))
    counts = np.minimum(ends[run_indices] - starts, window)
    return _Segments(
        rows,
        segment_numbers,
        starts,
        counts,
        mix(anchors[starts]),
        may_self_repeat[run_indices],
    )


def further_anchors(hashes: np.ndarray, window: int, slack: int) -> np.ndarray:
    """Return each window's secondary anchor: its minimum n-gram hash for n = `window - slack`."""
    return sliding_minima(mix(PhraseHashes(hashes).sliding(window - slack)), slack + 1)


def _count_segments(
    batches: Batches, matcher: Matcher, num_buckets: int
) -> Iterator[Columns]:
    """Yield partial segment counts, as one row of arrays per anchor bucket and buffered batch.

    `copies` is 1 for a segment that may be unique. If an anchor repeats within this task, its first
    segment goes to the anchor's bucket with the count. The others have 0 and can go to any bucket.
    """

    def list_segments(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = to_text_buffer(batch["text"])
        segments = _split_into_segments(texts, matcher.units(texts), matcher)
        addresses = numbers_of(batch["address"])[segments.rows]
        columns = [
            segments.anchors,
            addresses,
            segments.numbers.astype(np.int32),
            segments.echoes,
        ]
        return pa.record_batch(columns, ["anchor", "address", "number", "echo"])

    for buffered in coalesce_batches(
        map(list_segments, split_batches_by_size(batches)), _COMBINE_BUFFER_BYTES
    ):
        anchors, addresses, segment_numbers, may_self_repeat = map(
            numbers_of, buffered.columns
        )
        group_ids = factorize(buffered["anchor"])
        group_sizes = np.bincount(group_ids, 1 + may_self_repeat).astype(np.int32)
        partial_counts = group_sizes[group_ids] * first_occurrence_mask(group_ids)

        bucket_hashes = np.where(
            partial_counts > 0, anchors, mix(addresses.view(np.uint64))
        ) >> np.uint64(32)
        bucket_ids = bucket_hashes.view(np.int64) % num_buckets
        order = np.sort(bucket_ids << 32 | np.arange(len(bucket_ids))) & 0xFFFFFFFF
        offsets = np.flatnonzero(run_boundaries(bucket_ids[order])).astype(np.int32)
        columns = (
            anchors.astype(np.int32) * (partial_counts > 0),
            addresses,
            segment_numbers,
            partial_counts,
        )
        list_arrays = (
            pa.ListArray.from_arrays(offsets, column[order]) for column in columns
        )
        yield bucket_ids[order[offsets[:-1]]], *list_arrays


def _find_candidate_segments(bucket: pa.Table, limit: int) -> pa.Table:
    """Return segments whose anchor repeats. Truncated keys only add a few false positives."""
    keys, addresses, segment_numbers, partial_counts = (
        bucket[name].combine_chunks().flatten().to_numpy()
        for name in ("keys", "addresses", "numbers", "copies")
    )
    group_ids = factorize(pa.array(keys))
    total_counts = np.bincount(group_ids, partial_counts)[group_ids]
    is_hot = (total_counts > limit) & first_occurrence_mask(group_ids)
    hot_slots = pa.array(_hot_anchor_slots(keys), mask=~is_hot)
    segments = pa.table(
        {"address": addresses, "number": segment_numbers, "crowd": hot_slots}
    )
    return segments.filter((total_counts > 1) | (partial_counts == 0))


def _build_candidate_payloads(
    batches: Batches, matcher: Matcher, hot_slots: np.ndarray
) -> Batches:
    """Build shuffle payloads for the candidate segments, excluding those with hot anchors."""

    def unpack_candidate_docs() -> Batches:
        for batch in batches:
            text = batch["document"].field("text")
            unpacked = batch.drop_columns("document").append_column("text", text)
            yield unpacked.filter(batch["wanted"].is_valid())

    def is_candidate(batch: pa.RecordBatch, segments: _Segments) -> np.ndarray:
        requested_keys = (
            list_parent_indices(batch["wanted"]) << 32
            | batch["wanted"].flatten().to_numpy()
        )
        is_requested = np.isin(
            segments.rows << 32 | segments.numbers, requested_keys, assume_unique=True
        )
        return is_requested & ~np.isin(_hot_anchor_slots(segments.anchors), hot_slots)

    return (
        _build_payload(batch, matcher, is_candidate)
        for batch in split_batches_by_size(unpack_candidate_docs())
    )


def _build_hot_anchor_payloads(
    batches: Batches, matcher: Matcher, hot_slots: np.ndarray
) -> Batches:
    def has_hot_anchor(batch: pa.RecordBatch, segments: _Segments) -> np.ndarray:
        return np.isin(_hot_anchor_slots(segments.anchors), hot_slots)

    return (
        _build_payload(batch, matcher, has_hot_anchor)
        for batch in split_batches_by_size(batches)
    )


def _build_payload(
    batch: pa.RecordBatch, matcher: Matcher, selector: _SegmentSelector
) -> pa.RecordBatch:
    """Build the shuffle payload for the selected segments of a batch of documents."""
    texts = to_text_buffer(batch["text"])
    units = matcher.units(texts)
    segments = _split_into_segments(texts, units, matcher)
    is_selected = selector(batch, segments)
    segments = _Segments(*(column[is_selected] for column in segments))
    return _build_segment_batch(
        batch,
        segments,
        -units.bounds,
        _extract_segment_bytes(texts, units, segments, matcher),
    )


def _deduplicate_payloads(payloads: Batches, matcher: Matcher) -> Iterator[Columns]:
    """Deduplicate segments map-side, replacing duplicates with removal marks."""
    for buffered in coalesce_batches(payloads, _COMBINE_BUFFER_BYTES):
        group_ids, is_duplicate = _find_duplicate_segments(buffered, matcher)
        needs_comparison = ~is_duplicate | first_occurrence_mask(group_ids)
        yield _collapse_identical_segments(
            buffered.filter(needs_comparison), group_ids[needs_comparison]
        )
        yield _marks_to_resolved_rows(
            _merge_adjacent_marks(
                *map(numbers_of, buffered.filter(is_duplicate).columns[:4])
            )
        )


def _split_by_secondary_anchors(
    batches: Batches, matcher: Matcher, slack: int
) -> Iterator[Columns]:
    """Split segments by secondary anchors and deduplicate the results map-side."""

    def split_segments(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = to_text_buffer(batch["body"])
        units = matcher.units(texts)
        segments = _split_into_segments(texts, units, matcher, slack)
        bodies = list(
            map(
                matcher.spelling,
                _extract_segment_bytes(texts, units, segments, matcher),
            )
        )
        payload = _build_segment_batch(
            batch, segments, numbers_of(batch["first"]) - units.bounds[:-1], bodies
        )
        return payload.append_column("shifts", batch["shifts"].take(segments.rows))

    for buffered in coalesce_batches(
        map(split_segments, split_batches_by_size(batches)), _COMBINE_BUFFER_BYTES
    ):
        group_ids, is_duplicate = _find_duplicate_segments(buffered, matcher)
        yield buffered.filter(~is_duplicate | first_occurrence_mask(group_ids)).columns
        yield _marks_to_resolved_rows(_mark_whole_segments(buffered, is_duplicate))


def _extract_segment_bytes(
    texts: Texts, units: Units, segments: _Segments, matcher: Matcher
) -> list[bytes]:
    last_units = segments.starts + segments.counts + matcher.window - 2
    return slice_bytes(
        texts.data, units.starts[segments.starts], units.ends[last_units]
    )


def _build_segment_batch(
    batch: pa.RecordBatch, segments: _Segments, moves: np.ndarray, bodies: list[bytes]
) -> pa.RecordBatch:
    """Build segment rows. `moves` holds per-row offsets from batch to document unit positions."""
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(segments.rows),
            "row_hash": batch["row_hash"].take(segments.rows),
            "first": segments.starts + moves[segments.rows],
            "count": segments.counts,
            "anchor": segments.anchors.view(np.int64),
            "form": np.full(len(bodies), _TEXT, np.int8),
            "body": pa.array(bodies, pa.large_binary()),
        }
    )


def _find_duplicate_segments(
    batch: pa.RecordBatch, matcher: Matcher
) -> tuple[np.ndarray, np.ndarray]:
    """Group identical segments; return the group ids and a mask of the duplicates to remove."""
    group_ids = factorize(batch["body"])
    return group_ids, matcher.losers(group_ids, numbers_of(batch["doc_id"]))


def _marks_to_resolved_rows(marks: Columns) -> Columns:
    shuffle_keys = np.asarray(marks[1]) ^ marks[2]
    nulls = pa.nulls(len(marks[0]))
    return *marks, shuffle_keys, np.full(len(shuffle_keys), _SETTLED), nulls, nulls


def _mark_whole_segments(
    stretches: pa.RecordBatch, is_duplicate: np.ndarray
) -> Columns:
    indices = np.flatnonzero(is_duplicate)
    return _build_marks(
        stretches,
        indices,
        np.zeros_like(indices),
        numbers_of(stretches["count"])[indices],
    )


def _collapse_identical_segments(
    stretches: pa.RecordBatch, group_ids: np.ndarray
) -> Columns:
    """Collapse a document's identical segments into one row with `shifts`; they share a result."""
    doc_keys = factorize(stretches["doc_id"]) << 32 | factorize(stretches["row_hash"])
    doc_group_ids = factorize(pa.array(factorize(pa.array(doc_keys)) << 32 | group_ids))
    is_first = first_occurrence_mask(doc_group_ids)
    starts = numbers_of(stretches["first"])
    duplicate_indices = np.flatnonzero(~is_first)[np.argsort(doc_group_ids[~is_first])]
    shifts = (
        starts[duplicate_indices] - starts[is_first][doc_group_ids[duplicate_indices]]
    )
    return *stretches.filter(is_first).columns, build_list_array(
        shifts, doc_group_ids[duplicate_indices], is_first.sum()
    )


def _find_duplicate_windows(batches: Batches, matcher: Matcher) -> Iterator[Columns]:
    """Yield removal marks for duplicate windows. Segments must be sorted by anchor and id.

    Identical segments are deduplicated as they arrive, so only an anchor's distinct texts are held.
    """
    pending = []
    for batch in batches:
        is_resolved = numbers_of(batch["form"]) == _SETTLED
        yield batch.filter(is_resolved).columns[:4]

        segments = pa.concat_batches([*pending, batch.filter(~is_resolved)])
        group_ids, is_duplicate = _find_duplicate_segments(segments, matcher)
        yield _mark_whole_segments(segments, is_duplicate)

        segments = segments.filter(~is_duplicate | first_occurrence_mask(group_ids))
        anchors = numbers_of(segments["anchor"])
        counts = numbers_of(segments["count"])
        window_offsets = (np.cumsum(counts) - counts)[np.searchsorted(anchors, anchors)]
        parts = list(split_by_label(segments, window_offsets // _WINDOWS_PER_BATCH))
        yield from (_compare_windows(part, matcher) for part in parts[:-1])
        pending = parts[-1:]
    yield from (_compare_windows(part, matcher) for part in pending)


def _compare_windows(stretches: pa.RecordBatch, matcher: Matcher) -> Columns:
    """Return removal marks for duplicate windows, given all segments of one or more anchors."""
    doc_ids, counts, anchors = (
        numbers_of(stretches[name]) for name in ("doc_id", "count", "anchor")
    )
    texts = to_text_buffer(stretches["body"])
    units = matcher.units(texts)
    segment_indices, offsets = expand_segments(counts)
    if len(segment_indices):
        group_ids = matcher.classes(
            texts,
            units,
            units.bounds[segment_indices] + offsets,
            anchors[segment_indices],
        )
        is_duplicate = matcher.losers(group_ids, doc_ids[segment_indices])
        segment_indices = segment_indices[is_duplicate]
        offsets = offsets[is_duplicate]
    run_bounds = np.flatnonzero(
        run_boundaries(segment_indices)
        | run_boundaries(offsets - np.arange(len(offsets)))
    )
    return _build_marks(
        stretches,
        segment_indices[run_bounds[:-1]],
        offsets[run_bounds[:-1]],
        np.diff(run_bounds),
    )


def _build_marks(
    stretches: pa.RecordBatch,
    segment_indices: np.ndarray,
    offsets: np.ndarray,
    counts: np.ndarray,
) -> Columns:
    """Mark `counts` windows from `offsets` in the selected segments and their shifted copies."""
    shifts = stretches["shifts"].take(segment_indices)
    run_indices = np.append(
        np.arange(len(segment_indices)), list_parent_indices(shifts)
    )
    flat_shifts = np.append(np.zeros_like(segment_indices), shifts.flatten().to_numpy())
    source_rows = stretches.select(["doc_id", "row_hash", "first"]).take(
        segment_indices[run_indices]
    )
    return (
        *source_rows.columns[:2],
        numbers_of(source_rows["first"]) + offsets[run_indices] + flat_shifts,
        counts[run_indices],
    )


def _merge_adjacent_marks(
    doc_ids: np.ndarray, row_hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> Columns:
    """Merge consecutive marks that cover contiguous windows of the same document."""
    ends = starts + counts
    is_boundary = run_boundaries(doc_ids) | run_boundaries(row_hashes)
    is_boundary[1:-1] |= starts[1:] != ends[:-1]
    is_start = is_boundary[:-1]
    is_end = is_boundary[1:]
    return (
        doc_ids[is_start],
        row_hashes[is_start],
        starts[is_start],
        ends[is_end] - starts[is_start],
    )


def _hot_anchor_slots(anchors: np.ndarray) -> np.ndarray:
    return anchors.astype(np.int32) & (2**_HOT_ANCHOR_BITS - 1)
