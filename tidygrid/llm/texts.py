"""Contiguous text buffers, with words and spans represented as offset arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tidygrid.llm.arrays import (
    GOLDEN_GAMMA,
    expand_segments,
    build_list_array,
    mix,
    sizes_to_offsets,
    list_parent_indices,
    run_boundaries,
    factorize,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Byte class table for `split_words`: every byte except ASCII whitespace is part of a word.
NON_SPACE = bytes(byte not in WHITE_SPACE for byte in range(256))

# Half-open word or byte ranges, zero-based within each text.
SPANS_TYPE = "array<struct<start: int, end: int>>"

_LOW_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)


class Texts(NamedTuple):
    """Concatenated UTF-8 texts. Text i is `data[bounds[i]:bounds[i + 1]]`."""

    data: bytes
    bounds: np.ndarray


class Units(NamedTuple):
    """Byte ranges of text units (words or bytes). The units of text i start at `bounds[i]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class Spans(NamedTuple):
    """Half-open unit ranges, each relative to the text whose index is given in `rows`."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def to_text_buffer(column: pa.Array) -> Texts:
    """Convert a string or binary column to a text buffer, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    return Texts(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])


def to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Wrap `data` in a zero-copy binary array, split at the given ascending offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slice_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def split_words(texts: Texts, class_table: bytes = NON_SPACE) -> Units:
    """Split into maximal runs of one byte class. `class_table` maps bytes to classes, 0 for separators."""
    byte_classes = np.frombuffer(texts.data.translate(class_table), np.uint8)
    is_boundary = run_boundaries(byte_classes)
    is_boundary[texts.bounds] = True
    in_word = byte_classes > 0
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return Units(starts, ends, np.searchsorted(starts, texts.bounds))


def factorize_units(data: bytes, units: Units) -> np.ndarray:
    """Encode units as small integers that are equal if and only if the units' bytes are equal."""
    unit_and_gap_offsets = np.append(
        np.column_stack([units.starts, units.ends]), len(data)
    )
    return factorize(to_binary_array(data, unit_and_gap_offsets))[::2]


def read_uint64_prefixes(
    data: bytes, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Read up to eight bytes at each start offset as a little-endian uint64."""
    lanes = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    return lanes[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]


def hash_words(data: bytes, words: Units) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word."""
    sizes = words.ends - words.starts
    hashes = mix(
        read_uint64_prefixes(data, words.starts, sizes)
        + sizes.view(np.uint64) * GOLDEN_GAMMA
    )
    long_words = np.flatnonzero(sizes > 8)
    extra_lane_counts = (sizes[long_words] - 1) // 8
    segment_idx, lane_idx = expand_segments(extra_lane_counts)
    word_idx = long_words[segment_idx]
    byte_offsets = 8 * lane_idx + 8
    extra_lanes = read_uint64_prefixes(
        data, words.starts[word_idx] + byte_offsets, sizes[word_idx] - byte_offsets
    )
    extra_lanes = mix(mix(extra_lanes) + byte_offsets.view(np.uint64))
    hashes[long_words] += np.add.reduceat(
        extra_lanes, sizes_to_offsets(extra_lane_counts)[:-1]
    )
    return hashes


class PhraseHashes:
    """Polynomial rolling hashes, computed in constant time for any range of consecutive words."""

    def __init__(self, word_hashes: np.ndarray) -> None:
        inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
        self._undo = np.cumprod(np.full(len(word_hashes), inverse))
        self._sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(
            word_hashes * np.cumprod(np.full(len(word_hashes), GOLDEN_GAMMA)),
            out=self._sums[1:],
        )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._undo[starts]

    def sliding(self, window_size: int) -> np.ndarray:
        """Return the hash of every full sliding window of `window_size` words."""
        window_sums = self._sums[window_size:] - self._sums[:-window_size]
        return window_sums * self._undo[: len(window_sums)]


def merge_spans(*span_sets: Spans) -> Spans:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    rows, starts, ends = (
        np.concatenate(arrays).astype(np.int64) for arrays in zip(*span_sets)
    )
    start_keys = np.sort(rows << 32 | starts)
    end_keys = np.sort(rows << 32 | ends)
    is_boundary = np.ones(len(start_keys) + 1, bool)
    is_boundary[1:-1] = start_keys[1:] > end_keys[:-1]
    start_keys = start_keys[is_boundary[:-1]]
    end_keys = end_keys[is_boundary[1:]]
    return Spans(start_keys >> 32, start_keys & 0xFFFFFFFF, end_keys & 0xFFFFFFFF)


def spans_from_column(column: pa.ListArray) -> Spans:
    """Extract the spans from a `SPANS_TYPE` column, treating nulls as empty."""
    starts, ends = (field.to_numpy() for field in column.flatten().flatten())
    return Spans(list_parent_indices(column), starts, ends)


def spans_to_column(spans: Spans, num_rows: int) -> pa.ListArray:
    """Convert merged spans to a `SPANS_TYPE` column with `num_rows` rows."""
    fields = [spans.starts.astype(np.int32), spans.ends.astype(np.int32)]
    return build_list_array(
        pa.StructArray.from_arrays(fields, ["start", "end"]), spans.rows, num_rows
    )


def remove_spans(column: pa.Array, units: Units, spans: Spans) -> pa.Array:
    """Remove the units covered by the merged spans, along with each span's trailing separators.

    All other content is preserved, including line breaks, and nulls remain null.
    """
    texts = to_text_buffer(column)
    unit_offsets = units.bounds[spans.rows]
    next_units = unit_offsets + spans.ends
    has_next_unit = next_units < units.bounds[spans.rows + 1]
    cut_starts = units.starts[unit_offsets + spans.starts]
    cut_ends = texts.bounds[spans.rows + 1]
    cut_ends[has_next_unit] = units.starts[next_units[has_next_unit]]

    retained_bytes = b"".join(
        slice_bytes(
            texts.data, np.append(0, cut_ends), np.append(cut_starts, len(texts.data))
        )
    )
    span_offsets = np.searchsorted(spans.rows, np.arange(len(texts.bounds)))
    new_offsets = texts.bounds - sizes_to_offsets(cut_ends - cut_starts)[span_offsets]
    null_mask = column.is_null().to_numpy(zero_copy_only=False)
    result = to_binary_array(retained_bytes, new_offsets).take(
        pa.array(np.arange(len(column)), mask=null_mask)
    )
    return result.view(pa.large_string())
