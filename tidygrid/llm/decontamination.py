"""Detect benchmark contamination in a training corpus.

The benchmark's n-grams are broadcast as a hash set. Every window of the corpus is looked up in it,
and every hash match is verified against the n-gram's words. The corpus is never shuffled.
"""

import json
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidygrid.llm.arrays import expand_segments, numbers_of
from tidygrid.llm.chunks import (
    Batches,
    Columns,
    add_computed_columns,
    rename_conflicting_columns,
    map_batches,
    split_batches_by_size,
)
from tidygrid.llm.corpus import cast_corpus_columns
from tidygrid.llm.texts import (
    SPANS_TYPE,
    PhraseHashes,
    Spans,
    Texts,
    hash_words,
    merge_spans,
    slice_bytes,
    spans_to_column,
    spans_from_column,
    split_words,
    to_text_buffer,
    remove_spans,
)
from tidygrid.sources.scratch import Scratch

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20
    for byte in bytes(range(256)).lower()
)

_RESULT_COLUMNS = {
    "n_words": "bigint",
    "removed": SPANS_TYPE,
    "item_ids": "array<string>",
    "kept_text": "string",
}
_PREFILTER_BITS = 22
_ENTRY_OVERHEAD = 24


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    broadcast_bytes: int = 64 * 2**20,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Annotate each document with its overlap with `benchmark_df` (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, compared with A-Z lowercased.
    An n-gram is `window` consecutive words of an item, or all words of a shorter item.

    Adds these columns:

    - `n_words`: the document's word count;
    - `removed`: the word spans covered by a matching n-gram;
    - `item_ids`: the ids of the items with a matching n-gram, as sorted strings;
    - `kept_text`: the text without those spans. To drop whole documents, filter on `removed`.

    Null and empty texts have no words in either input, and a null text stays null. Document ids are
    only passed through. Duplicate items count once, and an item with a null id matches but is not
    listed. An empty corpus returns no rows, and an empty benchmark produces no matches. Other
    columns pass through; any that conflicts with an output column is renamed `input_<name>`.
    Long texts are processed whole, using about 30 bytes of memory per input byte.

    A hash set larger than `broadcast_bytes` is broadcast in shards, with one corpus scan per shard.
    The result then depends on `scratch` until it has been written.
    """
    scratch = scratch or Scratch(docs_df.sparkSession)
    ngrams_df = scratch.keep(_build_benchmark_ngrams(benchmark_df, window))
    entry_bytes = F.length("gram") + F.octet_length("items")
    total_bytes = ngrams_df.agg(F.sum(entry_bytes + _ENTRY_OVERHEAD)).first()[0] or 1
    num_shards = math.ceil(total_bytes / broadcast_bytes)

    result_df = rename_conflicting_columns(
        cast_corpus_columns(docs_df), *_RESULT_COLUMNS
    ).withColumns(
        {
            "removed": F.lit(None).cast(SPANS_TYPE),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for shard in range(num_shards):
        shard_df = ngrams_df.where(
            F.pmod(F.xxhash64("gram"), F.lit(num_shards)) == shard
        )
        result_df = _scan_for_ngrams(
            scratch.keep(result_df.drop("kept_text")) if shard else result_df,
            shard_df.toArrow(),
        )
    return result_df


class _NgramHasher:
    """Split a chunk into normalised words and hash their n-grams."""

    def __init__(self, column: pa.Array) -> None:
        texts = to_text_buffer(column)
        self._data = texts.data.translate(_NORMALIZATION_TABLE)
        self.words = split_words(Texts(self._data, texts.bounds))
        self.hashes = PhraseHashes(hash_words(self._data, self.words))

    def spelled(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the words in each range, joined by single spaces."""
        segments = slice_bytes(
            self._data, self.words.starts[starts], self.words.ends[ends - 1]
        )
        return pa.array(
            [b" ".join(segment.split()) for segment in segments], pa.binary()
        )


def _build_benchmark_ngrams(benchmark_df: DataFrame, window: int) -> DataFrame:
    """Return (hash, size, gram, items) per distinct n-gram; `items` is a JSON array of item ids."""

    def extract_ngrams(batches: Batches) -> Iterator[Columns]:
        for chunk in split_batches_by_size(batches):
            hasher = _NgramHasher(chunk["text"])
            word_counts = np.diff(hasher.words.bounds)
            sizes = np.clip(word_counts, 1, window)
            rows, positions = expand_segments(word_counts - sizes + 1)
            starts = hasher.words.bounds[rows] + positions
            ends = starts + sizes[rows]
            hashes = hasher.hashes.between(starts, ends).view(np.int64)
            yield hashes, sizes[rows], hasher.spelled(starts, ends), chunk[
                "item_id"
            ].take(rows)

    items_df = benchmark_df.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    )
    return (
        map_batches(
            items_df,
            extract_ngrams,
            "hash bigint, size int, gram binary, item_id string",
        )
        .groupBy("hash", "size", "gram")
        .agg(F.to_json(F.sort_array(F.collect_set("item_id"))).alias("items"))
    )


def _scan_for_ngrams(docs_df: DataFrame, ngrams: pa.Table) -> DataFrame:
    """Scan the documents for `ngrams` and merge the matches with those from earlier scans."""
    ngrams = ngrams.sort_by("hash").combine_chunks()
    sizes = pc.unique(ngrams["size"]).to_pylist()
    prefilter = np.zeros(2**_PREFILTER_BITS, bool)
    prefilter[_prefilter_slots(ngrams["hash"].to_numpy())] = True
    broadcast = docs_df.sparkSession.sparkContext.broadcast
    hash_set = broadcast((ngrams.select(["hash", "gram"]), prefilter))

    # Dictionary-encode the item lists so that n-grams from a template used by thousands of items
    # share one copy of their list.
    item_lists = broadcast(ngrams["items"].combine_chunks().dictionary_encode())

    def scan_chunk(chunk: pa.RecordBatch) -> Columns:
        hasher = _NgramHasher(chunk["text"])
        spans = [spans_from_column(chunk["removed"])]
        item_ids = [set(previous_ids) for previous_ids in chunk["item_ids"].to_pylist()]
        unique_lists = item_lists.value.dictionary
        list_indices = numbers_of(item_lists.value.indices)
        for size in sizes:
            matches, ngram_indices = _find_occurrences(hasher, size, *hash_set.value)
            spans.append(matches)
            for row, list_index in set(
                zip(matches.rows.tolist(), list_indices[ngram_indices].tolist())
            ):
                item_ids[row].update(json.loads(unique_lists[list_index].as_py()))
        removed_spans = merge_spans(*spans)
        return (
            np.diff(hasher.words.bounds),
            spans_to_column(removed_spans, chunk.num_rows),
            list(map(sorted, item_ids)),
            remove_spans(chunk["text"], hasher.words, removed_spans),
        )

    added_ddl = ", ".join(map(" ".join, _RESULT_COLUMNS.items()))
    return add_computed_columns(
        docs_df, scan_chunk, added_ddl, dropped=list(_RESULT_COLUMNS)
    )


def _find_occurrences(
    hasher: _NgramHasher, size: int, ngrams: pa.Table, prefilter: np.ndarray
) -> tuple[Spans, np.ndarray]:
    """Return the verified matches for n-grams of one size, and their row indices in `ngrams`."""
    hashes = hasher.hashes.sliding(size).view(np.int64)
    benchmark_hashes = ngrams["hash"].to_numpy()
    starts = np.flatnonzero(prefilter[_prefilter_slots(hashes)])
    lower_bounds = np.searchsorted(benchmark_hashes, hashes[starts], "left")
    candidates, offsets = expand_segments(
        np.searchsorted(benchmark_hashes, hashes[starts], "right") - lower_bounds
    )
    starts = starts[candidates]
    ngram_indices = lower_bounds[candidates] + offsets

    bounds = hasher.words.bounds
    rows = np.searchsorted(bounds, starts, "right") - 1
    words_match = pc.equal(
        hasher.spelled(starts, starts + size), ngrams["gram"].take(ngram_indices)
    )
    is_match = numbers_of(words_match) & (starts + size <= bounds[rows + 1])
    rows, positions = rows[is_match], (starts - bounds[rows])[is_match]
    return Spans(rows, positions, positions + size), ngram_indices[is_match]


def _prefilter_slots(hashes: np.ndarray) -> np.ndarray:
    """Return the top bits of each hash. Negative values index the prefilter from its end."""
    return hashes >> (64 - _PREFILTER_BITS)
