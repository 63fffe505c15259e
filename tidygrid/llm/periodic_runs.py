"""Detect and collapse periodic repetition in text, such as output from a model stuck in a loop.

A *run* is a maximal span of words that repeats with some period at least twice. One rotation of its
period is a Lyndon word, and under one of two opposite word orderings that root ends exactly at the
next smaller suffix (Bannai et al., "The Runs Theorem", 2017). Each position therefore has two
candidate periods. Suffix trees of the document and its reverse extend every candidate forward and
backward in constant time, regardless of the period.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidygrid.llm.arrays import build_list_array
from tidygrid.llm.chunks import Columns, add_computed_columns
from tidygrid.llm.corpus import cast_corpus_columns
from tidygrid.llm.suffix_trees import SuffixForest
from tidygrid.llm.texts import (
    SPANS_TYPE,
    Spans,
    merge_spans,
    spans_to_column,
    split_words,
    to_text_buffer,
    factorize_units,
    remove_spans,
)

RUNS_TYPE = "array<struct<start: int, length: int, period: int>>"


def collapse_runs(docs_df: DataFrame, min_length: int = 12) -> DataFrame:
    """Collapse runs, replacing `text` with `n_words`, `runs`, the `removed` spans and `kept_text`.

    Words are split on ASCII whitespace, compared without normalization and indexed from 0. `runs`
    lists every run of at least `min_length` words with its smallest period, sorted by start and
    period. A word is removed if it falls after the first period of any run containing it; the
    remaining text keeps its formatting.

    Rows are processed independently without a shuffle, so ids may be null or duplicated, and
    duplicate rows yield duplicate results. Null and empty texts have no runs, and nulls are
    preserved. Empty input yields empty output. Other columns pass through, and any that conflicts
    with an output column is renamed to `input_<name>`. Each text is searched in full, using 350 to
    650 bytes of memory per word.
    """

    def collapse_batch(batch: pa.RecordBatch) -> Columns:
        texts = to_text_buffer(batch["text"])
        words = split_words(texts)
        rows, *run_fields = find_runs(
            factorize_units(texts.data, words), words.bounds, min_length
        )
        starts, lengths, periods = run_fields
        runs = pa.StructArray.from_arrays(run_fields, ["start", "length", "period"])
        removed_spans = merge_spans(Spans(rows, starts + periods, starts + lengths))
        return (
            np.diff(words.bounds),
            build_list_array(runs, rows, batch.num_rows),
            spans_to_column(removed_spans, batch.num_rows),
            remove_spans(batch["text"], words, removed_spans),
        )

    added_schema = (
        f"n_words bigint, runs {RUNS_TYPE}, removed {SPANS_TYPE}, kept_text string"
    )
    return add_computed_columns(
        cast_corpus_columns(docs_df), collapse_batch, added_schema, dropped=["text"]
    )


def longest_run(runs: Column | str) -> Column:
    """Return a document's longest run (the first on ties), or null if it has none."""
    lengths = F.transform(runs, lambda run: run["length"])
    return F.try_element_at(
        runs, F.array_position(lengths, F.array_max(lengths)).cast("int")
    )


def find_runs(word_ids: np.ndarray, offsets: np.ndarray, min_length: int) -> np.ndarray:
    """Return a 4 x n array of runs (text, start, length, period), sorted by text, start and period.

    Text i is `word_ids[offsets[i]:offsets[i + 1]]`, with word ids starting at 0.
    """
    # Terminate each text with a 0 sentinel. Index `last - p` of the reversed array reads backward
    # from just before position p.
    symbols = np.insert(word_ids + 1, offsets[1:], 0)
    offsets = offsets + np.arange(len(offsets))
    last = len(symbols) - 1
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    root_starts, root_ends, forward_lengths = _extend_lyndon_roots(
        SuffixForest(symbols, offsets), rows
    )

    reversed_forest = SuffixForest(
        np.roll(symbols[::-1], -1), len(symbols) - offsets[::-1]
    )
    backward_lengths = reversed_forest.common_extension(
        last - root_starts, last - root_ends
    )
    periods = root_ends - root_starts
    starts = root_starts - backward_lengths
    lengths = backward_lengths + periods + forward_lengths

    # A run has a root in every period, so deduplicate by keeping only the first.
    selected = np.flatnonzero(
        (backward_lengths < periods) & (lengths >= np.maximum(2 * periods, min_length))
    )
    selected = selected[np.lexsort((periods[selected], starts[selected]))]
    starts = starts[selected]
    lengths = lengths[selected]
    periods = periods[selected]
    return np.array(
        [rows[starts], starts - offsets[rows[starts]], lengths, periods], np.int32
    )


def _extend_lyndon_roots(forest: SuffixForest, rows: np.ndarray) -> np.ndarray:
    """Return a 3 x n array of each Lyndon root's start, end and forward extension length."""
    roots = []
    for ranks in (forest.ranks, -forest.ranks):
        ends = _next_smaller(ranks)
        starts = np.flatnonzero(np.append(rows, -1)[ends] == rows)
        forward_lengths = forest.common_extension(starts, ends[starts])
        starts = starts[forward_lengths > 0]
        forward_lengths = forward_lengths[forward_lengths > 0]
        roots.append([starts, ends[starts], forward_lengths])
    return np.concatenate(roots, axis=1)


def _next_smaller(ranks: np.ndarray) -> np.ndarray:
    """Return the index of the next smaller rank for each position, or `len(ranks)` if none."""
    ranks = np.append(ranks, ranks.min() - 1)
    next_indices = np.arange(1, len(ranks))
    rank_view = memoryview(ranks)
    next_view = memoryview(next_indices)
    for position in np.flatnonzero(ranks[1:] > ranks[:-1])[::-1].tolist():
        rank = rank_view[position]
        candidate = next_view[position + 1]
        while rank_view[candidate] > rank:
            candidate = next_view[candidate]
        next_view[position] = candidate
    return next_indices
