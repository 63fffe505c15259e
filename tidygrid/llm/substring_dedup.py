"""Remove passages that appear in an earlier document, using recompression (Jez, 2015).

Each round replaces every run of one symbol with a new symbol, then partitions the alphabet into
left and right sets and replaces every adjacent left-right pair with a new symbol. Symbol ids and
sides are derived from content hashes, so they are globally consistent without shuffling a
dictionary, and all rounds run in a single Spark stage.

Equal passages compress to the same symbols, except near their ends. Each symbol has a *context*,
the words that determine it, and is *interior* to any window that contains that context. Equal
windows have the same interior symbols, so a top-level symbol that no other document shares rules
out its windows as duplicates. Windows around shared symbols are verified word by word.
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tidygrid.llm.arrays import (
    GOLDEN_GAMMA,
    mix,
    sizes_to_offsets,
    run_boundaries,
    factorize,
)
from tidygrid.llm.repeats import Matcher, remove_repeats
from tidygrid.llm.texts import (
    PhraseHashes,
    Texts,
    Units,
    to_binary_array,
    hash_words,
    split_words,
    factorize_units,
)
from tidygrid.sources.scratch import Scratch

# Symbol ids, context starts and context ends (exclusive). Contexts are measured in words.
Symbols = tuple[np.ndarray, np.ndarray, np.ndarray]


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    crowd_size: int | None = None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Replace `text` in every row with `n_words`, the `removed` spans and `kept_text`.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is part of
    `window` consecutive words that also appear in an input document with a smaller id. The first
    occurrence is therefore kept, as are repeats within a document or across rows with the same id.
    Null ids sort last. `kept_text` preserves the layout; a null text has no words and stays null.
    Empty input gives empty output. Other columns pass through, renamed to `input_<name>` if they
    conflict with an output. Each text is loaded whole, using about 40 bytes of memory per byte.

    `crowd_size` is the skew threshold: windows of a symbol with more occurrences are spread across
    more tasks. It does not affect the result. The result depends on `scratch` until it is written.
    """
    matcher = _PassageMatcher(window, crowd_size)
    return remove_repeats(docs, matcher, "n_words", "kept_text string", scratch)


def recompress(symbol_ids: np.ndarray, rounds: int) -> Symbols:
    """Run `rounds` rounds of recompression, dropping symbols whose context exceeds the input."""
    positions = np.arange(len(symbol_ids) + 1)
    symbols = symbol_ids, positions[:-1], positions[1:]
    for _ in range(rounds):
        symbols = _compress_pairs(*_compress_runs(*symbols))
    return symbols


def _compress_runs(
    symbol_ids: np.ndarray, context_starts: np.ndarray, context_ends: np.ndarray
) -> Symbols:
    """Compress each run to one symbol, dropping the first and last runs, which may be partial."""
    boundaries = np.flatnonzero(run_boundaries(symbol_ids))[1:-1]
    run_starts = boundaries[:-1]
    run_ends = boundaries[1:]
    lengths = (run_ends - run_starts).view(np.uint64)
    return (
        mix(symbol_ids[run_starts] + lengths * GOLDEN_GAMMA),
        context_starts[run_starts - 1],
        context_ends[run_ends],
    )


def _compress_pairs(
    symbol_ids: np.ndarray, context_starts: np.ndarray, context_ends: np.ndarray
) -> Symbols:
    """Merge left-right pairs. Left symbols depend on the next symbol, right on the previous."""
    is_left = symbol_ids.view(np.int64) < 0
    is_pair_start, keep_mask = np.zeros((2, len(symbol_ids)), bool)
    is_pair_start[:-1] = is_left[:-1] & ~is_left[1:]
    keep_mask[:-1] = is_left[:-1]
    keep_mask[1:] |= ~is_left[1:] & ~is_left[:-1]

    pair_starts = np.flatnonzero(is_pair_start)
    kept_indices = np.flatnonzero(keep_mask)
    symbol_ids = symbol_ids.copy()
    symbol_ids[pair_starts] = mix(
        symbol_ids[pair_starts] * GOLDEN_GAMMA + symbol_ids[pair_starts + 1]
    )
    last_in_context = kept_indices + is_left[kept_indices]
    return (
        symbol_ids[kept_indices],
        context_starts[last_in_context - 1],
        context_ends[last_in_context],
    )


class _PassageMatcher(Matcher):
    spares_first = True
    unit_bytes, most_windows = 6, 2**16

    def units(self, texts: Texts) -> Units:
        return split_words(texts)

    def unit_hashes(self, texts: Texts, units: Units) -> np.ndarray:
        return hash_words(texts.data, units)

    def anchors(self, texts: Texts, units: Units) -> tuple[np.ndarray, np.ndarray]:
        """Anchor each window on its narrowest-context interior symbol, or its own hash if none."""
        word_hashes = self.unit_hashes(texts, units)
        phrase_hashes = PhraseHashes(word_hashes)

        # After r rounds a context spans about 12 * ((4/3)^r - 1) words; allow 3/4 of a window.
        rounds = max(int(math.log(1 + self.window / 16, 4 / 3)), 1)
        symbol_ids, context_starts, context_ends = recompress(word_hashes, rounds)
        widths = np.minimum(context_ends - context_starts, 255).view(np.uint64)
        ranks = widths << np.uint64(56) | (
            symbol_ids + phrase_hashes.between(context_starts, context_ends)
        ) >> np.uint64(8)

        num_windows = len(word_hashes) - self.window + 1
        interior_bounds = np.empty((num_windows, 2), np.int64)
        interior_bounds[:, 0] = sizes_to_offsets(
            np.bincount(context_starts, minlength=len(word_hashes))
        )[:num_windows]
        interior_bounds[:, 1] = np.cumsum(
            np.bincount(context_ends, minlength=len(word_hashes) + 1)
        )[self.window :]
        min_ranks = np.minimum.reduceat(
            np.append(ranks, np.uint64(0)), interior_bounds.ravel()
        )[::2]
        anchors = np.where(
            interior_bounds[:, 0] < interior_bounds[:, 1],
            min_ranks,
            phrase_hashes.sliding(self.window),
        )
        return anchors, np.empty(0, np.int64)

    def classes(
        self, texts: Texts, units: Units, starts: np.ndarray, anchors: np.ndarray
    ) -> np.ndarray:
        word_ids = factorize_units(texts.data, units).astype(np.int32)
        windows = sliding_window_view(word_ids, self.window)[starts]
        bounds = np.arange(len(starts) + 1) * self.window * word_ids.itemsize
        return factorize(to_binary_array(windows.tobytes(), bounds))

    def spelling(self, segment: bytes) -> bytes:
        return b" ".join(segment.split())
