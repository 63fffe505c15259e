"""Per-document quality filtering: hard rules followed by a calibrated quality probability.

The thresholds are fixed, so each result is independent of the other documents. A fitted classifier
can therefore be reused across later batches or on a stream.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidygrid.llm.arrays import first_occurrence_mask, sizes_to_offsets, factorize
from tidygrid.llm.chunks import Columns, add_computed_columns
from tidygrid.llm.corpus import cast_corpus_columns
from tidygrid.llm.gram_classifier import GramClassifier
from tidygrid.llm.texts import (
    NON_SPACE,
    Spans,
    Texts,
    Units,
    merge_spans,
    slice_bytes,
    split_words,
    to_text_buffer,
    factorize_units,
)

# Characters that are typical of markup and spam.
SYMBOLS = b"#*$%&|<>"

# Bytes that never start a word character: whitespace and UTF-8 continuation bytes.
_NON_WORD_START_BYTES = bytes(
    byte for byte in range(256) if not NON_SPACE[byte] or 0x80 <= byte < 0xC0
)
_NON_NEWLINE = bytes(byte != ord("\n") for byte in range(256))

_VERDICT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " n_repeat_words bigint, base_failed boolean, kept boolean, probability double, grade string"
)


@dataclass(frozen=True)
class Thresholds:
    """Hard rule limits and the minimum probabilities for the fair and good grades."""

    min_words: int = 20
    max_repeat_percent: int = 30
    repeat_window: int = 8
    fair: float = 0.5
    good: float = 0.9


def apply_quality_rules(
    docs: DataFrame,
    classifier: GramClassifier | None,
    thresholds: Thresholds = Thresholds(),
    keep_text: bool = True,
) -> DataFrame:
    """Add quality metrics and a grade to each row. Words are split on ASCII whitespace.

    - `n_words`, `word_chars` (code points in words) and `n_symbols`;
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by an n-gram that occurs more than once in the text;
    - `base_failed`: too few words, or too many repeated words;
    - `probability` that the text is wanted; null without a classifier;
    - `grade`: 'failed', or 'poor', 'fair' or 'good' by probability; 'fair' without a classifier;
    - `kept`: whether the grade is at least fair.

    No shuffle is needed, so ids may be null or duplicated and duplicate rows give duplicate
    results. Null and empty texts have no words and fail. Empty input gives empty output. Other
    columns pass through, renamed to `input_<name>` if they collide with an output column. Each
    text is processed in full, using about 30 bytes of memory per input byte.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        classifier and vars(classifier)
    )

    def grade_batch(batch: pa.RecordBatch) -> Columns:
        metrics = measure(to_text_buffer(batch["text"]), thresholds.repeat_window)
        n_words, n_repeat_words = metrics[0], metrics[-1]
        failed = (n_words < thresholds.min_words) | (
            100 * n_repeat_words > thresholds.max_repeat_percent * n_words
        )
        probabilities = np.full(batch.num_rows, np.nan)
        if broadcast_params.value:
            probabilities = GramClassifier(**broadcast_params.value).probabilities(
                batch["text"]
            )
        is_poor = probabilities < thresholds.fair
        is_good = probabilities >= thresholds.good
        grades = np.select(
            [failed, is_poor, is_good], ["failed", "poor", "good"], "fair"
        )
        return (
            *metrics,
            failed,
            ~(failed | is_poor),
            pa.array(probabilities, from_pandas=True),
            grades,
        )

    return add_computed_columns(
        cast_corpus_columns(docs),
        grade_batch,
        _VERDICT_SCHEMA,
        dropped=[] if keep_text else ["text"],
    )


def measure(texts: Texts, repeat_window: int) -> list[np.ndarray]:
    """Count words, word code points, symbols, duplicate lines and repeated words per text."""
    words = split_words(texts)
    raw_texts = slice_bytes(texts.data, texts.bounds[:-1], texts.bounds[1:])
    return [
        np.diff(words.bounds),
        np.array(
            [len(text.translate(None, _NON_WORD_START_BYTES)) for text in raw_texts]
        ),
        np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts]
        ),
        _count_duplicate_lines(texts, words),
        _count_repeated_words(texts, words, repeat_window),
    ]


def _count_duplicate_lines(texts: Texts, words: Units) -> np.ndarray:
    lines = split_words(texts, _NON_NEWLINE)
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    is_duplicate = has_words & ~first_occurrence_mask(_factorize_per_text(texts, lines))
    return np.diff(sizes_to_offsets(is_duplicate)[lines.bounds])


def _count_repeated_words(texts: Texts, words: Units, window: int) -> np.ndarray:
    """Count the words in each text that are covered by a repeated n-gram of length `window`.

    Each n-gram gets a collision-free code, built from the codes of two shorter ones that cover it.
    """
    codes = _factorize_per_text(texts, words)
    ngram_size = 1
    while ngram_size < window:
        step = min(ngram_size, window - ngram_size)
        codes = factorize(pa.array(codes[:-step] << 32 | codes[step:]))
        ngram_size += step

    # An n-gram that crosses a text boundary is unique, because texts never share a code.
    starts = np.flatnonzero(np.bincount(codes)[codes] > 1)
    row_indices = np.searchsorted(words.bounds, starts, "right") - 1
    row_indices, starts, ends = merge_spans(Spans(row_indices, starts, starts + window))
    return np.bincount(row_indices, ends - starts, len(texts.bounds) - 1).astype(
        np.int64
    )


def _factorize_per_text(texts: Texts, units: Units) -> np.ndarray:
    """Return `factorize` codes that match only for identical units within the same text."""
    row_indices = np.repeat(np.arange(len(texts.bounds) - 1), np.diff(units.bounds))
    return factorize(pa.array(row_indices << 32 | factorize_units(texts.data, units)))
