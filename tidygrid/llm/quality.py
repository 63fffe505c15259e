"""Select documents similar to a labelled target using importance resampling (Xie et al., 2023).

Hashed unigram and bigram models are fitted to the target and to the full raw corpus. A document's
importance weight is the ratio of its probabilities under the two models, and Gumbel top-k samples
documents without replacement in proportion to that weight. To avoid length bias, the log ratio of a
document with more than `PASSAGE_NGRAMS` n-grams is normalised to that length.

The ratio captures patterns that occur throughout a text, such as markup or repeated words. Signals
that matter after a single occurrence, such as abusive language, would be diluted. These marker
words are scored separately, and a low marker score can reject a sampled document.
"""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidygrid.llm.arrays import GOLDEN_GAMMA, numbers_of, run_boundaries
from tidygrid.llm.chunks import (
    Batches,
    Columns,
    add_computed_columns,
    map_batches,
    split_batches_by_size,
)
from tidygrid.llm.corpus import (
    cast_corpus_columns,
    select_id_and_text,
    sample_labels,
    row_hash,
)
from tidygrid.llm.texts import NON_SPACE, Texts, hash_words, split_words, to_text_buffer
from tidygrid.operators.numbering import assign_global_row_numbers
from tidygrid.sources.scratch import Scratch

PASSAGE_NGRAMS = 200

# Feature layout: n-gram buckets, word buckets, then a constant feature that counts documents.
_GRAM_BITS, _WORD_BITS = 13, 20
_NGRAM_FEATURES = slice(0, 2**_GRAM_BITS)
_WORD_FEATURES = slice(_NGRAM_FEATURES.stop, _NGRAM_FEATURES.stop + 2**_WORD_BITS)
_DOC_COUNT_INDEX = _WORD_FEATURES.stop

_UNWANTED, _WANTED, _UNLABELLED = range(3)

# Treat each run of punctuation as a separate token.
_TOKEN_CLASSES = bytes(
    kind + (chr(byte) in string.punctuation) for byte, kind in enumerate(NON_SPACE)
)

# The threshold search bins scores in steps of 0.25 from 0 down to -64.
_STEPS_PER_UNIT, _STEPS = 4, 256


class _ResampleResult(NamedTuple):
    """Per-feature log ratios, all documents with their `rank`, and the selection cutoffs."""

    model: Broadcast
    ranked: DataFrame
    size: int
    least_marker_score: float


def importance_resample(
    docs: DataFrame,
    labels: DataFrame,
    size: int | None = None,
    max_labels: int = 200_000,
    seed: int = 0,
) -> DataFrame:
    """Score and sample documents, returning one row per document with doc_id, row_hash and:

    - `log_ratio` of the full text, and the length-normalised `log_weight`;
    - `rank` in the sampling order, and `drawn`, which is true for the top `size` rows;
    - `marker_score`: negative if the text contains words typical of unwanted documents;
    - `keep`: sampled, and not rejected by the marker score threshold.

    `labels` has `doc_id` and a boolean `wanted`; the wanted documents form the target. The models
    use at most `max_labels` labels, sampled by hash, and all of the raw text. The marker score
    threshold is the one that best separates the labels. By default, `size` is the number of
    documents whose weight meets a threshold chosen in the same way.

    Labels containing a null are ignored, and conflicting labels count as unwanted. If the target
    is empty or a document has no words, its scores are 0. Ids may be null or duplicated. Duplicate
    rows tie and are retained together unless the sample cutoff falls among them. Empty input gives
    empty output, and other columns are ignored. Each text is loaded in full, using about 30 bytes
    of memory per input byte.
    """
    result = _fit_and_rank(
        docs, labels, size, max_labels, seed, Scratch(docs.sparkSession)
    )
    is_sampled = F.col("rank") <= result.size
    return result.ranked.select(
        *("doc_id", "row_hash", "log_ratio", "log_weight", "rank"),
        is_sampled.alias("drawn"),
        "marker_score",
        (is_sampled & (F.col("marker_score") >= result.least_marker_score)).alias(
            "keep"
        ),
    )


def select_resampled_documents(
    docs: DataFrame,
    labels: DataFrame,
    size: int | None = None,
    max_labels: int = 200_000,
    seed: int = 0,
) -> DataFrame:
    """Return the documents `importance_resample` keeps, and their duplicates, with all columns.

    To avoid shuffling text, each document is rescored during the scan and compared with the sort
    key of the last sampled document.
    """
    with Scratch(docs.sparkSession) as scratch:
        result = _fit_and_rank(docs, labels, size, max_labels, seed, scratch)
        (cutoff_key,) = (
            result.ranked.where(F.col("rank") <= result.size).agg(F.max("turn")).first()
        )
    metadata = F.struct("*").withField("text", F.lit(None).cast("string"))
    nested_df = cast_corpus_columns(docs).select(
        row_hash(), "text", metadata.alias("document")
    )
    selected_df = _add_importance_weights(nested_df, result.model).where(
        (_gumbel_sort_key(seed) <= cutoff_key)
        & (F.col("marker_score") >= result.least_marker_score)
    )
    document = F.col("document").withField("text", F.col("text"))
    return selected_df.select(document.alias("document")).select("document.*")


def _fit_and_rank(
    docs: DataFrame,
    labels: DataFrame,
    size: int | None,
    max_labels: int,
    seed: int,
    scratch: Scratch,
) -> _ResampleResult:
    sampled_labels = scratch.keep(sample_labels(labels, max_labels, seed))
    labelled_df = select_id_and_text(docs).join(
        F.broadcast(sampled_labels), "doc_id", "left"
    )
    corpus_df = labelled_df.select(
        "doc_id",
        row_hash(),
        F.coalesce("label", F.lit(_UNLABELLED)).alias("label"),
        "text",
    )
    model = docs.sparkSession.sparkContext.broadcast(
        _log_ratios(_count_features(corpus_df))
    )
    scored_df = scratch.keep(
        _add_importance_weights(corpus_df, model, dropped=["text"]).withColumn(
            "turn", _gumbel_sort_key(seed)
        )
    )
    if size is None:
        _, size = _find_best_threshold(scored_df, "log_weight")
    ranked_df = assign_global_row_numbers(
        scored_df, "rank", ["turn", "row_hash"], scratch
    )
    return _ResampleResult(
        model, ranked_df, size, _find_best_threshold(scored_df, "marker_score")[0]
    )


def _add_importance_weights(
    df: DataFrame, model: Broadcast, dropped: Sequence[str] = ()
) -> DataFrame:
    def score_batch(batch: pa.RecordBatch) -> Columns:
        ngrams, words = _extract_features(batch["text"])
        log_ratios, marker_scores = (
            np.bincount(row_indices, model.value[features], batch.num_rows)
            for row_indices, features in (ngrams, words)
        )
        lengths = np.maximum(
            np.bincount(ngrams[0], minlength=batch.num_rows), PASSAGE_NGRAMS
        )
        return log_ratios, log_ratios * PASSAGE_NGRAMS / lengths, marker_scores

    score_schema = "log_ratio double, log_weight double, marker_score double"
    return add_computed_columns(df, score_batch, score_schema, dropped)


def _gumbel_sort_key(seed: int) -> Column:
    """Return the negated Gumbel key. Noise comes from the row hash so retries are deterministic."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64("row_hash", F.lit(seed)), 12) + 0.5
    ) / 2**52
    return F.log(-F.log(uniform)) - F.col("log_weight")


def _extract_features(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (row index, feature index) arrays for all n-grams and each text's distinct words."""
    texts = to_text_buffer(column)
    lowercased = texts.data.lower()
    tokens = split_words(Texts(lowercased, texts.bounds), _TOKEN_CLASSES)
    hashes = hash_words(lowercased, tokens)
    row_indices = np.repeat(np.arange(len(column)), np.diff(tokens.bounds))

    # Hash bigrams by token hash difference, so all consecutive duplicate words share one bucket.
    is_same_row = row_indices[1:] == row_indices[:-1]
    ngrams = np.concatenate([hashes, np.diff(hashes)[is_same_row] * GOLDEN_GAMMA])
    ngrams = (ngrams >> np.uint64(64 - _GRAM_BITS)).view(np.int64)

    word_keys = np.sort(
        row_indices << 32 | (hashes >> np.uint64(64 - _WORD_BITS)).view(np.int64)
    )
    word_keys = word_keys[run_boundaries(word_keys)[:-1]]
    return [
        (np.concatenate([row_indices, row_indices[1:][is_same_row]]), ngrams),
        (word_keys >> 32, (word_keys & 0xFFFFFFFF) + _WORD_FEATURES.start),
    ]


def _count_features(df: DataFrame) -> np.ndarray:
    """Count feature occurrences per label, pre-aggregating within each partition."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros((_DOC_COUNT_INDEX + 1, 3), np.int64)
        for batch in split_batches_by_size(batches):
            labels = numbers_of(batch["label"])
            counts[_DOC_COUNT_INDEX] += np.bincount(labels, minlength=3)
            for row_indices, features in _extract_features(batch["text"]):
                np.add.at(counts.reshape(-1), 3 * features + labels[row_indices], 1)
        nonzero_features = np.flatnonzero(counts[:, 0] | counts[:, 1] | counts[:, 2])
        yield nonzero_features, *counts[nonzero_features].T

    label_names = ["unwanted", "wanted", "unlabelled"]
    schema = ", ".join(["feature int", *(f"{name} bigint" for name in label_names)])
    partial_counts_df = map_batches(df.select("label", "text"), count_partition, schema)
    features, *sums = (
        partial_counts_df.groupBy("feature").sum(*label_names).toArrow().columns
    )
    counts = np.zeros((3, _DOC_COUNT_INDEX + 1))
    counts[:, features.to_numpy()] = [column.to_numpy() for column in sums]
    return counts


def _log_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute log(target probability / raw corpus probability) for each feature."""
    log_ratios = np.zeros(_DOC_COUNT_INDEX, np.float32)
    if counts[_WANTED, _NGRAM_FEATURES].any():
        log_ratios[_NGRAM_FEATURES] = _ngram_log_ratios(counts[:, _NGRAM_FEATURES])
        log_ratios[_WORD_FEATURES] = _word_log_ratios(
            counts[:, _WORD_FEATURES], counts[:, _DOC_COUNT_INDEX]
        )
    return log_ratios


def _ngram_log_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute n-gram log ratios, shrinking the target distribution towards the raw corpus.

    The estimate departs from the raw distribution only enough to fall within a noise margin of the
    target counts. The margin is the largest deviation expected by chance in any bucket. Clipped
    mass is redistributed across all buckets, which takes a few iterations to converge.
    """
    target, raw = counts[_WANTED], counts.sum(0)
    smoothed = expected = raw * target.sum() / raw.sum()
    for _ in range(5):
        noise_margin = np.sqrt(2 * np.log(len(raw)) * np.maximum(smoothed, target))
        smoothed = np.clip(smoothed, target - noise_margin, target + noise_margin)
        smoothed *= target.sum() / smoothed.sum()
    return np.log((smoothed + 0.1) / (expected + 0.1))


def _word_log_ratios(doc_freqs: np.ndarray, doc_counts: np.ndarray) -> np.ndarray:
    """Compute log ratios for words rare in the target and overrepresented in unwanted documents.

    All other words score 0. Overrepresentation is determined by a likelihood-ratio test with a
    multiple-testing correction. Each weight's magnitude is capped at the corrected test statistic,
    so marginally significant words have little effect.
    """
    expected_target = doc_freqs.sum(0) * doc_counts[_WANTED] / doc_counts.sum()
    log_ratios = np.log((doc_freqs[_WANTED] + 0.1) / (expected_target + 0.1))
    observed = doc_freqs[:2]
    priors = doc_counts[:2, None] / doc_counts[:2].sum()
    expected = priors * observed.sum(0)
    llr = (observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))).sum(
        0
    )
    corrected_llr = llr - np.log(np.count_nonzero(observed[_UNWANTED] > 1) + 1)
    is_overrepresented = (observed[_UNWANTED] > expected[_UNWANTED]) & (
        corrected_llr > 0
    )
    return np.where(
        is_overrepresented & (log_ratios < np.log(1 / 4)),
        np.maximum(log_ratios, -corrected_llr),
        0,
    )


def _find_best_threshold(scored_df: DataFrame, score_col: str) -> tuple[float, int]:
    """Return the threshold (<= 0) that misclassifies the fewest labels and the row count meeting it."""
    score_bin = F.expr(
        f"greatest(least(ceil(-{score_col} * {_STEPS_PER_UNIT}), {_STEPS}), 0)"
    )
    histogram = np.zeros((3, _STEPS + 1), np.int64)
    for label, bin_index, count in (
        scored_df.groupBy("label", score_bin).count().collect()
    ):
        histogram[label, bin_index] = count
    cumulative_counts = histogram.cumsum(1)
    objective = cumulative_counts[_WANTED] - cumulative_counts[_UNWANTED]
    best_bins = np.flatnonzero(objective == objective.max())
    threshold_bin = int(best_bins[len(best_bins) // 2])
    return -threshold_bin / _STEPS_PER_UNIT, int(
        cumulative_counts[:, threshold_bin].sum()
    )
