"""Document fingerprinting with consistent weighted sampling (weighted MinHash; Ioffe, 2010).

A document is a bag of lowercased words weighted by term frequency. Each sample selects one word
and one quantized level of its weight, using gamma variates that depend only on the word and the
sample index. Two documents match on a sample with probability sum(min weights) / sum(max weights),
their generalized Jaccard similarity.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidygrid.llm.arrays import GOLDEN_GAMMA, first_occurrence_mask, mix, factorize
from tidygrid.llm.chunks import Columns, add_computed_columns
from tidygrid.llm.texts import Texts, hash_words, split_words, to_text_buffer

# Hex digits per sample. Different samples collide with probability 1/65,536.
_DIGITS_PER_SAMPLE = 4

_TERMS_PER_BATCH = 512
_DRAWS_PER_BLOCK = 2**23


def with_fingerprints(
    docs_df: DataFrame, columns: Mapping[str, str] | None = None, samples: int = 64
) -> DataFrame:
    """Add a hex `fingerprint` of each row's full text, without a shuffle.

    `columns` maps output columns to text columns, so several can be fingerprinted in one pass.
    Identical texts get identical fingerprints regardless of id. Null texts and texts without words
    get all zeros. Empty input yields empty output. Other columns pass through, and any that
    conflicts with an output column is renamed to `input_<name>`. Each text is processed in full,
    using about 30 bytes of memory per input byte.
    """
    columns = dict(columns or {"fingerprint": "text"})

    def compute_fingerprints(batch: pa.RecordBatch) -> Columns:
        signature_matrix = compute_signatures_deduplicated(
            pa.concat_arrays([batch[name] for name in columns.values()]), samples
        )
        return [
            [row.tobytes().hex() for row in part]
            for part in np.split(signature_matrix, len(columns))
        ]

    return add_computed_columns(
        docs_df, compute_fingerprints, ", ".join(f"`{name}` string" for name in columns)
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of samples on which two fingerprints match, from 0 to 1."""
    starts = F.sequence(F.lit(1), F.length(left), F.lit(_DIGITS_PER_SAMPLE))

    def get_sample(fingerprint: Column | str, start: Column) -> Column:
        return F.substring(fingerprint, start, _DIGITS_PER_SAMPLE)

    matches = F.filter(
        starts, lambda start: get_sample(left, start) == get_sample(right, start)
    )
    return F.size(matches) / F.size(starts)


def compute_signatures_deduplicated(values: pa.Array, samples: int) -> np.ndarray:
    """Compute `signatures` for the lowercased values, sampling each distinct value only once."""
    encoded = values.fill_null("").dictionary_encode()
    texts = to_text_buffer(encoded.dictionary)
    return signatures(Texts(texts.data.lower(), texts.bounds), samples)[
        encoded.indices.to_numpy()
    ]


def signatures(texts: Texts, samples: int) -> np.ndarray:
    """Return a signature matrix with one row of 16-bit samples per text."""
    rows, terms, weights, vocabulary = _weighted_terms(texts)
    signature_matrix = np.zeros((len(texts.bounds) - 1, samples), ">u2")
    min_costs = np.full(signature_matrix.shape, np.inf, np.float32)
    sample_indices = np.arange(samples)
    block_size = max(_DRAWS_PER_BLOCK // samples, 1)
    for block in (
        slice(start, start + block_size) for start in range(0, len(rows), block_size)
    ):
        # Most (term, weight) pairs occur in many documents, so deduplicate before sampling.
        pair_keys = terms[block] << 32 | weights[block]
        pair_ids = factorize(pa.array(pair_keys))
        distinct_keys = pair_keys[first_occurrence_mask(pair_ids)]
        hashes = vocabulary[distinct_keys >> 32]
        costs, levels = _sample_weighted_terms(
            hashes, distinct_keys & 0xFFFFFFFF, samples
        )

        doc_rows, starts = np.unique(rows[block], return_index=True)
        selected = np.array(
            [ids[costs[ids].argmin(0)] for ids in np.split(pair_ids, starts[1:])]
        )
        cost = costs[selected, sample_indices]
        level = levels[selected, sample_indices].astype(np.uint64)
        values = mix(hashes[selected] + level * GOLDEN_GAMMA) >> np.uint64(48)
        signature_matrix[doc_rows] = np.where(
            cost < min_costs[doc_rows], values, signature_matrix[doc_rows]
        )
        min_costs[doc_rows] = np.minimum(cost, min_costs[doc_rows])
    return signature_matrix


def _weighted_terms(texts: Texts) -> tuple[np.ndarray, ...]:
    """Return the row, term id and count of each distinct word per text, plus the term hashes.

    Term ids are assigned in hash order so that ties are broken consistently across batches.
    """
    words = split_words(texts)
    hashes = pa.array(hash_words(texts.data, words)).dictionary_encode()
    vocabulary, ranks = np.unique(hashes.dictionary.to_numpy(), return_inverse=True)
    rows = np.repeat(np.arange(len(texts.bounds) - 1), np.diff(words.bounds))
    row_term_keys, weights = np.unique(
        rows << 32 | ranks[hashes.indices.to_numpy()], return_counts=True
    )
    return row_term_keys >> 32, row_term_keys & 0xFFFFFFFF, weights, vocabulary


def _sample_weighted_terms(
    term_hashes: np.ndarray, weights: np.ndarray, samples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log cost and quantized weight level for each weighted term and sample."""
    costs, levels = np.empty((2, len(term_hashes), samples), np.float32)
    log_weights = np.log(weights).astype(np.float32)[:, None]
    for start in range(0, len(term_hashes), _TERMS_PER_BATCH):
        batch = slice(start, start + _TERMS_PER_BATCH)
        u1, u2, u3, u4, shift = hash_to_uniforms(term_hashes[batch], 5, samples)

        # The negative log of a product of two uniforms follows Gamma(2, 1).
        step, scale = -np.log(u1 * u2), -np.log(u3 * u4)
        levels[batch] = np.floor(log_weights[batch] / step + shift)
        costs[batch] = np.log(scale) - step * (levels[batch] - shift + 1)
    return costs, levels


def hash_to_uniforms(term_hashes: np.ndarray, count: int, samples: int) -> np.ndarray:
    """Return `count` arrays of uniform variates in (0, 1), deterministic per term and sample."""
    increments = (
        np.arange(1, (count * samples + 3) // 4 + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )
    bits = (
        mix(term_hashes[:, None] + increments)
        .astype("<u8", copy=False)
        .view("<u2")[:, : count * samples]
    )
    bits_by_variate = bits.reshape(len(term_hashes), count, samples).swapaxes(0, 1)
    return (
        bits_by_variate.astype(np.float32, order="C") + np.float32(0.5)
    ) * np.float32(2**-16)
