"""Exact token counting using a two-tier lookup during the scan.

The first tier is a broadcast hash table of token counts for frequent pre-tokens. Misses fall back
to the second tier, the worker's tokenizer cache. Pre-tokens are never shuffled.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidygrid.llm.arrays import numbers_of, sizes_to_offsets
from tidygrid.llm.chunks import (
    Batches,
    Columns,
    add_computed_columns,
    map_batches,
    split_batches_by_size,
)
from tidygrid.llm.corpus import cast_corpus_columns
from tidygrid.llm.encoding import TOKEN_DTYPE, Encoder, BroadcastEncoder
from tidygrid.llm.pre_tokens import MAX_KEY_BYTES, compute_cache_keys
from tidygrid.llm.texts import Texts, to_binary_array, to_text_buffer

# Each slot stores a full pre-token, its size and its token count in 17 bytes (4.3 MiB in total).
_SLOT_BITS = 18
_SAMPLE_TASKS = 4
_ENTRIES_PER_TASK = 2**16


def count_tokens(docs: DataFrame, tokenizer: str, sample_size: int = 4000) -> DataFrame:
    """Replace `text` in every row with its total `n_bytes` and `n_tokens`.

    Null and empty texts count as 0. Ids pass through, so they may be duplicated or null. Empty input
    returns no rows. Other columns are preserved, renamed to `input_<name>` if they collide with an
    output column. Long texts are counted whole, which takes about 100 bytes of memory per input
    byte if they contain no spaces.

    The lookup table is built from about `sample_size` random documents. It stores full pre-tokens
    rather than hashes, so the sample only affects performance, never the counts.
    """
    docs = cast_corpus_columns(docs)
    broadcast_encoder = BroadcastEncoder(docs.sparkSession, tokenizer)
    frequent_pre_tokens = _sample_frequent_pre_tokens(
        docs, broadcast_encoder, sample_size
    )
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        _build_length_lookup(frequent_pre_tokens)
    )

    def count_chunk_tokens(chunk: pa.RecordBatch) -> Columns:
        encoder, (cached_heads, cached_tails, cached_counts) = (
            broadcast_encoder.local(),
            broadcast_lookup.value,
        )
        texts = to_text_buffer(chunk["text"])
        offsets = encoder.split(texts)
        heads, tails, slots = compute_cache_keys(Texts(texts.data, offsets), _SLOT_BITS)
        token_counts = cached_counts[slots].astype(np.int64)
        misses = np.flatnonzero(
            (cached_heads[slots] != heads) | (cached_tails[slots] != tails)
        )
        token_counts[misses] = _get_token_counts(
            encoder, to_binary_array(texts.data, offsets).take(misses)
        )
        cumulative_counts = sizes_to_offsets(token_counts)[
            np.searchsorted(offsets, texts.bounds)
        ]
        return np.diff(texts.bounds), np.diff(cumulative_counts)

    return add_computed_columns(
        docs, count_chunk_tokens, "n_bytes bigint, n_tokens bigint", dropped=["text"]
    )


def _get_token_counts(encoder: Encoder, pre_tokens: pa.Array) -> np.ndarray:
    return (
        numbers_of(pc.binary_length(encoder.encode_pre_tokens(pre_tokens)))
        // TOKEN_DTYPE.itemsize
    )


def _sample_frequent_pre_tokens(
    docs: DataFrame, broadcast_encoder: BroadcastEncoder, sample_size: int
) -> pa.Table:
    """Return (pre_token, uses, length) for the most frequent short pre-tokens in a document sample."""

    def find_top_pre_tokens(batches: Batches) -> Iterator[Columns]:
        frequencies = Counter()
        for chunk in split_batches_by_size(batches):
            texts = to_text_buffer(chunk["text"])
            offsets = broadcast_encoder.local().split(texts)
            cacheable = to_binary_array(texts.data, offsets).filter(
                np.diff(offsets) <= MAX_KEY_BYTES
            )
            frequencies.update(
                dict(
                    zip(
                        *(
                            field.to_pylist()
                            for field in cacheable.value_counts().flatten()
                        )
                    )
                )
            )
        if most_common := frequencies.most_common(_ENTRIES_PER_TASK):
            pre_tokens, counts = map(pa.array, zip(*most_common))
            yield pre_tokens, counts, _get_token_counts(
                broadcast_encoder.local(), pre_tokens
            )

    fraction = min(1.0, sample_size / max(docs.count(), 1))
    sample_df = docs.select("text").sample(fraction, seed=0).repartition(_SAMPLE_TASKS)
    return map_batches(
        sample_df, find_top_pre_tokens, "pre_token binary, uses bigint, length int"
    ).toArrow()


def _build_length_lookup(stats: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a direct-mapped hash table, keeping the most frequent pre-token on a slot collision."""
    stats = stats.sort_by([("uses", "descending")])
    heads, tails, slots = compute_cache_keys(
        to_text_buffer(stats["pre_token"].combine_chunks()), _SLOT_BITS
    )
    occupied_slots, first_idx = np.unique(slots, return_index=True)
    lookup = tuple(
        np.zeros(2**_SLOT_BITS, dtype) for dtype in (np.uint64, np.uint64, np.uint8)
    )
    for column, values in zip(lookup, (heads, tails, stats["length"].to_numpy())):
        column[occupied_slots] = values[first_idx]
    return lookup
