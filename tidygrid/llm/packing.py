"""Pack documents into training sequences using best-fit decreasing, with an optimality check.

Pieces are hash-partitioned into pools of bounded size, and each pool is packed independently. Dual
feasible functions (Fekete and Schepers, 2001) give a lower bound on a pool's bin count; a pool that
meets it is optimal. Pools above the bound have their partially filled sequences reshuffled and
repacked. An optimal pool contributes only its least-filled sequence, which avoids leaving a
half-empty sequence in every pool.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidygrid.llm.arrays import expand_segments, sizes_to_offsets
from tidygrid.llm.chunks import (
    Batches,
    Columns,
    rename_conflicting_columns,
    map_batches,
    split_batches_by_size,
)
from tidygrid.llm.corpus import select_id_and_text
from tidygrid.llm.encoding import TOKEN_DTYPE, BroadcastEncoder
from tidygrid.llm.texts import to_binary_array
from tidygrid.sources.scratch import Scratch

_PLACEMENT_SCHEMA = (
    "serial bigint, length bigint, sequence_id bigint, offset bigint, "
    "certified boolean, exchanged boolean"
)
_ROUNDING_STEPS = range(1, 21)


def split_into_pieces(
    docs_df: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append `end_id` and return (doc_id, piece, start, length, ids) rows.

    Only documents longer than `capacity` are split; the first piece may be shorter and the rest are
    full. `ids` holds little-endian uint32 values. A null or empty text yields only `end_id`.
    Document ids pass through, so they may be duplicated or null. Empty input yields empty output,
    and other columns are ignored. Each text is encoded in full, using up to about 100 bytes of
    memory per input byte.
    """
    encoder = BroadcastEncoder(docs_df.sparkSession, tokenizer_path)

    def tokenize_and_split(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches_by_size(batches):
            ids, offsets = encoder.local().encode_documents(batch["text"], end_id)
            doc_lengths = np.diff(offsets)
            piece_counts = -(-doc_lengths // capacity)
            rows, piece_indices = expand_segments(piece_counts)
            ends = (
                doc_lengths[rows] - (piece_counts[rows] - piece_indices - 1) * capacity
            )
            lengths = np.minimum(ends, capacity)
            tokens = to_binary_array(
                ids.tobytes(), sizes_to_offsets(lengths) * TOKEN_DTYPE.itemsize
            )
            yield batch["doc_id"].take(
                rows
            ), piece_indices, ends - lengths, lengths, tokens

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(select_id_and_text(docs_df), tokenize_and_split, schema)


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = 2048,
    pool_size: int = 20_000,
    max_repack_rounds: int = 3,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset`, placing pieces contiguously from 0.

    `length` must be between 1 and `capacity`. `certified` is true if the piece's last pool provably
    uses the minimum number of sequences. Repacking never increases the sequence count and stops
    early once a round fails to reduce it. No unique key is required: duplicate rows are packed
    separately, and ties are broken by read order. Empty input yields empty output. Other columns
    pass through, and any that conflicts with an output column is renamed to `input_<name>`. The
    result depends on `scratch` until it has been written.
    """
    scratch = scratch or Scratch(pieces_df.sparkSession)
    length_error = F.raise_error(
        F.lit(f"Every piece must have from 1 to {capacity} tokens.")
    )
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(
        length_error
    )
    indexed_df = scratch.keep(
        rename_conflicting_columns(
            pieces_df, "sequence_id", "offset", "certified"
        ).select(
            F.monotonically_increasing_id().alias("serial"),
            length.cast("bigint").alias("length"),
            F.struct("*").alias("piece"),
        )
    )

    def repack(pool: pa.Table) -> pa.Table:
        return _repack(pool, capacity)

    # A sequence's id is the serial of one of its pieces. Each piece starts in its own sequence.
    pending_df = indexed_df.selectExpr(
        "serial", "length", "serial AS sequence_id", "0L AS offset"
    )
    num_pieces = num_sequences = indexed_df.count()
    finalized_dfs = []
    for round_index in range(max_repack_rounds + 1):
        num_pools = max(math.ceil(num_pieces / pool_size), 1)
        pool_id = F.pmod(
            F.xxhash64("sequence_id", F.lit(round_index)), F.lit(num_pools)
        )
        grouped = pending_df.withColumn("pool", pool_id).groupBy("pool")
        packed_df = scratch.keep(grouped.applyInArrow(repack, _PLACEMENT_SCHEMA))
        needs_repack = F.col("exchanged")
        finalized_dfs.append(packed_df.where(~needs_repack))
        pending_df = packed_df.where(needs_repack)

        is_first_piece = F.col("offset") == 0
        sequences_before = num_sequences
        sequences_after, num_pieces, num_sequences = packed_df.agg(
            F.count_if(is_first_piece),
            F.count_if(needs_repack),
            F.count_if(needs_repack & is_first_piece),
        ).first()
        if (
            not num_pieces
            or num_pools == 1
            or (round_index and sequences_after == sequences_before)
        ):
            break

    placements_df = reduce(DataFrame.unionByName, finalized_dfs, pending_df)
    return indexed_df.join(placements_df, "serial").select(
        "piece.*", "sequence_id", "offset", "certified"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one (sequence_id, doc_ids, lengths, ids) row per sequence."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id (the index of the bin's first item) and its offset in that bin."""
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    bins_by_free_space = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has exactly r tokens of free space.
    )
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bin_ids, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual feasible function transforms item sizes so that any set that fit in a bin still fits,
    making the transformed total a valid bound. This tries the identity and rounding to multiples of
    1/k, each combined with every threshold. A threshold ignores the items below it and counts those
    above `capacity - threshold` as full bins.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    thresholds = np.append(0, sizes[2 * sizes <= capacity])
    small_end = np.searchsorted(sizes, thresholds, "left")
    large_start = np.searchsorted(sizes, capacity - thresholds, "right")
    full_bins = len(lengths) - sizes_to_offsets(counts)[large_start]

    def compute_bound(scaled_sizes: np.ndarray, scaled_capacity: int) -> int:
        prefix_sums = sizes_to_offsets(scaled_sizes * counts)
        return int(
            (
                full_bins
                - (prefix_sums[small_end] - prefix_sums[large_start]) // scaled_capacity
            ).max()
        )

    def round_sizes(steps: int) -> np.ndarray:
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        return np.where(remainder == 0, sizes * steps, quotient * capacity)

    rounded_bounds = (
        compute_bound(round_sizes(steps), capacity * steps) for steps in _ROUNDING_STEPS
    )
    return max(compute_bound(sizes, capacity), *rounded_bounds)


def _repack(pool: pa.Table, capacity: int) -> pa.Table:
    """Repack a pool of whole sequences if that reduces their count, then check the lower bound."""
    pool = pool.sort_by("serial")
    serials, lengths, sequence_ids, offsets = (
        pool[name].to_numpy() for name in ("serial", "length", "sequence_id", "offset")
    )
    bin_ids, new_offsets = best_fit_decreasing(lengths, capacity)
    if np.sum(new_offsets == 0) < np.sum(offsets == 0):
        sequence_ids = serials[bin_ids]
        offsets = new_offsets
    distinct_ids, sequence_indices = np.unique(sequence_ids, return_inverse=True)
    is_optimal = len(distinct_ids) == bin_count_lower_bound(lengths, capacity)
    sequence_lengths = np.bincount(sequence_indices, lengths)
    is_repack_candidate = (
        sequence_indices == sequence_lengths.argmin() if is_optimal else True
    )
    return pa.table(
        {
            "serial": serials,
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": offsets,
            "certified": np.full(len(serials), is_optimal),
            "exchanged": is_repack_candidate
            & (sequence_lengths[sequence_indices] < capacity),
        }
    )
