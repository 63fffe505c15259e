"""SimHash near-duplicate detection using an inverted index of fingerprint bytes.

Two 64-bit fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The
index maps (position, byte) to a posting list of fingerprints. Pairs that share at least 8 - d
posting lists become candidates, and their Hamming distance is then verified.

A single index would have only 2,048 posting lists, so it is sharded. At least half of the matching
bytes fall in the same half of the fingerprint. Each combination of that many positions is a *band*
(the `route` column), and a shard holds the fingerprints that match on one band. No pair is missed.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidygrid.llm.arrays import expand_segments, numbers_of, run_boundaries, run_ids
from tidygrid.llm.chunks import (
    Batches,
    Columns,
    add_computed_columns,
    map_batches,
    rebatch_by_group,
)
from tidygrid.llm.corpus import select_id_and_text, row_hash
from tidygrid.llm.texts import slice_bytes, to_text_buffer
from tidygrid.operators.components import connected_components
from tidygrid.operators.skew import skew_aware_join
from tidygrid.sources.scratch import Scratch

SEED = 42

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return doc_id, row_hash, simhash, component_id and `is_first` for each document.

    Fingerprints within Hamming distance `max_distance` are connected. `component_id` is the
    smallest id in the connected component, and is null only if all its ids are null. `is_first`
    flags that document, with ties broken by lowest `row_hash`. Duplicate rows produce duplicate
    results. Null texts and texts without words have fingerprint 0 and are matched like any other.
    Empty input gives empty output, and other columns are ignored. Each text is loaded whole, using
    about 30 bytes of memory per input byte. The result depends on `scratch` until it is written.
    """
    scratch = scratch or Scratch(docs.sparkSession)
    fingerprints = scratch.keep(compute_simhashes(docs, shingle_words))
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_hash")

    # Deduplicate fingerprints so that each is processed once, however many documents share it.
    distinct_fingerprints = scratch.keep(
        fingerprints.groupBy("simhash").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("copies")
        )
    )
    components = connected_components(
        find_similarity_edges(distinct_fingerprints, max_distance, scratch), scratch
    )
    fingerprint_roots = components.selectExpr(
        "explode(array(node, root)) AS simhash", "root"
    ).distinct()

    # Most documents are singletons and need no component label.
    members = scratch.keep(
        distinct_fingerprints.join(fingerprint_roots, "simhash", "left")
        .where("copies > 1 OR root IS NOT NULL")
        .select("simhash", "first", F.coalesce("root", "simhash").alias("root"))
    )
    representatives = scratch.keep(
        members.groupBy("root").agg(F.min("first").alias("first"))
    )
    labels = skew_aware_join(
        members.drop("first"), representatives, ["root"], "inner"
    ).drop("root")
    representative_key = F.coalesce("first", sort_key)
    return skew_aware_join(
        fingerprints, scratch.keep(labels), ["simhash"], "left"
    ).select(
        "doc_id",
        "row_hash",
        "simhash",
        representative_key["doc_id"].alias("component_id"),
        (sort_key == representative_key).alias("is_first"),
    )


def compute_simhashes(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return (doc_id, row_hash, simhash), using a strict bitwise majority of XXH64 shingle hashes.

    A-Z are lowercased and words are split on ASCII whitespace. Every occurrence of a shingle
    counts, and a text with fewer than `shingle_words` words is treated as a single shingle.
    """

    def compute_fingerprints(batch: pa.RecordBatch) -> Columns:
        texts = to_text_buffer(batch["text"])
        lowercased = slice_bytes(
            texts.data.lower(), texts.bounds[:-1], texts.bounds[1:]
        )
        return [
            _majority_bits(
                [_shingle_hashes(text, shingle_words) for text in lowercased]
            )
        ]

    keyed_texts = select_id_and_text(docs).select("doc_id", row_hash(), "text")
    return add_computed_columns(
        keyed_texts, compute_fingerprints, "simhash bigint", dropped=["text"]
    )


def find_similarity_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    scratch: Scratch,
    block_size: int = 512,
) -> DataFrame:
    """Return `simhash` edges (a, b) forming the same components as all pairs within `max_distance`.

    Shards larger than `block_size` are split into blocks, and each pair of blocks is an independent
    *tile* of work. Each tile emits a spanning forest, so dense clusters never emit all their pairs.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("max_distance must be from 0 to 6 bits.")
    min_matches = 8 - max_distance
    band_size = (min_matches + 1) // 2
    bands = [
        band
        for half in (range(4), range(4, 8))
        for band in combinations(half, band_size)
    ]
    in_band = np.array([np.isin(range(8), band) for band in bands])
    band_masks = (in_band * np.uint8(255)).view("<i8").ravel().tolist()

    shard_keys = F.array(*(F.col("simhash").bitwiseAND(mask) for mask in band_masks))
    postings = distinct_fingerprints.select(
        "simhash", F.posexplode(shard_keys).alias("route", "shard")
    )
    hot_shards = scratch.keep(
        postings.groupBy("route", "shard")
        .agg(F.ceil(F.count("*") / block_size).alias("blocks"))
        .where("blocks > 1")
    )
    tiles = (
        skew_aware_join(postings, hot_shards, ["route", "shard"], "left")
        .fillna({"blocks": 1})
        .withColumn("own", F.pmod(F.xxhash64("simhash"), "blocks"))
        .selectExpr("*", "explode(sequence(0, blocks - 1)) AS other")
        .selectExpr(
            "xxhash64(route, shard, least(own, other), greatest(own, other)) AS tile",
            "route",
            "simhash",
        )
    )

    def find_tile_edges(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_group(batches, "tile", 2 * block_size):
            tile_keys, band_ids, fingerprints = map(numbers_of, batch.columns)
            left, right, collision_counts = _count_pair_collisions(
                run_ids(tile_keys), fingerprints, ~in_band[band_ids]
            )
            left = left[band_size + collision_counts >= min_matches]
            right = right[band_size + collision_counts >= min_matches]
            is_similar = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            roots = fingerprints[
                _min_component_ids(
                    len(fingerprints), left[is_similar], right[is_similar]
                )
            ]
            yield fingerprints[roots != fingerprints], roots[roots != fingerprints]

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "simhash")
    return map_batches(sorted_tiles, find_tile_edges, "a bigint, b bigint")


def _shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(SEED)), "<u8"
    )


def _majority_bits(hashes: list[np.ndarray]) -> np.ndarray:
    """For each array of hashes, return the bits that are set in more than half of them."""
    sizes = np.array([len(doc_hashes) for doc_hashes in hashes])
    bin_offsets = np.repeat(np.arange(len(sizes)) * 256, sizes)
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=256 * len(sizes)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte_values in np.concatenate(hashes).view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > sizes[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _count_pair_collisions(
    tile_ids: np.ndarray, fingerprints: np.ndarray, byte_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index the selected bytes per tile; return colliding pairs and their collision counts."""
    row_indices, byte_positions = np.nonzero(byte_mask)
    byte_values = (
        fingerprints.astype("<i8")
        .view(np.uint8)
        .reshape(-1, 8)[row_indices, byte_positions]
    )
    posting_keys, row_indices = np.divmod(
        np.sort(
            ((tile_ids[row_indices] * 8 + byte_positions) * 256 + byte_values)
            * len(fingerprints)
            + row_indices
        ),
        len(fingerprints),
    )
    _, posting_offsets = expand_segments(
        np.diff(np.flatnonzero(run_boundaries(posting_keys)))
    )
    posting_indices, lags = expand_segments(posting_offsets)
    pair_keys = (
        row_indices[posting_indices - lags - 1] * len(fingerprints)
        + row_indices[posting_indices]
    )
    unique_pairs, collision_counts = np.unique(pair_keys, return_counts=True)
    return *np.divmod(unique_pairs, len(fingerprints)), collision_counts


def _min_component_ids(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots
