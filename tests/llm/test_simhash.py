"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    collect_multiset,
    create_test_df,
    edge_case_docs,
    ranked,
    read_rows,
    encode_utf8,
)
from tidygrid.llm.queries import simhash_groups
from tidygrid.llm.simhash import find_similarity_edges, find_near_duplicates
from tidygrid.sources.scratch import Scratch


def reference_simhash(text: str | None) -> int:
    words = encode_utf8(text).lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, 1)) if words
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_close_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_simhash_groups_match_pairwise_reference(spark, folder):
    docs = [
        (doc_id, reference_simhash(text))
        for doc_id, text in read_rows(folder, "documents")
    ]
    fingerprints = {simhash for _, simhash in docs}
    components = reference_components(fingerprints, find_close_pairs(fingerprints, 3))
    expected = Counter(
        (
            doc_id,
            f"{simhash:016x}",
            min((i for i, other in docs if other in components[simhash]), key=ranked),
        )
        for doc_id, simhash in docs
    )
    assert collect_multiset(simhash_groups(spark, folder)) == expected


@pytest.mark.parametrize("distance, block_size", [(0, 512), (3, 512), (3, 16), (6, 16)])
def test_dense_clusters_stay_connected_with_few_edges(spark, distance, block_size):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(3)]
    fingerprints = {
        (centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(9))))
        - 2**63
        for centre in centres
        for _ in range(300)
    }
    fingerprints_df = spark.createDataFrame(
        [(simhash,) for simhash in fingerprints], "simhash bigint"
    )
    edges = find_similarity_edges(
        fingerprints_df, distance, Scratch(spark), block_size
    ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )
    assert block_size < 512 or len(edges) <= 8 * len(fingerprints)


def test_marks_one_text_per_group_as_first(spark):
    docs = [*edge_case_docs()[:16], (20, "a b c d"), (21, "A B\nC D")]
    representatives_df = (
        find_near_duplicates(create_test_df(spark, docs)).where("is_first").distinct()
    )
    assert Counter(row.doc_id for row in representatives_df.collect()) == Counter(
        [-3, 5, 8, 9, 11, 12, 13, 14, 14, 20, None]
    )


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        find_similarity_edges(spark.range(1).toDF("simhash"), 7, Scratch(spark))
