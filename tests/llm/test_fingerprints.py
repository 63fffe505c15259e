"""Test consistent weighted sampling against the exact generalised Jaccard similarity."""

import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    collect_multiset,
    create_test_df,
    edge_case_docs,
    generate_text,
)
from tidygrid.llm import fingerprints
from tidygrid.llm.arrays import GOLDEN_GAMMA, mix
from tidygrid.llm.fingerprints import (
    fingerprint_similarity,
    signatures,
    hash_to_uniforms,
    with_fingerprints,
)
from tidygrid.llm.texts import hash_words, split_words, to_text_buffer


def jaccard(left: str, right: str) -> float:
    a = Counter(left.lower().split())
    b = Counter(right.lower().split())
    return (a & b).total() / (a | b).total()


def test_fingerprint_similarity_approximates_jaccard(spark):
    pairs = [
        ("a b c", "C  B\nA"),
        ("a b c", "d e f"),
        ("a " * 10, "a " * 40),
        ("a " * 90 + "b " * 10, "a " * 10 + "b " * 90),
        (generate_text(1, 400), generate_text(2, 400)),
        (generate_text(1, 400), f"{generate_text(1, 200)} {generate_text(2, 200)}"),
        (generate_text(3, 5000), generate_text(3, 4500)),
    ]
    pairs_df = spark.createDataFrame(pairs, "left string, right string")
    result_df = with_fingerprints(pairs_df, {"a": "left", "b": "right"}, samples=4096)
    for left, right, estimate in result_df.select(
        "left", "right", fingerprint_similarity("a", "b")
    ).collect():
        assert estimate == pytest.approx(jaccard(left, right), abs=0.025)


def test_fingerprint_depends_only_on_text(spark):
    docs = create_test_df(spark, edge_case_docs())
    single_partition = collect_multiset(
        with_fingerprints(docs.coalesce(1)), "text", "fingerprint"
    )
    assert single_partition == collect_multiset(
        with_fingerprints(docs.repartition(20)), "text", "fingerprint"
    )
    assert single_partition.total() == len(edge_case_docs())
    assert len(single_partition) == len({text for _, text in edge_case_docs()})


def test_null_and_blank_texts_have_zero_fingerprints(spark):
    result_df = with_fingerprints(
        create_test_df(spark, [(1, None), (None, ""), (3, " \n")]), samples=2
    )
    assert collect_multiset(result_df, "fingerprint") == {("00000000",): 3}


def test_long_texts_are_not_truncated(spark):
    prefix = "same " * 300_000
    docs = create_test_df(
        spark, [(1, prefix + "x " * 300_000), (2, prefix + "y " * 300_000)]
    )
    assert len(collect_multiset(with_fingerprints(docs), "fingerprint")) == 2


def test_empty_input_returns_no_rows(spark):
    assert with_fingerprints(create_test_df(spark, [])).count() == 0


def reference_samples(text: str, n_samples: int) -> list[int]:
    """Compute a signature with the paper's unvectorized algorithm, one word and sample at a time."""
    minima = [(math.inf, 0)] * n_samples
    for word, weight in Counter(text.split()).items():
        word_buffer = to_text_buffer(pa.array([word]))
        word_hash = hash_words(word_buffer.data, split_words(word_buffer))
        for sample, (*uniforms, beta) in enumerate(
            hash_to_uniforms(word_hash, 5, n_samples)[:, 0].T.tolist()
        ):
            r = -math.log(uniforms[0] * uniforms[1])
            c = -math.log(uniforms[2] * uniforms[3])
            t = math.floor(math.log(weight) / r + beta)
            a = c / (math.exp(r * (t - beta)) * math.exp(r))
            sample_hash = mix(word_hash + np.array([t], np.uint64) * GOLDEN_GAMMA)
            minima[sample] = min(minima[sample], (a, int(sample_hash[0]) >> 48))
    return [sample_hash for _, sample_hash in minima]


@pytest.mark.parametrize("draws", [100, 2**23])
def test_signatures_match_reference_for_any_block_size(monkeypatch, draws):
    monkeypatch.setattr(fingerprints, "_DRAWS_PER_BLOCK", draws)
    texts = [
        generate_text(1, 300, 40),
        "",
        "one",
        generate_text(2, 300),
        generate_text(1, 300, 40) + " end",
    ]
    actual = signatures(to_text_buffer(pa.array(texts)), 16).tolist()
    assert actual == [reference_samples(text, 16) for text in texts]


def test_duplicate_texts_are_sampled_once(monkeypatch):
    batch_sizes = []

    def signatures_spy(texts, samples):
        batch_sizes.append(len(texts.bounds) - 1)
        return signatures(texts, samples)

    monkeypatch.setattr(fingerprints, "signatures", signatures_spy)
    texts = ["A b", None, "c", "A b", "", "c"]
    actual = fingerprints.compute_signatures_deduplicated(pa.array(texts), 8).tolist()
    assert actual == [reference_samples((text or "").lower(), 8) for text in texts]
    assert batch_sizes == [3]


def test_memory_does_not_grow_with_words_times_samples(monkeypatch):
    monkeypatch.setattr(fingerprints, "_DRAWS_PER_BLOCK", 2**18)
    texts = to_text_buffer(pa.array([" ".join(map(hex, range(200_000)))]))
    tracemalloc.start()
    try:
        signatures(texts, 64)
        assert tracemalloc.get_traced_memory()[1] < 30 * len(texts.data)
    finally:
        tracemalloc.stop()


def test_preserves_conflicting_and_dotted_columns(spark):
    result_df = with_fingerprints(create_test_df(spark, [(1, "text")]))
    assert collect_multiset(result_df, "input_fingerprint", "`meta.url`") == {
        ("in the way", "in the way"): 1
    }
