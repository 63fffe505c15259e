"""Test byte-level and word-level deduplication against brute-force sliding-window references."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    Docs,
    collect_multiset,
    create_test_df,
    hex_digest,
    generate_text,
    ranked,
    read_rows,
    encode_utf8,
)
from tidygrid.llm import repeats
from tidygrid.llm.arrays import mix
from tidygrid.llm.queries import repeated_bytes, repeated_passages
from tidygrid.llm.substring_dedup import recompress, remove_repeated_passages
from tidygrid.llm.suffix_dedup import group_by_prefix, remove_repeated_bytes
from tidygrid.operators import union_all


def coverage_mask(size: int, starts: list[int], window_size: int) -> np.ndarray:
    mask = np.zeros(size, bool)
    for start in starts:
        mask[start : start + window_size] = True
    return mask


def sliding_windows(sequence: bytes | tuple, size: int):
    return (sequence[start : start + size] for start in range(len(sequence) - size + 1))


def reference_byte_dedup(docs: Docs, window_size: int):
    """Yield (doc_id, removal mask, remaining bytes) for each document."""
    counts = Counter(
        hash(window)
        for _, text in docs
        for window in sliding_windows(encode_utf8(text), window_size)
    )
    for doc_id, text in docs:
        data = encode_utf8(text)
        starts = [
            i
            for i, window in enumerate(sliding_windows(data, window_size))
            if counts[hash(window)] > 1
        ]
        removed = coverage_mask(len(data), starts, window_size)
        yield doc_id, removed, np.frombuffer(data, np.uint8)[~removed].tobytes()


def reference_word_dedup(docs: Docs, window_size: int):
    """Yield (doc_id, removal mask, remaining words joined by spaces) for each document."""
    first_seen = {}
    for doc_id, text in sorted(docs, key=lambda doc: ranked(doc[0])):
        words = tuple(encode_utf8(text).split())
        first_ids = (
            first_seen.setdefault(window, doc_id)
            for window in sliding_windows(words, window_size)
        )
        removed = coverage_mask(
            len(words),
            [i for i, first_id in enumerate(first_ids) if first_id != doc_id],
            window_size,
        )
        yield doc_id, removed, b" ".join(
            word for word, is_removed in zip(words, removed) if not is_removed
        )


def collect_kept_words(df) -> Counter:
    return Counter(
        (row.doc_id, b" ".join(encode_utf8(row.kept_text).split()))
        for row in df.collect()
    )


def generate_overlapping_docs(seed: int) -> Docs:
    """Generate documents from overlapping slices of small-vocabulary and periodic passages."""
    rng = random.Random(seed)
    sources = [
        generate_text(seed + n, 300, vocab_size).split()
        for n, vocab_size in enumerate((2, 9, 900))
    ]
    sources += [["run"] * 200, ["tick", "tock"] * 100]

    def sample_passage() -> str:
        start = rng.randrange(150)
        return " ".join(rng.choice(sources)[start : start + rng.randrange(1, 130)])

    def build_text() -> str:
        passages = [sample_passage() for _ in range(3)] + [
            generate_text(rng.random(), 30)
        ]
        return rng.choice([" ", "\n"]).join(rng.sample(passages, rng.randint(1, 4)))

    return [(rng.randrange(60), build_text()) for _ in range(50)]


def test_repeated_bytes_matches_reference(spark, folder):
    expected = Counter(
        (
            doc_id,
            len(removed),
            removed.sum(),
            (np.diff(removed * 1, prepend=0) == 1).sum(),
            hex_digest(kept_bytes),
        )
        for doc_id, removed, kept_bytes in reference_byte_dedup(
            read_rows(folder, "documents"), 400
        )
    )
    rows = repeated_bytes(spark, folder).collect()
    assert Counter(row[:5] for row in rows) == expected
    assert all(hex_digest(row.kept) == row.kept_sha256 for row in rows)


def test_repeated_passages_matches_reference(spark, folder):
    expected = Counter(
        (doc_id, len(removed), removed.sum(), hex_digest(kept_text))
        for doc_id, removed, kept_text in reference_word_dedup(
            read_rows(folder, "documents"), 13
        )
    )
    assert collect_multiset(repeated_passages(spark, folder)) == expected


@pytest.mark.parametrize(
    "window, crowd_size",
    [(1, None), (7, 2), (33, None), (100, 1), (400, None), (400, 3)],
)
def test_byte_dedup_handles_overlapping_repeats(
    spark, configure, many_partitions, window, crowd_size
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    docs = generate_overlapping_docs(window)
    result_df = remove_repeated_bytes(create_test_df(spark, docs), window, crowd_size)
    assert collect_multiset(result_df, "doc_id", "kept") == Counter(
        row[::2] for row in reference_byte_dedup(docs, window)
    )


@pytest.mark.parametrize(
    "window, crowd_size", [(1, None), (4, 2), (13, None), (13, 1), (50, None), (50, 3)]
)
def test_passage_dedup_handles_overlapping_repeats(
    spark, configure, many_partitions, window, crowd_size
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    docs = generate_overlapping_docs(window)
    result_df = remove_repeated_passages(
        create_test_df(spark, docs), window, crowd_size
    )
    assert collect_kept_words(result_df) == Counter(
        row[::2] for row in reference_word_dedup(docs, window)
    )


def test_byte_dedup_requires_full_window_match(spark):
    too_short = generate_text(1, 200)[:399]
    full_window = generate_text(2, 200)[:400]
    docs = [
        (1, f"<{too_short}>"),
        (2, f"[{too_short}]"),
        (3, f"<{full_window}>"),
        (4, f"[{full_window}]"),
    ]
    docs += [(5, "é" * 200), (6, "a" * 401)]
    assert collect_multiset(
        remove_repeated_bytes(create_test_df(spark, docs)), "doc_id", "kept"
    ) == Counter(
        [
            *((n, encode_utf8(docs[n - 1][1])) for n in (1, 2, 5)),
            (3, b"<>"),
            (4, b"[]"),
            (6, b""),
        ]
    )


def test_passage_dedup_keeps_first_occurrence_and_preserves_whitespace(spark):
    docs = [(2, " x\n a  b\tc \n y\n"), (1, "a b c a b c"), (3, "A b c"), (4, None)]
    rows = remove_repeated_passages(create_test_df(spark, docs), window=3).collect()
    assert {
        row.doc_id: (row.kept_text, list(map(tuple, row.removed))) for row in rows
    } == {
        1: ("a b c a b c", []),
        2: (" x\n y\n", [(1, 4)]),
        3: ("A b c", []),
        4: (None, []),
    }


@given(
    st.lists(st.sampled_from([b"\x00", b"\x00" * 30, b"a", b" "]), min_size=70),
    st.integers(1, 70),
)
def test_radix_sort_groups_by_exact_prefix(parts, depth):
    data = b"".join(parts)
    prefixes = list(sliding_windows(data, depth))
    group_ids = group_by_prefix(
        data, np.arange(len(prefixes)), np.zeros(len(prefixes)), depth
    )
    assert [prefixes[group_id] for group_id in group_ids] == prefixes
    assert len(set(group_ids)) == len(set(prefixes))


SYMBOLS_STRATEGY = st.lists(st.integers(0, 4), max_size=60)


@given(SYMBOLS_STRATEGY, SYMBOLS_STRATEGY, SYMBOLS_STRATEGY, st.integers(1, 4))
def test_interior_symbols_are_independent_of_context(prefix, passage, suffix, rounds):
    def get_interior_symbols(words: list[int], offset: int) -> list[tuple]:
        symbols = zip(*recompress(mix(np.array(words, np.uint64)), rounds))
        shifted = [
            (symbol_id, start - offset, end - offset)
            for symbol_id, start, end in symbols
        ]
        return [
            symbol for symbol in shifted if symbol[1] >= 0 and symbol[2] <= len(passage)
        ]

    assert get_interior_symbols(
        prefix + passage + suffix, len(prefix)
    ) == get_interior_symbols(passage, 0)


@pytest.mark.parametrize("hot_id", [None, 500])
def test_texts_sharing_doc_id_are_deduplicated_independently(spark, hot_id):
    docs = [(n, generate_text(n, 40)) for n in range(100)]
    docs += [
        (hot_id, f"{generate_text(-n, n % 30)} {generate_text(n, 10 + n % 30)}")
        for n in range(200)
    ]
    result_df = remove_repeated_passages(create_test_df(spark, docs))
    assert collect_kept_words(result_df) == Counter(
        row[::2] for row in reference_word_dedup(docs, 13)
    )


def test_hash_collisions_in_skewed_groups_cause_no_false_matches(spark, monkeypatch):
    def make_colliding_anchors(hashes, window, slack):
        return np.zeros(len(hashes) - window + 1, np.uint64)

    monkeypatch.setattr(repeats, "further_anchors", make_colliding_anchors)
    docs = [
        (
            n,
            f"{generate_text(n, 30)} x{n} {generate_text(99, 12)} y{n} {generate_text(n + 100, 30)}",
        )
        for n in range(9)
    ]
    for deduplicate, window in (
        (remove_repeated_bytes, 80),
        (remove_repeated_passages, 13),
    ):
        result_df = deduplicate(create_test_df(spark, docs), window, crowd_size=1)
        assert collect_multiset(result_df, F.size("removed"), "input_removed") == {
            (0, "in the way"): 9
        }


def test_passage_shared_by_all_documents_does_not_skew_anchor_groups(
    spark, monkeypatch
):
    original_fn = repeats._without_crowds
    captured_dfs = []

    def capture_results(*args):
        captured_dfs.extend(original_fn(*args))
        return captured_dfs

    monkeypatch.setattr(repeats, "_without_crowds", capture_results)
    docs = [
        (
            n,
            f"{generate_text(n, 30)} {generate_text(999, 40)} {generate_text(n + 1000, 30)}",
        )
        for n in range(300)
    ]
    result_df = remove_repeated_bytes(
        create_test_df(spark, docs), window=100, crowd_size=20
    )
    assert collect_multiset(result_df, "doc_id", "kept") == Counter(
        row[::2] for row in reference_byte_dedup(docs, 100)
    )
    anchor_counts_df = union_all(captured_dfs).groupBy("anchor").count()
    assert (
        len(captured_dfs) > 2 and anchor_counts_df.agg(F.max("count")).first()[0] <= 20
    )
