"""Test splitting against the tokenizer library, and bin packing against its bounds and optimum."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_multiset,
    create_test_df,
    library_ids,
    edge_case_docs,
    read_rows,
)
from tidygrid.llm.encoding import TOKEN_DTYPE, resolve_tokenizer_path
from tidygrid.llm.packing import (
    best_fit_decreasing,
    split_into_pieces,
    bin_count_lower_bound,
    pack_pieces,
    assemble_sequences,
)
from tidygrid.llm.queries import BYTE_TOKENIZER, packed_pieces


def validate_and_count_sequences(rows, capacity: int) -> int:
    """Assert that sequences are contiguous and within capacity; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert all(length <= capacity for length in sequence_lengths.values())
    return len(sequence_lengths)


def optimal_bin_count(
    items: list[int], capacity: int, bin_loads: tuple[int, ...] = ()
) -> int:
    if not items:
        return len(bin_loads)
    candidates = {(*bin_loads, items[0])} | {
        (*bin_loads[:index], load + items[0], *bin_loads[index + 1 :])
        for index, load in enumerate(bin_loads)
        if load + items[0] <= capacity
    }
    return min(
        optimal_bin_count(items[1:], capacity, candidate) for candidate in candidates
    )


def test_packing_preserves_all_tokens_with_high_utilization(spark, folder):
    expected = Counter()
    for doc_id, text in read_rows(folder, "documents"):
        token_ids = np.array([*library_ids(BYTE_TOKENIZER, text), 0], TOKEN_DTYPE)
        ends = list(range(len(token_ids), 0, -2048))[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[
                doc_id, piece, start, end - start, zlib.crc32(token_ids[start:end])
            ] += 1
    rows = packed_pieces(spark, folder).collect()
    assert Counter(row[:5] for row in rows) == expected
    assert (
        validate_and_count_sequences(rows, 2048)
        <= 1.005 * sum(row.length for row in rows) / 2048 + 1
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 24), min_size=1, max_size=8))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(items):
    lengths = np.array(items)
    bin_ids, _ = best_fit_decreasing(lengths, 24)
    assert (
        bin_count_lower_bound(lengths, 24)
        <= optimal_bin_count(items, 24)
        <= len(set(bin_ids))
    )


@pytest.mark.parametrize(
    "items, bins", [([51] * 10, 10), ([34] * 10, 5), ([70] * 3 + [35] * 2, 4)]
)
def test_lower_bound_is_tighter_than_total_size_bound(items, bins):
    assert bin_count_lower_bound(np.array(items), 100) == bins > -(-sum(items) // 100)


def test_best_fit_assigns_item_to_tightest_bin():
    bin_ids, offsets = best_fit_decreasing(np.array([2, 14, 9, 9]), 20)
    assert (bin_ids.tolist(), offsets.tolist()) == ([2, 1, 2, 2], [18, 0, 0, 9])


def test_repacking_across_pools_reduces_sequence_count(spark):
    rng = random.Random(0)
    pieces_df = spark.createDataFrame(
        [(rng.randint(20, 60),) for _ in range(3000)], "length int"
    )
    baseline, repacked = (
        pack_pieces(pieces_df, 100, 60, rounds).collect() for rounds in (0, 3)
    )
    assert len(baseline) == len(repacked) == 3000
    assert validate_and_count_sequences(repacked, 100) < validate_and_count_sequences(
        baseline, 100
    )
    assert {row.certified for row in baseline} == {True, False}


def test_merges_last_sequences_of_optimal_pools(spark):
    packed_rows = pack_pieces(
        spark.range(1000).selectExpr("1 AS length"), 100, pool_size=130
    ).collect()
    assert validate_and_count_sequences(packed_rows, 100) <= 11
    assert all(row.certified for row in packed_rows)


def test_assembles_sequences_from_pieces(spark):
    pieces_df = split_into_pieces(
        create_test_df(spark, edge_case_docs()[:15]),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        64,
        end_id=7,
    )
    actual = Counter()
    for row in assemble_sequences(pack_pieces(pieces_df, 64)).collect():
        parts = np.split(
            np.frombuffer(row.ids, TOKEN_DTYPE), np.cumsum(row.lengths)[:-1]
        )
        actual.update(
            (doc_id, part.tobytes()) for doc_id, part in zip(row.doc_ids, parts)
        )
    assert actual == collect_multiset(pieces_df, "doc_id", "ids")


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(Exception, match="from 1 to 10 tokens"):
        pack_pieces(spark.createDataFrame([(length,)], "length int"), 10)


def test_preserves_conflicting_and_dotted_columns(spark):
    packed_df = pack_pieces(
        create_test_df(spark, [(3, None), (7, None)]).withColumnRenamed(
            "doc_id", "length"
        )
    )
    preserved_columns = ["input_offset", "input_sequence_id", "serial", "`meta.url`"]
    assert collect_multiset(packed_df, "offset", *preserved_columns) == {
        (offset, *["in the way"] * 4): 1 for offset in (0, 7)
    }
