"""Test benchmark decontamination against a brute-force n-gram lookup."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from tests.llm.corpora import (
    collect_multiset,
    create_test_df,
    hex_digest,
    generate_text,
    read_rows,
    encode_utf8,
)
from tidygrid.llm import decontamination
from tidygrid.llm.decontamination import decontaminate
from tidygrid.llm.queries import benchmark_overlap


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", encode_utf8(text).lower())
    )


def test_overlap_matches_brute_force_lookup(spark, folder):
    items_by_ngram = defaultdict(set)
    for item_id, text in read_rows(folder, "benchmark"):
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            items_by_ngram[words[start : start + 10]].add(item_id)

    expected = Counter()
    for doc_id, text in read_rows(folder, "documents"):
        words = tokenize_words(text)
        matched_positions = set()
        item_ids = set()
        for ngram_size in set(map(len, items_by_ngram)):
            for start in range(len(words) - ngram_size + 1):
                if matches := items_by_ngram.get(words[start : start + ngram_size]):
                    matched_positions.update(range(start, start + ngram_size))
                    item_ids.update(map(str, matches - {None}))
        digest = hex_digest(",".join(sorted(item_ids)).encode())
        expected[
            doc_id,
            len(words),
            len(matched_positions),
            len(item_ids),
            digest,
            bool(matched_positions),
        ] += 1
    assert collect_multiset(benchmark_overlap(spark, folder)) == expected


def test_removed_spans_are_independent_of_broadcast_size(spark):
    items = [
        (1, "red green blue black"),
        (2, "Green blue black white"),
        (10, "lone word"),
    ]
    docs = [
        (1, "Keep this. RED, green; blue... black white! And\nthis: lone word"),
        (2, "ends in red green"),
        (3, "blue starts the next"),
        (4, None),
    ]
    for broadcast_bytes in (2**20, 80):
        result_df = decontaminate(
            create_test_df(spark, docs).coalesce(1),
            create_test_df(spark, items, "benchmark"),
            3,
            broadcast_bytes,
        )
        assert {
            row.doc_id: (list(map(tuple, row.removed)), row.item_ids, row.kept_text)
            for row in result_df.collect()
        } == {
            1: ([(2, 7), (9, 11)], ["1", "10", "2"], "Keep this. And\nthis: "),
            2: ([], [], "ends in red green"),
            3: ([], [], "blue starts the next"),
            4: ([], [], None),
        }


def test_handles_repeated_template_shared_by_many_items(spark):
    template = generate_text(1, 40)
    items = [(item_id, f"{template} question{item_id}") for item_id in range(3000)]
    docs = [(1, f"{template} and then " * 3000), (2, generate_text(2, 40))]
    result_df = decontaminate(
        create_test_df(spark, docs), create_test_df(spark, items, "benchmark")
    )
    assert {
        row.doc_id: (row.item_ids, row.kept_text) for row in result_df.collect()
    } == {
        1: (sorted(map(str, range(3000))), "and then " * 3000),
        2: ([], generate_text(2, 40)),
    }


def test_supports_arbitrary_string_item_ids(spark):
    item_ids = ["", 'a"b\\', "a,b\n", "ñ😀"]
    benchmark_df = spark.createDataFrame(
        pa.table({"item_id": item_ids, "text": ["word"] * len(item_ids)})
    )
    assert (
        decontaminate(create_test_df(spark, [(1, "a word")]), benchmark_df)
        .first()
        .item_ids
        == item_ids
    )


def test_hash_collision_is_not_a_match():
    hasher = decontamination._NgramHasher(pa.array(["some words"]))
    colliding_ngrams = pa.table(
        {
            "hash": hasher.hashes.sliding(2).view(np.int64),
            "gram": [b"else"],
            "item_ids": [["1"]],
        }
    )
    matches, _ = decontamination._find_occurrences(
        hasher, 2, colliding_ngrams, np.ones(2**22, bool)
    )
    assert len(matches.rows) == 0
