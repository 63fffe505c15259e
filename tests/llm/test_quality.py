"""Test importance resampling: accuracy on held-out labels and sampling behaviour."""

import math
import random
from collections import Counter
from itertools import pairwise
from struct import pack

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    collect_multiset,
    create_test_df,
    edge_case_docs,
    generate_text,
    read_rows,
)
from tidygrid.llm.quality import (
    PASSAGE_NGRAMS,
    importance_resample,
    select_resampled_documents,
)
from tidygrid.llm.queries import quality_selection, read_labels, read_table, read_texts


def create_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id bigint, wanted boolean")


def test_selection_is_accurate_on_held_out_documents(spark, sample_data):
    folder = str(sample_data.with_name("sf0.1"))
    is_held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    resampled_df = importance_resample(
        read_texts(spark, folder), read_labels(spark, folder).where(~is_held_out)
    )
    eval_df = (
        read_table(spark, folder, "labels")
        .where(is_held_out)
        .join(resampled_df, "doc_id")
    )
    keep_rates_df = eval_df.groupBy("quality", "toxic").agg(
        F.avg(F.col("keep").cast("int"))
    )
    keep_rates = {
        (quality, toxic): rate for quality, toxic, rate in keep_rates_df.collect()
    }
    print(keep_rates)
    assert keep_rates[1, 0] >= 0.98
    assert keep_rates[0, 0] <= 0.05
    assert keep_rates[1, 1] <= 0.15
    weights = collect_multiset(resampled_df.where("keep"), "log_weight")
    assert len(weights) > 0.8 * weights.total()


def test_ranks_all_documents_and_samples_top_ranked(spark, folder):
    rows = quality_selection(spark, folder).orderBy("rank").collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in read_rows(folder, "documents")
    )
    assert [row.rank for row in rows] == list(range(1, len(rows) + 1))
    assert [row.drawn for row in rows] == sorted(
        (row.drawn for row in rows), reverse=True
    )
    assert all(math.isfinite(row.log_weight) and row.keep <= row.drawn for row in rows)


def test_rejects_long_document_with_single_toxic_word(spark):
    # "zonk" is a placeholder for a toxic word.
    docs = [(n, generate_text(n, 60) + " zonk" * (n % 5 == 0)) for n in range(1000)]
    docs += [
        (1000, f"{generate_text(1000, 50_000)} Zonk!"),
        (1001, generate_text(1001, 50_000)),
    ]
    resampled_df = importance_resample(
        create_test_df(spark, docs),
        create_labels_df(spark, [(n, n % 5 != 0) for n in range(1000)]),
        max_labels=500,
    )
    assert collect_multiset(resampled_df.where("doc_id >= 1000"), "doc_id", "keep") == {
        (1000, False): 1,
        (1001, True): 1,
    }


def test_sample_depends_only_on_weights_and_seed(spark):
    rng = random.Random(0)
    docs = [(n, "common" if n % 2 else "scarce") for n in range(20_000)]
    labels_df = create_labels_df(
        spark, [(n, True) for n, _ in docs if n % 2 or rng.random() < 0.2]
    )
    docs_df = create_test_df(spark, docs)

    def draw_sample(df, seed: int) -> Counter:
        resampled_df = importance_resample(df, labels_df, size=1000, seed=seed)
        return collect_multiset(
            resampled_df.where("keep"), "doc_id", F.exp("log_weight")
        )

    sample = draw_sample(docs_df, 0)
    assert sample == draw_sample(docs_df.repartition(7), 0) != draw_sample(docs_df, 1)
    (low_weight, low_count), (high_weight, _) = sorted(
        Counter(weight for _, weight in sample).items()
    )
    assert sample.total() == 1000
    assert (
        abs(low_count / 1000 - low_weight / (low_weight + high_weight)) < 0.04
        and low_weight < high_weight / 2
    )


def test_keeps_all_documents_when_target_set_is_empty(spark):
    labels_df = create_labels_df(
        spark, [(13, True), (13, False), (None, True), (14, None)]
    )
    resampled_df = importance_resample(
        create_test_df(spark, edge_case_docs()), labels_df
    )
    assert collect_multiset(resampled_df, "log_weight", "keep") == {
        (0.0, True): len(edge_case_docs())
    }


def test_weights_ranks_and_selected_rows_match_reference(spark):
    rng = random.Random(0)
    words = ["sun", "wind", "coal", "gas"]
    docs = [
        (
            n,
            " ".join(
                rng.choices(words, [4, 3, 2, 1] if n % 3 else [1, 2, 3, 4], k=n % 150)
            ),
        )
        for n in range(600)
    ]

    def extract_ngrams(text: str) -> list:
        tokens = text.split()
        return tokens + [
            pair if pair[0] != pair[1] else "doubled" for pair in pairwise(tokens)
        ]

    raw = Counter(ngram for _, text in docs for ngram in extract_ngrams(text))
    target = Counter(
        ngram for n, text in docs if n % 3 for ngram in extract_ngrams(text)
    )
    expected = denoised = {
        ngram: raw[ngram] * target.total() / raw.total() for ngram in raw
    }
    for _ in range(5):
        noise = {
            g: math.sqrt(2 * math.log(8192) * max(denoised[g], target[g])) for g in raw
        }
        clipped = {
            g: min(max(denoised[g], target[g] - noise[g]), target[g] + noise[g])
            for g in raw
        }
        denoised = {
            ngram: clipped[ngram] * target.total() / sum(clipped.values())
            for ngram in raw
        }

    docs_df = create_test_df(spark, docs)
    labels_df = create_labels_df(spark, [(n, n % 3 > 0) for n, _ in docs])
    rows = (
        importance_resample(docs_df, labels_df, size=250, seed=5)
        .orderBy("rank")
        .collect()
    )
    gumbel_keys = []
    for row in rows:
        doc_ngrams = extract_ngrams(docs[row.doc_id][1])
        log_ratio = sum(
            math.log((denoised[ngram] + 0.1) / (expected[ngram] + 0.1))
            for ngram in doc_ngrams
        )
        log_weight = log_ratio * PASSAGE_NGRAMS / max(len(doc_ngrams), PASSAGE_NGRAMS)
        assert (row.log_ratio, row.log_weight) == pytest.approx(
            (log_ratio, log_weight), abs=1e-4
        )
        hash_bits = xxh64_intdigest(
            pack("<i", 5), xxh64_intdigest(pack("<q", row.row_hash), 42)
        )
        gumbel_keys.append(
            log_weight - math.log(-math.log(((hash_bits >> 12) + 0.5) / 2**52))
        )
    assert gumbel_keys == pytest.approx(sorted(gumbel_keys, reverse=True), abs=1e-4)
    assert rows[0].log_weight > 10

    selected_df = select_resampled_documents(docs_df, labels_df, size=250, seed=5)
    assert collect_multiset(selected_df, "doc_id", "text") == Counter(
        docs[row.doc_id] for row in rows[:250]
    )
