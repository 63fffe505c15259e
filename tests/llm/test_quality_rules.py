"""Test the rule-based filters against reference counts and the classifier on held-out labels."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    collect_multiset,
    create_test_df,
    edge_case_docs,
    generate_text,
    read_rows,
)
from tidygrid.llm import gram_classifier
from tidygrid.llm.gram_classifier import (
    NUM_FEATURES,
    GramClassifier,
    fit_classifier,
    extract_ngram_features,
    platt_scaling,
    calibration_table,
)
from tidygrid.llm.quality_rules import Thresholds, apply_quality_rules, measure
from tidygrid.llm.queries import quality_verdicts, read_table, read_texts
from tidygrid.llm.texts import to_text_buffer

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aé#😀  \n\n\r\xa0", max_size=60), min_size=1, max_size=4
)


def reference_metrics(text: str | None, window: int = 8) -> tuple[int, ...]:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
    counts = Counter(ngrams)
    repeat_starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(window)}),
    )


def create_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id bigint, wanted boolean")


def test_metrics_and_base_rules_match_reference(spark, folder):
    expected = Counter()
    for doc_id, text in read_rows(folder, "documents"):
        n_words, *other_metrics, n_repeated = reference_metrics(text)
        expected[
            doc_id,
            n_words,
            *other_metrics,
            n_repeated,
            n_words < 20 or 100 * n_repeated > 30 * n_words,
        ] += 1
    result_df = quality_verdicts(spark, folder)
    assert result_df.columns[:8] == ["doc_id", *METRIC_COLUMNS, "base_failed", "kept"]
    assert (
        collect_multiset(result_df, "doc_id", *METRIC_COLUMNS, "base_failed")
        == expected
    )
    assert result_df.where("kept IS NULL OR (kept AND base_failed)").isEmpty()


@given(TEXTS_STRATEGY, st.integers(1, 9))
def test_texts_in_same_chunk_are_measured_independently(texts, window):
    metrics = measure(to_text_buffer(pa.array(texts * 2, pa.string())), window)
    assert list(zip(*metrics)) == [
        reference_metrics(text, window) for text in texts * 2
    ]


@given(TEXTS_STRATEGY, st.integers(1, 9))
def test_features_are_independent_of_other_rows_and_block_size(texts, block_size):
    per_text_features = [
        extract_ngram_features(pa.array([text], pa.string())) for text in texts
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(gram_classifier, "_UNITS_AT_ONCE", block_size)
        rows, columns, values = extract_ngram_features(pa.array(texts, pa.string()))
    for row, expected in enumerate(per_text_features):
        assert np.array_equal(columns[rows == row], expected.columns)
        assert np.array_equal(values[rows == row], expected.values)


def test_features_are_sqrt_of_word_and_char_ngram_frequencies():
    text = "la ñ😀 la ñ😀 fin"
    _, columns, values = extract_ngram_features(pa.array([text]))
    word_mask = columns < NUM_FEATURES / 2
    for tokens, sizes, mask in [
        (text.split(), (1, 2), word_mask),
        (text, (3, 4), ~word_mask),
    ]:
        ngram_counts = Counter(
            tuple(tokens[i : i + size])
            for size in sizes
            for i in range(len(tokens) - size + 1)
        )
        assert sorted(values[mask] ** 2 * ngram_counts.total()) == pytest.approx(
            sorted(ngram_counts.values())
        )


def test_classifier_is_accurate_and_calibrated_on_held_out_documents(
    spark, sample_data
):
    folder = str(sample_data.with_name("sf0.1"))
    docs_df = read_texts(spark, folder)
    labels_df = read_table(spark, folder, "labels").selectExpr(
        "doc_id", "quality = 1 AS wanted"
    )
    is_held_out = F.col("doc_id") % 3 == 0
    result_df = apply_quality_rules(
        docs_df, fit_classifier(docs_df, labels_df.where(~is_held_out))
    )
    eval_pdf = (
        result_df.join(labels_df.where(is_held_out), "doc_id")
        .where("NOT base_failed")
        .toPandas()
    )
    positives = eval_pdf[eval_pdf.wanted]
    negatives = eval_pdf[~eval_pdf.wanted]
    assert positives.kept.mean() >= 0.99
    assert negatives.kept.mean() <= 0.05
    assert ((eval_pdf.probability - eval_pdf.wanted) ** 2).mean() < 0.01


def test_platt_scaling_recovers_log_odds_from_distorted_scores():
    rng = np.random.default_rng(0)
    log_odds = rng.normal(0, 2, 20_000)
    labels = rng.random(len(log_odds)) < 1 / (1 + np.exp(-log_odds))
    assert platt_scaling(10 * log_odds + 5, labels) == pytest.approx(
        (0.1, -0.5), rel=0.1
    )
    assert platt_scaling(np.zeros(2), np.array([True, False])) == pytest.approx((0, 0))


def test_scores_full_text_and_assigns_grades_by_threshold(spark):
    def generate_spam(seed: int, n_words: int) -> str:
        return generate_text(seed, n_words).upper().replace(" ", "!! ")

    train_docs = [
        (n, generate_spam(n, 60) if n % 4 == 0 else generate_text(n, 60))
        for n in range(200)
    ]
    labels_df = create_labels_df(spark, [(n, n % 4 != 0) for n in range(200)] * 2)
    classifier = fit_classifier(
        create_test_df(spark, train_docs), labels_df, max_labels=120
    )
    eval_docs = [
        (1, generate_text(500, 60)),
        (2, f"{generate_text(501, 20_000)} {generate_spam(502, 200_000)}"),
        (3, "short"),
    ]
    result_df = apply_quality_rules(create_test_df(spark, eval_docs), classifier)
    assert collect_multiset(
        result_df, "doc_id", "grade", "kept", "input_grade", "`meta.url`"
    ) == Counter(
        (*row, "in the way", "in the way")
        for row in [(1, "good", True), (2, "poor", False), (3, "failed", False)]
    )
    lenient_df = apply_quality_rules(
        create_test_df(spark, eval_docs), classifier, Thresholds(1, fair=0, good=2)
    )
    assert collect_multiset(lenient_df, "grade", "kept") == {("fair", True): 3}


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(13, True), (14, None), (None, False), (99, False)],
        [(13, True), (13, False)],
    ],
)
def test_falls_back_to_base_rules_without_both_label_classes(spark, labels):
    docs_df = create_test_df(spark, edge_case_docs())
    result_df = apply_quality_rules(
        docs_df, fit_classifier(docs_df, create_labels_df(spark, labels))
    )
    assert set(
        collect_multiset(result_df, "base_failed", "kept", "probability", "grade")
    ) == {
        (True, False, None, "failed"),
        (False, True, None, "fair"),
    }


def test_saved_classifier_gives_same_results_in_streaming_and_batch(
    spark, tmp_path, monkeypatch
):
    input_path, model_path, output_path = (
        str(tmp_path / name) for name in ("inbox", "model", "judged")
    )
    docs_df = create_test_df(spark, edge_case_docs()).select("doc_id", "text")
    docs_df.write.parquet(input_path)
    classifier = GramClassifier(
        np.random.default_rng(0).normal(size=NUM_FEATURES), 0.25
    )
    classifier.save(spark, model_path)

    stream_df = spark.readStream.schema(docs_df.schema).parquet(input_path)
    result_df = apply_quality_rules(stream_df, GramClassifier.load(spark, model_path))
    writer = result_df.writeStream.trigger(availableNow=True)
    writer.start(
        output_path, checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert collect_multiset(spark.read.parquet(output_path)) == collect_multiset(
        apply_quality_rules(docs_df, classifier)
    )

    monkeypatch.setattr(gram_classifier, "_RECIPE", "other features")
    with pytest.raises(ValueError, match="not other features"):
        GramClassifier.load(spark, model_path)


def test_calibration_table_compares_probabilities_with_labels_per_bin(spark):
    rows = [
        (1, 0.0),
        (2, 0.25),
        (2, 0.25),
        (3, 0.5),
        (4, 1.0),
        (5, None),
        (6, 0.9),
        (None, 0.1),
    ]
    scored_df = spark.createDataFrame(rows, "doc_id int, probability double")
    labels = [
        (1, False),
        (2, True),
        (3, True),
        (3, False),
        (4, True),
        (5, True),
        (6, None),
    ]
    name_conflict_df = scored_df.withColumn("label", F.lit("in the way"))
    assert sorted(
        collect_multiset(
            calibration_table(
                name_conflict_df, create_labels_df(spark, labels), bands=2
            )
        )
    ) == [
        pytest.approx((0, 3, 1 / 6, 2 / 3, 0.375)),
        pytest.approx((0.5, 2, 0.75, 0.5, 0.125)),
    ]
    assert not collect_multiset(
        calibration_table(scored_df.limit(0), create_labels_df(spark, labels))
    )
