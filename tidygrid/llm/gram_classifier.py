"""A calibrated logistic regression over hashed word and character n-grams.

Each text has two hashed count vectors: one for word unigrams and bigrams, and one for character
3-grams and 4-grams. Each holds the square roots of the relative frequencies, so it has unit L2 norm
regardless of text length. Spark ML fits the weights. Platt scaling (Platt, 1999) on held-out labels
then converts scores to probabilities, so thresholds stay comparable after retraining.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidygrid.llm.arrays import (
    GOLDEN_GAMMA,
    build_list_array,
    mix,
    sizes_to_offsets,
    run_boundaries,
)
from tidygrid.llm.chunks import (
    Batches,
    Columns,
    add_computed_columns,
    map_batches,
    split_batches_by_size,
)
from tidygrid.llm.corpus import select_id_and_text, sample_labels, get_valid_labels
from tidygrid.llm.texts import hash_words, slice_bytes, split_words, to_text_buffer
from tidygrid.sources.scratch import Scratch

WORD_GRAMS, CHARACTER_GRAMS = (1, 2), (3, 4)

# Each of the two vectors has 2**_HASH_BITS hash buckets.
_HASH_BITS = 16
NUM_FEATURES = 2 * 2**_HASH_BITS

# Saved with the model because its weights are only valid for this feature configuration.
_RECIPE = f"words {WORD_GRAMS}, characters {CHARACTER_GRAMS}, {_HASH_BITS} bits"

_UNITS_AT_ONCE = 2**18
_LABELS_PER_TASK = 500


class SparseFeatures(NamedTuple):
    """A sparse feature matrix in COO format with one row per text, sorted by row and column."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True, eq=False)
class GramClassifier:
    """A linear n-gram classifier whose log odds are `features @ weights + intercept`."""

    weights: np.ndarray
    intercept: float

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        rows, columns, values = extract_ngram_features(texts)
        return (
            np.bincount(rows, self.weights[columns] * values, len(texts))
            + self.intercept
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of the positive (`wanted`) class for each text."""
        return _sigmoid(self.log_odds(texts))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifier to a new Parquet directory so that later jobs score consistently."""
        row = {
            "weights": [self.weights],
            "intercept": [self.intercept],
            "features": [_RECIPE],
        }
        spark.createDataFrame(pa.table(row)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "GramClassifier":
        """A saved classifier. One that was fitted to other features raises `ValueError`."""
        (row,) = spark.read.parquet(path).take(2)
        if row.features != _RECIPE:
            raise ValueError(
                f"The classifier in {path} is for {row.features}, not {_RECIPE}."
            )
        return cls(np.array(row.weights), row.intercept)


def fit_classifier(
    docs_df: DataFrame, labels: DataFrame, max_labels: int = 4000, seed: int = 0
) -> GramClassifier | None:
    """Train on the full text of at most `max_labels` labeled documents, sampled by hash.

    `labels` has `doc_id` and a boolean `wanted`. Rows with a null are ignored, and conflicting
    labels count as negative. Texts are deduplicated to one per id. A quarter of the documents is
    held out for calibration, unless either split would then be missing a class. Returns None if
    the sample has no positive or no negative documents.
    """
    with Scratch(docs_df.sparkSession) as scratch:
        sampled_labels_df = F.broadcast(
            scratch.keep(sample_labels(labels, max_labels, seed))
        )
        sample_df = scratch.keep(
            select_id_and_text(docs_df)
            .join(sampled_labels_df, "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.max("text").alias("text"))
            .withColumn(
                "held_out", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(4)) == 0
            )
            .repartition(math.ceil(max_labels / _LABELS_PER_TASK))
        )
        label_split_pairs = sample_df.select("label", "held_out").distinct().collect()
        if len({pair.label for pair in label_split_pairs}) < 2:
            return None
        if len(label_split_pairs) < 4:
            return _calibrate(_fit_logistic_regression(sample_df), sample_df)
        return _calibrate(
            _fit_logistic_regression(sample_df.where("NOT held_out")),
            sample_df.where("held_out"),
        )


def calibration_table(
    scored_df: DataFrame, labels: DataFrame, bands: int = 10
) -> DataFrame:
    """Compute calibration metrics over all rows of `scored_df` whose `doc_id` has a label.

    Splits `probability` into `bands` equal-width bins and returns one row per non-empty bin: its
    lower edge (`lowest`), row count (`documents`), `expected` and `observed` positive rates, and
    Brier score (`brier`). Retrain the classifier when the two rates drift apart.

    Labels are handled as in `fit_classifier`. Rows without an id or a probability are dropped,
    duplicate rows are each counted, and other columns are ignored. Empty input yields empty output.
    """
    probability = F.col("probability")
    bin_start = F.least(F.floor(probability * bands), F.lit(bands - 1)) / bands

    # Pre-aggregate to one row per id and bin so that hot ids do not skew the join.
    aggregated_df = (
        scored_df.select(F.col("doc_id").cast("bigint"), probability)
        .dropna()
        .groupBy("doc_id", bin_start.alias("lowest"))
        .agg(
            F.count("*").alias("n"),
            F.sum(probability).alias("p"),
            F.sum(probability**2).alias("squares"),
        )
    )
    doc_labels_df = (
        get_valid_labels(labels).groupBy("doc_id").agg(F.min("label").alias("label"))
    )
    return (
        aggregated_df.join(doc_labels_df, "doc_id")
        .groupBy("lowest")
        .agg(
            F.expr("sum(n) AS documents"),
            F.expr("sum(p) / sum(n) AS expected"),
            F.expr("sum(n * label) / sum(n) AS observed"),
            F.expr("sum(squares + label * (n - 2 * p)) / sum(n) AS brier"),
        )
    )


def extract_ngram_features(column: pa.Array) -> SparseFeatures:
    """Featurize each text, treating null as empty. Case is kept, as all caps signals low quality."""
    texts = to_text_buffer(column)
    words = split_words(texts)
    raw_texts = slice_bytes(texts.data, texts.bounds[:-1], texts.bounds[1:])
    decoded = [raw_text.decode(errors="replace") for raw_text in raw_texts]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    blocks = [
        *_count_ngrams(
            hash_words(texts.data, words), words.bounds, WORD_GRAMS, vector=0
        ),
        *_count_ngrams(
            code_points,
            sizes_to_offsets(list(map(len, decoded))),
            CHARACTER_GRAMS,
            vector=1,
        ),
    ]
    keys, counts = np.concatenate([np.empty((2, 0), np.int64), *blocks], axis=1)
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(run_boundaries(keys[order])[:-1])
    keys = keys[order[group_starts]]
    counts = np.add.reduceat(counts[order], group_starts)
    frequencies = counts / np.bincount(keys >> _HASH_BITS, counts)[keys >> _HASH_BITS]
    return SparseFeatures(
        keys // NUM_FEATURES, keys % NUM_FEATURES, np.sqrt(frequencies)
    )


def _count_ngrams(
    units: np.ndarray, offsets: np.ndarray, ngram_sizes: Sequence[int], vector: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text, feature) keys and their counts in blocks, to limit memory use on large texts."""
    base_keys = np.arange(len(offsets) - 1) * NUM_FEATURES + (vector << _HASH_BITS)
    for start in range(0, len(units), _UNITS_AT_ONCE):
        block = mix(
            units[start : start + _UNITS_AT_ONCE + max(ngram_sizes) - 1].astype(
                np.uint64
            )
        )
        unit_base_keys = np.repeat(
            base_keys, np.diff(np.clip(offsets - start, 0, len(block)))
        )
        hashes, keys = block, []
        for size in range(1, max(ngram_sizes) + 1):
            if size in ngram_sizes:
                in_same_text = (
                    unit_base_keys[: len(hashes)] == unit_base_keys[size - 1 :]
                )
                valid_starts = np.flatnonzero(in_same_text[:_UNITS_AT_ONCE])
                keys.append(
                    unit_base_keys[valid_starts]
                    + (hashes[valid_starts] >> np.uint64(64 - _HASH_BITS)).view(
                        np.int64
                    )
                )
            hashes = hashes[:-1] * GOLDEN_GAMMA + block[size:]
        yield np.unique(np.concatenate(keys), return_counts=True)


def _fit_logistic_regression(train_df: DataFrame) -> GramClassifier:
    schema = StructType().add("label", "double").add("features", VectorUDT())

    def vectorize(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches_by_size(batches):
            num_rows = batch.num_rows
            rows, columns, values = extract_ngram_features(batch["text"])
            sparse_vectors = {
                "type": np.zeros(num_rows, np.int8),
                "size": np.full(num_rows, NUM_FEATURES),
                "indices": build_list_array(columns, rows, num_rows),
                "values": build_list_array(values, rows, num_rows),
            }
            yield batch["label"], pa.record_batch(sparse_vectors).to_struct_array()

    estimator = LogisticRegression(maxIter=20, regParam=0.1)
    model = estimator.fit(
        map_batches(train_df.select("label", "text"), vectorize, schema)
    )
    return GramClassifier(model.coefficients.toArray(), model.intercept)


def _calibrate(model: GramClassifier, calibration_df: DataFrame) -> GramClassifier:
    labeled_df = calibration_df.select("label", "text")
    scored_df = add_computed_columns(
        labeled_df,
        lambda batch: [model.log_odds(batch["text"])],
        "score double",
        ["text"],
    )
    labels, scores = (column.to_numpy() for column in scored_df.toArrow().columns)
    slope, intercept = platt_scaling(scores, labels == 1)
    return GramClassifier(model.weights * slope, model.intercept * slope + intercept)


def platt_scaling(scores: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit the maximum-likelihood slope and intercept from scores to log odds by Newton's method.

    Targets are smoothed away from 0 and 1 to avoid overconfidence when there are few labels or the
    classes are perfectly separable.
    """
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    inputs = np.column_stack([scores, np.ones(len(scores))])

    def log_loss(params: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, inputs @ params) - targets * (inputs @ params))

    params = np.zeros(2)
    for _ in range(50):
        fitted = _sigmoid(inputs @ params)
        hessian = inputs.T @ (inputs * (fitted * (1 - fitted))[:, None])
        step = np.linalg.lstsq(hessian, inputs.T @ (targets - fitted))[0]
        params = min(
            (params + step / 2**halvings for halvings in range(8)), key=log_loss
        )
    return float(params[0]), float(params[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
