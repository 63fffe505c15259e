"""Test product quantisation against a brute-force nearest-centroid search for each subvector."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.errors import PythonException

from tests.llm.corpora import (
    collect_multiset,
    create_test_df,
    hex_digest,
    edge_case_vectors,
    ranked,
    read_rows,
)
from tidygrid.llm import vector_codes
from tidygrid.llm.queries import embedding_codes
from tidygrid.llm.vector_codes import GridCodebookSearch, Quantiser, fit_quantiser
from tidygrid.operators.lookups import BROADCAST_THRESHOLD_CONF
from tidygrid.operators.skew import MAX_GROUP_ROWS_CONF


def reference_nearest_centroids(
    points: np.ndarray, codebook: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distances = ((points[:, None] - codebook) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def reference_embedding_codes(rows: list[tuple]) -> Counter:
    """Compute the expected output of `embedding_codes` by brute force."""
    valid_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    if not valid_rows:
        return Counter()
    ids, vectors, labels = zip(
        *sorted(valid_rows, key=lambda row: (ranked(row[0]), row[1]))
    )
    dim = max(map(len, vectors))
    padded = ((vector + [0] * dim)[:dim] for vector in vectors)
    int_vectors = np.array([[math.floor(256 * x) for x in vector] for vector in padded])

    codebooks, assignments = [], []
    for points in np.split(int_vectors, 16, axis=1):
        codebook = points[:64].copy()
        for _ in range(2):
            clusters, _ = reference_nearest_centroids(points, codebook)
            for cluster in set(clusters):
                codebook[cluster] = (
                    points[clusters == cluster].sum(axis=0)
                    // (clusters == cluster).sum()
                )
        codebooks += codebook.ravel().tolist()
        assignments.append(reference_nearest_centroids(points, codebook))

    codes = [
        bytes(code).hex()
        for code in zip(*(clusters.tolist() for clusters, _ in assignments))
    ]
    errors = sum(distances for _, distances in assignments).tolist()
    error_by_label = Counter()
    for label, error in zip(labels, errors):
        error_by_label[label] += error
    digest = hex_digest(",".join(map(str, codebooks)).encode())
    return Counter(
        zip(ids, codes, errors, map(error_by_label.get, labels), [digest] * len(ids))
    )


def test_embedding_codes_match_reference(spark, folder):
    assert collect_multiset(
        embedding_codes(spark, folder)
    ) == reference_embedding_codes(read_rows(folder, "embeddings"))


def test_skewed_label_totals_match_reference_with_broadcast_disabled(
    spark, odd_corpus, configure
):
    configure(BROADCAST_THRESHOLD_CONF, "-1")
    configure(MAX_GROUP_ROWS_CONF, "10")
    expected = reference_embedding_codes(read_rows(odd_corpus, "embeddings"))
    assert collect_multiset(embedding_codes(spark, odd_corpus)) == expected


@given(
    st.data(),
    st.integers(1, 5),
    st.sampled_from([2, 40, 10**8]),
    st.sampled_from([1, 2**20]),
)
def test_search_is_exact_with_ties_and_cache_overflow(data, dim, max_abs, cache_bytes):
    matrix_strategy = arrays(
        np.int64,
        st.tuples(st.integers(1, 70), st.just(dim)),
        elements=st.integers(-max_abs, max_abs),
    )
    codebook = data.draw(matrix_strategy)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(vector_codes, "MEMO_BYTES", cache_bytes)
        search = GridCodebookSearch(codebook)
    for points in [data.draw(matrix_strategy), codebook] * 2:
        assert np.array_equal(
            search.nearest(points), reference_nearest_centroids(points, codebook)
        )


def test_search_prunes_most_centroids_and_caches_cells(monkeypatch):
    points = np.random.default_rng(0).normal(0, 32, (200_000, 4)).astype(np.int64)
    search = GridCodebookSearch(points[:64])
    cell_counts = []
    original_fn = GridCodebookSearch._undominated

    def record_cell_count(self, cells):
        cell_counts.append(len(cells))
        return original_fn(self, cells)

    monkeypatch.setattr(GridCodebookSearch, "_undominated", record_cell_count)
    search.nearest(points)
    assert sum(cell_counts) < len(points) / 5
    assert search.candidates(points).mean() < 0.25


def test_codebooks_are_independent_of_partitioning(spark):
    vectors_df = create_test_df(spark, edge_case_vectors(), "embeddings")
    single_partition, multi_partition = (
        fit_quantiser(vectors_df.repartition(n), 4, 9, rounds=3) for n in (1, 11)
    )
    assert np.array_equal(single_partition.codebooks, multi_partition.codebooks)


def test_vectors_round_trip_when_fewer_than_codebook_size(spark):
    rows = [(2, [0.5, -1.0, 3e38], None), (1, [0.25, 0.0], None), (3, None, None)]
    vectors_df = create_test_df(spark, rows, "embeddings")
    quantiser = fit_quantiser(vectors_df, parts=2)
    first, second = (
        quantiser.decode(quantiser.encode(vectors_df)).orderBy("vec_id").collect()
    )
    assert [(row.code, row.error) for row in (first, second)] == [
        (b"\0\0", 0),
        (b"\1\1", 0),
    ]
    assert first.decoded == pytest.approx([0.25, 0, 0, 0], abs=1 / 512)
    assert second.decoded[:2] == pytest.approx([0.5, -1], abs=1 / 512)
    assert 1e6 < second.decoded[2] < 1e7
    assert first.input_code == first.input_error == first["meta.url"] == "in the way"


def test_each_iteration_reduces_quantisation_error(spark, sample_data):
    vectors_df = spark.read.parquet(f"{sample_data}/embeddings.parquet")
    quantiser = fit_quantiser(vectors_df, rounds=0)
    errors = []
    for _ in range(3):
        errors.append(quantiser.encode(vectors_df).groupBy().sum("error").first()[0])
        quantiser = quantiser.refined(vectors_df)
    assert errors[0] > errors[1] > errors[2]


def test_encode_rejects_vectors_exceeding_fitted_dimension(spark):
    quantiser = fit_quantiser(
        create_test_df(spark, [(1, [1.0] * 16, None)], "embeddings")
    )
    with pytest.raises(PythonException, match="up to 16 components"):
        quantiser.encode(
            create_test_df(spark, [(1, [1.0] * 17, None)], "embeddings")
        ).collect()


@pytest.mark.parametrize("rows", [edge_case_vectors(), []], ids=["odd", "empty"])
def test_save_and_load_preserve_codebooks_and_codes(spark, tmp_path, rows):
    vectors_df = create_test_df(spark, rows, "embeddings")
    path = str(tmp_path / "codebooks")
    fitted = fit_quantiser(vectors_df, parts=4, entries=9, rounds=1, scale=100)
    fitted.save(spark, path)
    loaded = Quantiser.load(spark, path)
    assert np.array_equal(loaded.codebooks, fitted.codebooks) and loaded.scale == 100
    assert collect_multiset(loaded.encode(vectors_df), "code") == collect_multiset(
        fitted.encode(vectors_df), "code"
    )


def test_decode_propagates_nulls_and_rejects_invalid_codes(spark):
    def decode_codes(*codes):
        codes_df = spark.createDataFrame(
            pa.table({"code": pa.array(codes, pa.binary())})
        ).coalesce(1)
        quantiser = Quantiser(np.arange(4).reshape(2, 2, 1), scale=1)
        return [row.decoded for row in quantiser.decode(codes_df).collect()]

    assert decode_codes(None, b"\1\0", None, b"\0\1") == [
        None,
        [1.5, 2.5],
        None,
        [0.5, 3.5],
    ]
    assert decode_codes(None) == [None]
    for invalid_codes in ([b"\0", b"\0\0\0"], [b"\0\2"]):
        with pytest.raises(PythonException, match="2 bytes, each below 2"):
            decode_codes(*invalid_codes)


def test_search_rejects_empty_codebook_with_descriptive_error():
    with pytest.raises(ValueError, match="no usable vector"):
        GridCodebookSearch(np.empty((0, 4), np.int64))
