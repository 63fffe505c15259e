"""Compress embeddings to one byte per subvector using product quantisation.

Each subspace has a codebook (Jegou et al., 2011), fitted to all vectors with Lloyd's algorithm.
Integer arithmetic keeps the codes independent of how the rows are partitioned.

To avoid an exhaustive codebook search, each subspace is divided into a grid. For every cell it
visits, a task caches the centroids that could be nearest to a point in that cell. This is effective
up to about eight dimensions per subvector; beyond that, few subvectors share a cell.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidygrid.llm.arrays import (
    GOLDEN_GAMMA,
    expand_segments,
    first_occurrence_mask,
    mix,
    numbers_of,
    run_boundaries,
    factorize,
)
from tidygrid.llm.chunks import (
    Batches,
    Columns,
    add_computed_columns,
    map_batches,
    split_batches_by_size,
)
from tidygrid.llm.texts import to_binary_array, to_text_buffer

# Size of the grid cell cache, per task and codebook.
MEMO_BYTES = 2**20

_MAX_CHUNK_ELEMENTS = 2**20


class GridCodebookSearch:
    """Exact nearest-centroid search over one codebook, using a fixed-size cache of grid cells."""

    def __init__(self, codebook: np.ndarray) -> None:
        num_centroids, width = codebook.shape
        if not num_centroids:
            raise ValueError(
                "The codebooks are empty, because no usable vector was there to fit."
            )
        bitmask_bytes = math.ceil(num_centroids / 8)
        num_slots = max(MEMO_BYTES // (8 * width + bitmask_bytes), 1)
        self._codebook = codebook
        self._side = max(int(codebook.std(axis=0).mean() / 2), 1)
        self._salts = np.arange(1, width + 1, dtype=np.uint64) * GOLDEN_GAMMA

        # Each slot stores one cell and a bitmask of its candidates. Empty slots have no bits set.
        self._cells = np.zeros((num_slots, width), np.int64)
        self._flags = np.zeros((num_slots, bitmask_bytes), np.uint8)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid index (lowest on ties) and squared distance."""
        chunk_size = max(_MAX_CHUNK_ELEMENTS // self._codebook.size, 1)
        results = [
            self._evaluate(points[start : start + chunk_size])
            for start in range(0, len(points), chunk_size)
        ]
        centroid_idx, distances = np.concatenate(results, axis=1)
        return centroid_idx, distances

    def candidates(self, points: np.ndarray) -> np.ndarray:
        """Return a mask per point of the centroids that could be nearest within its grid cell."""
        cells = points // self._side
        slots = mix(cells.view(np.uint64) + self._salts).sum(axis=1) % np.uint64(
            len(self._cells)
        )
        bitmasks = self._flags[slots]
        misses = np.flatnonzero(
            ~bitmasks.any(axis=1) | (self._cells[slots] != cells).any(axis=1)
        )

        cell_ids = factorize(_rows_as_binary(cells[misses]))
        unique_misses = misses[first_occurrence_mask(cell_ids)]
        bitmasks[misses] = np.packbits(self._undominated(cells[unique_misses]), axis=1)[
            cell_ids
        ]
        to_cache = unique_misses[np.unique(slots[unique_misses], return_index=True)[1]]
        self._cells[slots[to_cache]], self._flags[slots[to_cache]] = (
            cells[to_cache],
            bitmasks[to_cache],
        )
        return np.unpackbits(bitmasks, axis=1, count=len(self._codebook)).view(bool)

    def _undominated(self, cells: np.ndarray) -> np.ndarray:
        """Flag centroids whose minimum distance to a cell does not exceed any other's maximum."""
        lower_gaps = (cells * self._side)[:, None] - self._codebook
        upper_gaps = -lower_gaps - (self._side - 1)
        min_distances = _squared_norm(np.maximum(np.maximum(lower_gaps, upper_gaps), 0))
        max_distances = _squared_norm(np.minimum(lower_gaps, upper_gaps))
        return min_distances <= max_distances.min(axis=1, keepdims=True)

    def _evaluate(self, points: np.ndarray) -> np.ndarray:
        point_idx, centroid_idx = np.nonzero(self.candidates(points))
        distances = _squared_norm(points[point_idx] - self._codebook[centroid_idx])
        min_distances = np.minimum.reduceat(
            distances, np.flatnonzero(run_boundaries(point_idx)[:-1])
        )
        nearest_idx = np.flatnonzero(distances == min_distances[point_idx])
        return np.array(
            [
                centroid_idx[nearest_idx[run_boundaries(point_idx[nearest_idx])[:-1]]],
                min_distances,
            ]
        )


@dataclass(frozen=True, eq=False)
class Quantiser:
    """Product quantiser. `codebooks[part, entry]` is a centroid in integer units of 1 / `scale`."""

    codebooks: np.ndarray
    scale: int

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Return valid rows with `embedding` replaced by its binary `code` and squared `error`.

        There is no shuffle, so ids may be null or duplicated, and duplicate rows are retained.
        Other columns are preserved, renamed to `input_<name>` if they collide with an output
        column. Encoding a vector raises an error if it exceeds the codebooks' dimension or if the
        codebooks are empty.
        """
        searchers: list[GridCodebookSearch] = []

        def encode_chunk(chunk: pa.RecordBatch) -> Columns:
            searchers[:] = searchers or map(GridCodebookSearch, self.codebooks)
            matches = map(
                GridCodebookSearch.nearest, searchers, self._parts(chunk["embedding"])
            )
            centroid_idx, distances = np.stack(list(matches), axis=-1)
            return _rows_as_binary(centroid_idx.astype(np.uint8)), distances.sum(axis=1)

        return add_computed_columns(
            filter_valid_vectors(vectors),
            encode_chunk,
            "code binary, error bigint",
            dropped=["embedding"],
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Add a `decoded` column with the vector reconstructed from `code`, or null for a null code.

        Raises an error if a code is invalid for these codebooks.
        """
        parts, num_centroids, width = self.codebooks.shape

        def decode_chunk(chunk: pa.RecordBatch) -> Columns:
            codes = to_text_buffer(chunk["code"])
            has_code = numbers_of(chunk["code"].is_valid())
            centroid_idx = np.frombuffer(codes.data, np.uint8)
            if (np.diff(codes.bounds) != parts * has_code).any() or (
                centroid_idx >= num_centroids
            ).any():
                raise ValueError(
                    f"A code must have {parts} bytes, each below {num_centroids}."
                )
            centroids = self.codebooks[
                np.arange(parts), centroid_idx.reshape(-1, parts)
            ].ravel()
            vectors = pa.FixedSizeListArray.from_arrays(
                (centroids + 0.5) / self.scale, parts * width
            )
            vector_idx = pa.array(np.cumsum(has_code) - 1, mask=~has_code)
            return [vectors.cast(pa.list_(pa.float64())).take(vector_idx)]

        return add_computed_columns(encoded_df, decode_chunk, "decoded array<double>")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks to a new Parquet folder. They are required to decode stored codes."""
        shape = self.codebooks.shape
        components = self.codebooks.ravel()
        table = pa.table(
            {"shape": [shape], "components": [components], "scale": [self.scale]}
        )
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Quantiser":
        """Load a quantiser written by `save`."""
        (row,) = spark.read.parquet(path).take(2)
        return cls(np.array(row.components, np.int64).reshape(row.shape), row.scale)

    def refined(self, vectors: DataFrame) -> "Quantiser":
        """Return a quantiser with each centroid set to the floored mean of its assigned subvectors.

        Centroids with no assignments are unchanged. Each task pre-aggregates its subvectors, so its
        output is only about the size of the codebooks.
        """
        parts, num_centroids, width = self.codebooks.shape

        def compute_partial_sums(batches: Batches) -> Iterator[Columns]:
            searchers = list(map(GridCodebookSearch, self.codebooks))
            totals = np.zeros((parts, num_centroids, width + 1), np.int64)
            for chunk in split_batches_by_size(batches):
                for searcher, points, subspace_totals in zip(
                    searchers, self._parts(chunk["embedding"]), totals
                ):
                    np.add.at(
                        subspace_totals,
                        searcher.nearest(points)[0],
                        np.insert(points, width, 1, axis=1),
                    )
            nonzero_idx = np.flatnonzero(totals)
            yield nonzero_idx, totals.ravel()[nonzero_idx]

        partial_sums_df = map_batches(
            filter_valid_vectors(vectors).select("embedding"),
            compute_partial_sums,
            "place int, total bigint",
        )
        totals_df = partial_sums_df.groupBy("place").agg(
            F.sum(F.col("total").cast("decimal(38, 0)"))
        )
        totals = np.zeros((parts, num_centroids, width + 1), object)
        for flat_idx, total in totals_df.collect():
            totals.flat[flat_idx] = int(total)
        sums = totals[..., :width]
        counts = totals[..., width:]
        means = np.where(counts > 0, sums // np.maximum(counts, 1), self.codebooks)
        return replace(self, codebooks=means.astype(np.int64))

    def _parts(self, embeddings: pa.ListArray) -> np.ndarray:
        parts, _, width = self.codebooks.shape
        return _to_scaled_subvectors(embeddings, parts, width, self.scale)


def fit_quantiser(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> Quantiser:
    """Fit codebooks to all valid (`vec_id`, `embedding`) rows using `rounds` Lloyd iterations.

    Each component x is converted to floor(scale * x). Codebooks are initialised from the vectors
    with the smallest ids, with nulls last and ties broken by embedding. The codebooks are smaller
    if there are fewer than `entries` vectors, and empty if there are none.

    Vectors are zero-padded to the maximum dimension, and then to a multiple of `parts`. Components
    are clipped so that a vector's error cannot overflow 64 bits: at about 700,000 for 64 dimensions
    with the default settings.
    """
    if not 1 <= entries <= 256:
        raise ValueError(
            "A codebook needs from 1 to 256 entries, so that a code fits a byte."
        )
    valid_df = filter_valid_vectors(vectors).select("vec_id", "embedding")
    max_dim = valid_df.agg(F.max(F.size("embedding"))).first()[0] or 1
    seed_rows = (
        valid_df.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(entries)
        .collect()
    )
    seeds = pa.array([row.embedding for row in seed_rows], pa.list_(pa.float64()))
    quantiser = Quantiser(
        _to_scaled_subvectors(seeds, parts, math.ceil(max_dim / parts), scale), scale
    )
    for _ in range(rounds if seed_rows else 0):
        quantiser = quantiser.refined(vectors)
    return quantiser


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows whose `embedding` is non-null and has only finite components."""
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    return vectors.where(is_finite)


def _to_scaled_subvectors(
    embeddings: pa.ListArray, parts: int, width: int, scale: int
) -> np.ndarray:
    """Split embeddings into scaled integer subvectors, with shape (parts, num_vectors, width)."""
    sizes = numbers_of(embeddings.value_lengths())
    if sizes.max(initial=0) > parts * width:
        raise ValueError(
            f"The codebooks are for vectors of up to {parts * width} components."
        )
    limit = math.isqrt((2**63 - 1) // (parts * width)) // 2 - 1
    values = np.clip(
        numbers_of(embeddings.flatten()).astype(float), -limit / scale, limit / scale
    )
    padded = np.zeros((len(sizes), parts * width), np.int64)
    padded[expand_segments(sizes)] = np.floor(values * scale)
    return np.ascontiguousarray(padded.reshape(len(sizes), parts, width).swapaxes(0, 1))


def _squared_norm(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)


def _rows_as_binary(matrix: np.ndarray) -> pa.Array:
    row_bytes = matrix.shape[1] * matrix.itemsize
    return to_binary_array(matrix.tobytes(), np.arange(len(matrix) + 1) * row_bytes)
