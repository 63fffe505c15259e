"""NumPy and Arrow helpers for code that runs on executors."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to uint64 values, so each bit depends on all."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_segments(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment sizes, return each element's segment id and position within its segment."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return a mask of where each run of equal values starts, plus a final True for the end."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return is_boundary


def run_ids(values: np.ndarray) -> np.ndarray:
    """Label each element with the zero-based index of its run of equal values."""
    return np.cumsum(run_boundaries(values)[:-1]) - 1


def sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each complete sliding window of `window_size` values."""
    current_size = 1
    while current_size < window_size:
        shift = min(current_size, window_size - current_size)
        values = np.minimum(values[:-shift], values[shift:])
        current_size += shift
    return values


def factorize(values: pa.Array) -> np.ndarray:
    """Encode each distinct value as a zero-based integer code, in order of first appearance."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def first_occurrence_mask(codes: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each code from `factorize`."""
    return run_boundaries(np.maximum.accumulate(codes))[:-1]


def numbers_of(column: pa.Array) -> np.ndarray:
    """Convert a numeric or boolean Arrow array to NumPy. It must not contain nulls."""
    return column.to_numpy(zero_copy_only=False)


def build_list_array(
    values: pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group values into `num_lists` lists. The values must be sorted by parent list index."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent list index of each element of `lists.flatten()`."""
    return np.repeat(
        np.arange(len(lists)), numbers_of(lists.value_lengths().fill_null(0))
    )
