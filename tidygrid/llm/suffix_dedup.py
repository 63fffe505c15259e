"""Remove all occurrences of long duplicate byte strings using a depth-limited suffix radix sort.

Suffixes only need to be sorted by their first `window` bytes: those still tied at that depth are
exactly the duplicate windows. The sort starts at the most significant digit (MSD) and drops a
suffix as soon as its prefix is unique.

The first digit, which partitions suffixes across tasks, is the window's minimizer: the minimum hash
of its fixed-length substrings. Unlike leading bytes, it is evenly distributed, and adjacent
suffixes share it and so share one copy of their text. A group that is too large for one task is
repartitioned by minimizers of longer substrings. The remaining digits are the bytes themselves.
"""

import numpy as np
from pyspark.sql import DataFrame

from tidygrid.llm.arrays import GOLDEN_GAMMA, run_boundaries, sliding_minima
from tidygrid.llm.repeats import Matcher, remove_repeats
from tidygrid.llm.texts import Texts, Units
from tidygrid.sources.scratch import Scratch

DIGIT_BYTES = 32


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 400,
    crowd_size: int | None = None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Replace `text` in every row with `n_bytes`, the `removed` spans and the `kept` bytes.

    A byte is removed if it is part of `window` UTF-8 bytes that also occur elsewhere in the input,
    including in the same document. All occurrences are removed, and matches never span documents.
    `kept` is binary because a removal may split a character; a null text has 0 bytes and null
    `kept`. Each row is a document, so duplicate rows match each other, and ids may be null or
    non-unique. Empty input gives empty output. Other columns pass through, renamed to
    `input_<name>` on conflict. Each text is loaded whole, using about 40 bytes of memory per byte.

    `crowd_size` is the skew threshold: a minimizer with more segments than this is repartitioned.
    It does not affect the result. The result depends on `scratch` until it is written.
    """
    return remove_repeats(
        docs, _SuffixMatcher(window, crowd_size), "n_bytes", "kept binary", scratch
    )


def group_by_prefix(
    data: bytes, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Map each suffix to a representative suffix in its bucket with the same `depth`-byte prefix.

    Suffixes must be sorted by bucket and are identified by their index in `starts`.
    """
    active_indices = np.arange(len(starts))
    is_boundary = run_boundaries(buckets)
    for offset in range(0, depth, DIGIT_BYTES):
        width = min(DIGIT_BYTES, depth - offset)
        digit_view = np.ndarray(len(data) - width + 1, f"S{width}", data, strides=(1,))
        digits = digit_view[starts[active_indices] + offset]

        # Only groups whose members differ in this digit need sorting.
        group_ids = np.cumsum(is_boundary[:-1])
        digit_differs = run_boundaries(digits)[:-1] & ~is_boundary[:-1]
        to_sort = np.flatnonzero((np.bincount(group_ids, digit_differs) > 0)[group_ids])
        order = to_sort[np.lexsort((digits[to_sort], group_ids[to_sort]))]
        active_indices[to_sort] = active_indices[order]
        is_boundary[to_sort] |= run_boundaries(digits[order])[:-1]

        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        active_indices = active_indices[is_tied]
        is_boundary = is_boundary[np.append(is_tied, True)]

    representatives = np.arange(len(starts))
    representatives[active_indices] = active_indices[is_boundary[:-1]][
        np.cumsum(is_boundary[:-1]) - 1
    ]
    return representatives


class _SuffixMatcher(Matcher):
    spares_first = False
    unit_bytes, most_windows = 1, 2**21

    def units(self, texts: Texts) -> Units:
        positions = np.arange(len(texts.data) + 1)
        return Units(positions[:-1], positions[1:], texts.bounds)

    def unit_hashes(self, texts: Texts, units: Units) -> np.ndarray:
        return np.frombuffer(texts.data, np.uint8).astype(np.uint64)

    def anchors(self, texts: Texts, units: Units) -> tuple[np.ndarray, np.ndarray]:
        """Compute window minimizers in overlapping blocks that fit in the CPU cache."""
        minima = np.empty(len(texts.data) - self.window + 1, np.uint64)
        min_at_start = np.empty(len(minima), bool)
        step = max(2**15, 4 * self.window)
        for start in range(0, len(minima), step):
            block = texts.data[start : start + step + self.window - 1]
            minima[start : start + step], min_at_start[start : start + step] = (
                self._minimisers(block)
            )

        # If the minimizer slides out but the minimum is unchanged, it occurs twice in the segment.
        return minima, np.flatnonzero(min_at_start[:-1] & (minima[1:] == minima[:-1]))

    def classes(
        self, texts: Texts, units: Units, starts: np.ndarray, anchors: np.ndarray
    ) -> np.ndarray:
        return group_by_prefix(texts.data, starts, anchors, self.window)

    def _minimisers(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's minimum substring hash and whether its first substring has it."""
        substring_length = 8 if self.window >= 8 else 1
        packed_bytes = np.ndarray(
            len(data) - substring_length + 1,
            f"<u{substring_length}",
            data,
            strides=(1,),
        )
        hashes = packed_bytes.astype(np.uint64) * GOLDEN_GAMMA
        while 2 * substring_length <= max(self.window // 2, min(self.window, 8)):
            left = hashes[:-substring_length]
            hashes = (
                (left ^ (left >> np.uint64(29))) + hashes[substring_length:]
            ) * GOLDEN_GAMMA
            substring_length *= 2

        minima = sliding_minima(hashes, self.window - substring_length + 1)
        return minima, minima == hashes[: len(minima)]
