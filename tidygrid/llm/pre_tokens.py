"""Array-backed hash tables keyed by pre-token. Full keys are stored, so there are no false hits."""

import numpy as np

from tidygrid.llm.arrays import GOLDEN_GAMMA, expand_segments
from tidygrid.llm.texts import Texts, read_uint64_prefixes

MAX_KEY_BYTES = 15

# The cache has 2**CACHE_BITS slots, which take 74 MiB with 16-bit token ids.
CACHE_BITS = 21

_IDS_PER_SLOT = 10
_CACHE_WAYS = np.arange(4)


def compute_cache_keys(
    pre_tokens: Texts, slot_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pre-token's head (first 8 bytes), tail (next 7 bytes and size) and hash slot."""
    data, offsets = pre_tokens
    starts = offsets[:-1]
    sizes = np.minimum(np.diff(offsets), MAX_KEY_BYTES + 1)
    head = read_uint64_prefixes(data, starts, sizes)
    tail = sizes.astype(np.uint64)
    long_indices = np.flatnonzero(sizes > 8)
    tail[long_indices] |= read_uint64_prefixes(
        data, starts[long_indices] + 8, sizes[long_indices] - 8
    ) << np.uint64(8)
    slot = (head * GOLDEN_GAMMA + tail) * GOLDEN_GAMMA >> np.uint64(64 - slot_bits)
    return head, tail, slot.view(np.int64)


class TokenIdCache:
    """A fixed-size, 4-way set-associative cache of token ids for short pre-tokens."""

    def __init__(self, vocabulary_size: int) -> None:
        self._bits = CACHE_BITS
        self._heads, self._tails = np.zeros((2**CACHE_BITS, 2), np.uint64).T
        self._sizes = np.zeros(2**CACHE_BITS, np.uint8)
        self._ids = np.zeros(
            (2**CACHE_BITS, _IDS_PER_SLOT), np.min_scalar_type(vocabulary_size)
        )

    def find(self, pre_tokens: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the cache hit mask, the hits' concatenated token ids, and the id count per hit."""
        head, tail, slot = compute_cache_keys(pre_tokens, self._bits)
        ways = slot[:, None] ^ _CACHE_WAYS
        matches = (self._heads[ways] == head[:, None]) & (
            self._tails[ways] == tail[:, None]
        )
        slots = ways[matches]
        sizes = self._sizes[slots]
        return (
            matches.any(1),
            self._ids[slots][np.arange(_IDS_PER_SLOT) < sizes[:, None]],
            sizes,
        )

    def add(self, pre_tokens: Texts, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Insert distinct, uncached pre-tokens, evicting an existing entry if no slot is free."""
        head, tail, slot = compute_cache_keys(pre_tokens, self._bits)
        slot ^= (self._tails[slot[:, None] ^ _CACHE_WAYS] == 0).argmax(1)
        is_cacheable = (np.diff(pre_tokens.bounds) <= MAX_KEY_BYTES) & (
            sizes <= _IDS_PER_SLOT
        )
        slots, first_indices = np.unique(slot[is_cacheable], return_index=True)
        inserted = np.flatnonzero(is_cacheable)[first_indices]
        self._heads[slots], self._tails[slots] = head[inserted], tail[inserted]
        self._sizes[slots] = sizes[inserted]
        entry, position = expand_segments(sizes[inserted])
        self._ids[slots[entry], position] = ids[
            (np.cumsum(sizes) - sizes)[inserted][entry] + position
        ]
