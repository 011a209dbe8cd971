"""A keyed permutation of `range(size)` that each task can evaluate independently (Black and Rogaway, 2002)."""

from __future__ import annotations

import numpy as np

from barmart.llm.ragged import splitmix64

_NUM_ROUNDS = 6


def permute(indices: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Map indices in `range(size)` to their permuted positions.

    A Feistel network permutes a domain rounded up to the next power of four. Out-of-range results are permuted
    again until they are below `size` (cycle-walking), which takes fewer than four iterations on average.
    """
    half_bits = max(1, -(-(size - 1).bit_length() // 2))
    mask = (1 << half_bits) - 1
    round_keys = splitmix64(
        splitmix64(np.array([seed])) + np.arange(_NUM_ROUNDS, dtype=np.uint64)
    )
    positions = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = positions[pending] >> half_bits
        right = positions[pending] & mask
        for key in round_keys:
            left, right = right, left ^ splitmix64(right ^ key) & mask
        positions[pending] = left << half_bits | right
        pending = pending[positions[pending] >= size]
    return positions.astype(np.int64)
