"""Spherical-cap filters from a random product code (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their inner product exceeds a threshold. Similar vectors
tend to pass the same filters. After a random rotation the coordinates are split into blocks, each with its own
random codewords, and every combination of one codeword per block is a filter. Millions of filters therefore cost
only a few thousand inner products, and those a vector passes can be list-decoded without an exhaustive search.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from barmart.llm.ragged import RaggedArray, concat_ranges

# Shorter vectors are padded, because in low dimensions the caps would be far narrower than any useful radius.
_MIN_DIMENSIONS = 64
_VECTOR_BATCH_SIZE = 128


@dataclass(frozen=True)
class SphericalCapFilters:
    """A set of `words ** blocks` filters, of which a vector passes `per_vector` on average.

    Where the code is sparse, a vector's threshold is lowered until it passes `at_least` filters. More filters
    per vector improve recall. A larger code reduces collisions: given `n` unrelated vectors, each filter matches
    about `n * per_vector / words ** blocks`.
    """

    blocks: int = 2
    words: int = 4096
    per_vector: float = 40
    at_least: int = 40
    seed: int = 0
    _codes: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def code(self, dimensions: int) -> tuple[np.ndarray, float]:
        """Return the codebook and threshold. Codewords are rotated back, so summing one per block gives a filter."""
        if dimensions not in self._codes:
            rng = np.random.default_rng(self.seed)
            block_dim = -(-max(dimensions, _MIN_DIMENSIONS) // self.blocks)
            full_dim = block_dim * self.blocks
            rotation = np.linalg.qr(rng.standard_normal((full_dim, full_dim)))[
                0
            ].reshape(self.blocks, block_dim, full_dim)
            codebook = rng.standard_normal((self.blocks, self.words, block_dim))
            codebook /= np.linalg.norm(codebook, axis=2, keepdims=True) * np.sqrt(
                self.blocks
            )
            cosines = np.linspace(1, -1, 20_001)
            cap_areas = np.cumsum((1 - cosines**2) ** ((full_dim - 3) / 2))
            threshold = np.interp(
                self.per_vector / self.words**self.blocks,
                cap_areas / cap_areas[-1],
                cosines,
            )
            self._codes[dimensions] = (codebook @ rotation[:, :, :dimensions]).astype(
                np.float32
            ), float(threshold)
        return self._codes[dimensions]

    def passed(self, unit_vectors: np.ndarray) -> RaggedArray:
        """Return the ids of all filters that each unit vector passes."""
        batches = [
            self._decode(unit_vectors[i:][:_VECTOR_BATCH_SIZE])
            for i in range(0, len(unit_vectors), _VECTOR_BATCH_SIZE)
        ]
        return RaggedArray.from_lengths(
            *map(np.concatenate, zip(*batches, strict=True))
        )

    def _decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """List-decode block by block, pruning combinations that fall below the best score by more than the slack."""
        codebook, threshold = self.code(unit_vectors.shape[1])
        scores = unit_vectors.astype(np.float32) @ codebook.transpose(0, 2, 1)
        max_scores = scores.max(axis=2)
        top_scores = np.zeros((len(unit_vectors), 1), np.float32)
        for block_scores in scores:
            sums = (
                top_scores[:, :, None] + _top_k(block_scores, self.at_least)[:, None, :]
            )
            top_scores = _top_k(sums.reshape(len(unit_vectors), -1), self.at_least)
        slack = max_scores.sum(axis=0) - np.minimum(
            threshold, top_scores.min(axis=1) - 1e-6
        )
        rows = np.arange(len(unit_vectors))
        filter_ids = np.zeros(len(unit_vectors), np.int64)
        remaining = slack
        for block_scores, block_max in zip(scores, max_scores, strict=True):
            row_idx, word_idx = np.divmod(
                np.flatnonzero(block_scores >= (block_max - slack)[:, None]), self.words
            )
            counts = np.bincount(row_idx, minlength=len(unit_vectors))[rows]
            candidates = concat_ranges(np.searchsorted(row_idx, rows), counts)
            remaining = (
                np.repeat(remaining, counts)
                - (block_max[row_idx] - block_scores[row_idx, word_idx])[candidates]
            )
            filter_ids = (
                np.repeat(filter_ids, counts) * self.words + word_idx[candidates]
            )
            rows = row_idx[candidates][remaining >= 0]
            filter_ids = filter_ids[remaining >= 0]
            remaining = remaining[remaining >= 0]
        return filter_ids, np.bincount(rows, minlength=len(unit_vectors))


def _top_k(values: np.ndarray, k: int) -> np.ndarray:
    start = max(0, values.shape[1] - k)
    return np.partition(values, start, axis=1)[:, start:]
