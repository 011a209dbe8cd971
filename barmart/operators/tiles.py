"""Executor-side routines for the tiled correlation search. A tile compares two blocks of sketches or unit vectors."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Approximate number of sketch pairs compared per chunk.
_PAIRS_PER_CHUNK = 2**15
# Number of left vectors multiplied by the right block per chunk.
_VECTORS_PER_CHUNK = 256


class Tile(NamedTuple):
    """The ids and vectors of a pair of blocks. A diagonal tile compares a block with itself."""

    left_ids: np.ndarray
    left: np.ndarray
    right_ids: np.ndarray
    right: np.ndarray
    diagonal: bool

    def strips(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the row offset and correlation matrix for each chunk of left vectors."""
        for offset in range(0, max(len(self.left), 1), _VECTORS_PER_CHUNK):
            yield offset, self.left[offset : offset + _VECTORS_PER_CHUNK] @ self.right.T


def as_matrix(vectors: Collection[bytes]) -> np.ndarray:
    """Unpack equal-length binary vectors into a matrix with one row per vector."""
    return np.frombuffer(b"".join(vectors)).reshape(len(vectors), -1)


def rebatch_by_tile(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch rows sorted by `key` so that no tile spans batches. Yield each table with its tile boundaries."""
    remainder = None
    for batch in filter(len, batches):
        table = pa.Table.from_batches(
            [batch] if remainder is None else [*remainder.to_batches(), batch]
        )
        key_changed = np.any(
            [np.diff(table[name].to_numpy()) != 0 for name in key], axis=0
        )
        boundaries = np.flatnonzero(np.r_[True, key_changed])
        if len(boundaries) > 1:
            yield table.slice(0, boundaries[-1]), boundaries
        remainder = table.slice(boundaries[-1])
    if remainder is not None:
        yield remainder, np.array([0, len(remainder)])


def likely_partners(
    batches: Iterable[pa.RecordBatch], key: Sequence[str], distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield each instrument with the block (`partner`) of every candidate match in its tile.

    A pair is a candidate if the Hamming distance between its sketches is at most `distance`.
    """
    for table, boundaries in rebatch_by_tile(batches, key):
        sketches = as_matrix(table["sketch"].to_numpy()).view(np.uint64)
        blocks = table["block"].to_numpy()
        members = table.select(["year", "instrument_id", "block"])
        num_blocks = blocks.max() + 1
        for i, j in _iter_pair_chunks(
            boundaries, table["is_left"].to_numpy(), table["diagonal"].to_numpy()
        ):
            is_candidate = (
                np.bitwise_count(sketches[i] ^ sketches[j]).sum(axis=1) <= distance
            )
            i, j = i[is_candidate], j[is_candidate]
            if len(i):
                packed = np.unique(
                    np.r_[i * num_blocks + blocks[j], j * num_blocks + blocks[i]]
                )
                yield from members.take(packed // num_blocks).append_column(
                    "partner", pa.array(packed % num_blocks)
                ).to_batches()


def iter_tiles(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[tuple[pa.Scalar, Tile]]:
    """Yield `(year, tile)` pairs. Rows must be sorted by `key`, with the left block first in each tile."""
    for table, boundaries in rebatch_by_tile(batches, key):
        for start, end in pairwise(boundaries):
            members = table.slice(start, end - start)
            ids = members["instrument_id"].to_numpy()
            matrix = as_matrix(members["vector"].to_numpy())
            diagonal = members["diagonal"][0].as_py()
            left = slice(members["is_left"].to_numpy().sum())
            right = left if diagonal else slice(left.stop, None)
            yield members["year"][0], Tile(
                ids[left], matrix[left], ids[right], matrix[right], diagonal
            )


def linked_pairs(tile: Tile, threshold: float) -> dict[str, np.ndarray]:
    """Return the instrument pairs whose correlation is at least `threshold`."""
    matches = []
    for offset, products in tile.strips():
        adjacency = products >= threshold
        rows, columns = np.nonzero(
            np.triu(adjacency, offset + 1) if tile.diagonal else adjacency
        )
        matches.append(
            (
                tile.left_ids[offset + rows],
                tile.right_ids[columns],
                products[rows, columns],
            )
        )
    left_ids, right_ids, correlations = map(np.concatenate, zip(*matches, strict=True))
    return {
        "instrument_a": np.minimum(left_ids, right_ids),
        "instrument_b": np.maximum(left_ids, right_ids),
        "correlation": np.minimum(correlations, 1.0),
    }


def spanning_links(tile: Tile, threshold: float) -> dict[str, np.ndarray]:
    """Return an edge from each series `b` to the minimum id `a` of its connected component within the tile."""
    left_ids = tile.left_ids
    right_ids = tile.right_ids
    adjacency = np.vstack([products >= threshold for _, products in tile.strips()])
    unvisited = adjacency.sum(axis=1) > (1 if tile.diagonal else 0)
    root_by_id: dict[int, int] = {}
    while unvisited.any():
        row_mask, column_mask = _find_connected_component(adjacency, unvisited.argmax())
        unvisited &= ~row_mask
        root_id, *member_ids = np.union1d(
            left_ids[row_mask], right_ids[column_mask]
        ).tolist()
        root_by_id |= dict.fromkeys(member_ids, root_id)
    return {
        "a": np.fromiter(root_by_id.values(), np.int64),
        "b": np.fromiter(root_by_id, np.int64),
    }


def _iter_pair_chunks(
    boundaries: np.ndarray, is_left: np.ndarray, diagonal: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of all pairs within each tile, in chunks. Each tile's left block must come first."""
    indices = np.arange(boundaries[-1])
    tile_sizes = np.diff(boundaries)
    right_starts = boundaries[:-1] + np.add.reduceat(
        is_left.astype(np.int64), boundaries[:-1]
    )
    first_partner = np.where(diagonal, indices + 1, np.repeat(right_starts, tile_sizes))
    pair_counts = np.where(
        is_left, np.repeat(boundaries[1:], tile_sizes) - first_partner, 0
    )
    offsets = np.cumsum(pair_counts) - pair_counts
    for chunk in np.split(
        indices, np.flatnonzero(np.diff(offsets // _PAIRS_PER_CHUNK)) + 1
    ):
        left_idx = np.repeat(chunk, pair_counts[chunk])
        yield left_idx, first_partner[left_idx] + np.arange(len(left_idx)) - (
            offsets[left_idx] - offsets[chunk[0]]
        )


def _find_connected_component(
    adjacency: np.ndarray, start_row: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the rows and columns reachable from `start_row`, using breadth-first search."""
    frontier = np.arange(len(adjacency)) == start_row
    visited_rows = frontier.copy()
    visited_columns = np.zeros(adjacency.shape[1], dtype=bool)
    while frontier.any():
        new_columns = adjacency[frontier].any(axis=0) & ~visited_columns
        frontier = adjacency[:, new_columns].any(axis=1) & ~visited_rows
        visited_columns |= new_columns
        visited_rows |= frontier
    return visited_rows, visited_columns
