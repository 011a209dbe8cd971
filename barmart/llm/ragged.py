"""Ragged arrays that store variable-length rows, such as texts, words or token IDs, in one flat NumPy array."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike = np.uint8
    ) -> RaggedArray:
        """Reinterpret a string or binary column as rows of `dtype` values. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def from_compressed(
        cls, column: pa.ChunkedArray, dtype: np.typing.DTypeLike = np.uint8
    ) -> RaggedArray:
        """Decompress a column produced by `to_compressed`."""
        rows = map(zstandard.ZstdDecompressor().decompress, column.to_pylist())
        return cls.from_binary(pa.array(rows, pa.large_binary()), dtype)

    @classmethod
    def from_list(cls, column: pa.Array) -> RaggedArray:
        """Build a ragged array from a numeric list column. Nulls become empty rows."""
        values = column.flatten().to_numpy(zero_copy_only=False)
        return cls.from_lengths(values, column.value_lengths().fill_null(0).to_numpy())

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def starts(self) -> np.ndarray:
        return self.bounds[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return a ragged array with the same row boundaries and the given values."""
        return RaggedArray(values, self.bounds)

    def sums(self, dtype: np.typing.DTypeLike = np.int64) -> np.ndarray:
        totals = np.zeros((len(self), *self.values.shape[1:]), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.starts[non_empty], dtype=dtype
        )
        return totals

    def take(self, indices: np.ndarray) -> RaggedArray:
        return RaggedArray.from_binary(
            self._large_binary().take(indices), self.values.dtype
        )

    def distinct(self) -> tuple[RaggedArray, np.ndarray]:
        """Return the distinct rows in order of first appearance and each original row's dictionary index."""
        encoded = self._large_binary().dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        return RaggedArray.from_binary(encoded.dictionary, self.values.dtype), codes

    def runs(self, mask: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
        """Return the start offsets (grouped by row) and lengths of maximal True runs in a mask over the values."""
        in_same_run = np.zeros(len(mask) + 1, bool)
        in_same_run[1:-1] = mask[:-1] & mask[1:]
        in_same_run[self.bounds] = False
        starts = np.flatnonzero(mask & ~in_same_run[:-1])
        last_indices = np.flatnonzero(mask & ~in_same_run[1:])
        return (
            RaggedArray(starts, np.searchsorted(starts, self.bounds)),
            last_indices + 1 - starts,
        )

    def split(self, mask: np.ndarray) -> tuple[RaggedArray, RaggedArray]:
        """Like `runs`, but return each run's values instead of its length."""
        starts, lengths = self.runs(mask)
        return starts, RaggedArray.from_lengths(self.values[mask], lengths)

    def to_binary(self) -> pa.Array:
        return self._large_binary().cast(pa.binary())

    def to_compressed(self) -> pa.Array:
        """Compress each row into a zstd frame. Spark's default shuffle codec lacks the entropy coding text needs."""
        compress = zstandard.ZstdCompressor(1).compress
        return pa.array(
            [compress(self[row].tobytes()) for row in range(len(self))], pa.binary()
        )

    def to_list(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(self.values)
        )

    def _large_binary(self) -> pa.Array:
        data = np.ascontiguousarray(self.values).view(np.uint8)
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    lengths = lengths.astype(np.int64, copy=False)
    result = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    result += np.arange(len(result))
    return result


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal keys, followed by the end of the last run."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def group_indices(keys: np.ndarray) -> tuple[np.ndarray, RaggedArray]:
    """Return the sorted distinct keys and, for each key, the indices where it occurs in ascending order."""
    order = np.argsort(keys, kind="stable")
    bounds = run_bounds(keys[order])
    return keys[order[bounds[:-1]]], RaggedArray(order, bounds)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling at most `max_size`. An oversized row gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")),
        )
        yield slice(start, stop)
        start = stop


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Compute the SplitMix64 hash of each 64-bit integer."""
    keys = keys.astype(np.uint64)
    keys += np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        keys ^= keys >> np.uint64(shift)
        keys *= np.uint64(multiplier)
    keys ^= keys >> np.uint64(31)
    return keys


def is_word_byte(text: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (text != 0x20) & ((text < 0x09) | (text > 0x0D))


def is_code_point_start(text: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return (text & 0xC0) != 0x80


def as_strings(texts: pa.Array) -> pa.Array:
    """Decode UTF-8 bytes to strings. Nulls become empty strings, and invalid sequences become U+FFFD."""
    texts = texts.fill_null(b"")
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )
