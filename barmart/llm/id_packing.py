"""Lossless compression of token ids for a shuffle.

zstd operates on bytes, so it gains little from the skewed distribution of two- or four-byte ids. This module
replaces each id with its frequency rank. The most frequent ranks take one byte, and the rest take an escape byte
plus a remainder. Each byte stream is compressed with its own Huffman table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard

from barmart.llm.ragged import RaggedArray

_ESCAPE = 255
_HEADER_DTYPE = np.dtype([("ids", "<u4"), ("different", "<u4")])


def pack(ids: RaggedArray) -> pa.Array:
    """Compress each row of unsigned ids into one zstd frame."""
    compressor = zstandard.ZstdCompressor(1)
    return pa.array(
        [_pack_row(ids[row], compressor) for row in range(len(ids))], pa.binary()
    )


def unpack(frames: pa.Array | pa.ChunkedArray, dtype: str) -> np.ndarray:
    """Decompress one or more frames of `dtype` ids and concatenate them in row order."""
    decompress = zstandard.ZstdDecompressor().decompress
    payloads = (
        np.frombuffer(decompress(frame), np.uint8) for frame in frames.to_pylist()
    )
    return np.concatenate([_unpack_row(payload, dtype) for payload in payloads])


def _pack_row(ids: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    unique_ids, counts = np.unique(ids, return_counts=True)
    # Keep rare ids in ascending order so their deltas stay small.
    top_indices = np.argsort(-counts, kind="stable")[:_ESCAPE]
    dictionary = np.concatenate(
        (unique_ids[top_indices], np.delete(unique_ids, top_indices))
    )
    id_to_rank = np.empty(int(unique_ids.max(initial=0)) + 1, ids.dtype)
    id_to_rank[dictionary] = np.arange(len(dictionary))
    ranks = id_to_rank.take(ids)
    streams = (
        np.array((len(ids), len(dictionary)), _HEADER_DTYPE),
        *_split_byte_planes(np.diff(dictionary, prepend=dictionary.dtype.type(0))),
        np.minimum(ranks, _ESCAPE).astype(np.uint8),
        *_split_byte_planes(ranks[ranks >= _ESCAPE] - _ESCAPE),
    )
    frame = compressor.compressobj(sum(stream.nbytes for stream in streams))
    blocks = [
        frame.compress(stream.tobytes())
        + frame.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for stream in streams
    ]
    return b"".join((*blocks, frame.flush()))


def _unpack_row(payload: np.ndarray, dtype: str) -> np.ndarray:
    n_ids, n_unique = payload[: _HEADER_DTYPE.itemsize].view(_HEADER_DTYPE).item()
    section_sizes = _HEADER_DTYPE.itemsize, n_unique * np.dtype(dtype).itemsize, n_ids
    _, deltas, rank_bytes, remainders = np.split(payload, np.cumsum(section_sizes))
    ranks = rank_bytes.astype(dtype)
    ranks[rank_bytes == _ESCAPE] = _merge_byte_planes(remainders, dtype) + _ESCAPE
    return np.cumsum(_merge_byte_planes(deltas, dtype), dtype=dtype).take(ranks)


def _split_byte_planes(values: np.ndarray) -> np.ndarray:
    """Split values into byte planes: all first bytes, all second bytes, and so on."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T


def _merge_byte_planes(planes: np.ndarray, dtype: str) -> np.ndarray:
    return planes.reshape(np.dtype(dtype).itemsize, -1).T.ravel().view(dtype)
