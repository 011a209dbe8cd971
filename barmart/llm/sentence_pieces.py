"""SentencePiece segmentation sampling (subword regularization; Kudo, 2018) with lossless decoding.

Uses forward-filtering backward-sampling over the lattice of all segmentations of a text. The forward pass sums
the path weights into each position, and the backward pass samples one path in exact proportion to its weight.
The lattice splits into independent words wherever a byte pair occurs in no piece, so the forward pass runs
only once per distinct word in a batch.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmart.llm.frames import with_text_fields
from barmart.llm.ragged import (
    RaggedArray,
    splitmix64,
    slice_by_size,
    is_code_point_start,
)

_NO_PIECE = -1
# The log weight of a missing edge. It is finite so that positions inside a character do not turn into NaN.
_LOG_ZERO = -1e30
_LATTICE_BYTES = 2 << 20
# Vectorize across words up to this many bytes. Longer words are too rare to batch and are processed individually.
_LONG_WORD = 1 << 11


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece vocabulary with byte fallback, stored as arrays that can be serialized to executors."""

    surfaces: RaggedArray
    log_probabilities: np.ndarray
    byte_ids: np.ndarray
    prefix: bytes
    # Trie edge `i` is encoded as `256 * node + byte`, leads to node `i + 1`, and may complete a piece.
    trie_edges: np.ndarray
    trie_pieces: np.ndarray
    # Whether a byte pair occurs in any piece, indexed by `256 * first + second`.
    joinable: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Load a `.model` file. Text is never normalized, regardless of the model's settings.

        Unigram model scores are log probabilities. BPE model scores are only merge ranks, so BPE pieces are
        assigned probabilities from a Zipf distribution over those ranks.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(model.is_byte(byte_ids.tolist())):
            raise ValueError(
                f"{model_file} has no byte fallback, so decoding could not be lossless"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_ids = [
            piece for piece in ids if not any(check(piece) for check in special_checks)
        ]
        surfaces = {
            piece: model.id_to_piece(piece).replace("▁", " ").encode()
            for piece in regular_ids
        }

        scores = np.array(model.get_score(regular_ids))
        if np.all(scores == np.round(scores)):
            zipf_weights = 1 / np.arange(1, len(regular_ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        log_probabilities = np.full(len(ids), scores.min())
        log_probabilities[regular_ids] = scores

        edges = {}
        piece_by_node = {}
        joinable = np.zeros(1 << 16, bool)
        for piece, surface in surfaces.items():
            node = 0
            for byte in surface:
                node = edges.setdefault(256 * node + byte, len(edges) + 1)
            piece_by_node[node] = piece
            for first, second in zip(surface, surface[1:], strict=False):
                joinable[256 * first + second] = True
        surfaces |= {
            piece: bytes([byte]) for byte, piece in enumerate(byte_ids.tolist())
        }
        return cls(
            RaggedArray.from_binary(
                pa.array([surfaces.get(piece, b"") for piece in ids])
            ),
            log_probabilities,
            byte_ids,
            b" " if model.normalize("a").startswith("▁") else b"",
            np.fromiter(edges, np.int64),
            np.array(
                [piece_by_node.get(node, _NO_PIECE) for node in edges.values()],
                np.int32,
            ),
            joinable,
        )

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> RaggedArray:
        """Sample one segmentation per text, weighted by its probability raised to the power `alpha`."""
        prefixed = pc.binary_join_element_wise(self.prefix, texts, b"")
        texts = RaggedArray.from_binary(
            pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)
        )
        is_boundary = np.ones(len(texts.values) + 1, bool)
        is_boundary[1:-1] = ~self.joinable.take(
            texts.values[:-1].astype(np.uint16) << 8 | texts.values[1:]
        )
        is_boundary[texts.bounds] = True
        bounds = np.flatnonzero(is_boundary)
        log_weights = np.append(alpha * self.log_probabilities, _LOG_ZERO)
        sampled_ids = np.empty(len(texts.values), np.int32)
        for chunk in slice_by_size(np.diff(bounds), _LATTICE_BYTES):
            start = bounds[chunk.start]
            stop = bounds[chunk.stop]
            words = RaggedArray(
                texts.values[start:stop], bounds[chunk.start : chunk.stop + 1] - start
            )
            # Each random draw depends only on the row's seed and the offset in its text, never on the batch.
            rng_offsets = (seeds - texts.starts + start)[texts.rows_at(bounds[chunk])]
            unique_words, codes = words.distinct()
            lattice = self._lattice(unique_words)
            cdf = _filter_forward(unique_words, lattice, log_weights)
            sampled_ids[start:stop] = _sample_backward(
                words, unique_words.bounds[codes + 1] - 1, lattice, cdf, rng_offsets
            )
        piece_ends = np.flatnonzero(sampled_ids != _NO_PIECE)
        return RaggedArray(
            sampled_ids[piece_ends], np.searchsorted(piece_ends, texts.bounds)
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of token ids to bytes."""
        piece_bytes = self.surfaces.take(ids.values)
        texts = RaggedArray(
            piece_bytes.values, piece_bytes.bounds[ids.bounds]
        ).to_binary()
        unprefixed = pc.binary_replace_slice(texts, 0, len(self.prefix), b"")
        return pc.if_else(pc.starts_with(texts, self.prefix), unprefixed, texts)

    @cached_property
    def _trie(self) -> pd.Index:
        return pd.Index(self.trie_edges)

    def _lattice(self, words: RaggedArray) -> np.ndarray:
        """Build the lattice, where `[n, i]` is the id of the piece of `n + 1` bytes ending at byte `i` of `words`."""
        n_bytes = len(words.values)
        is_interior = np.ones(n_bytes + 1, bool)
        is_interior[words.bounds] = False
        rows = []
        end_positions = np.arange(n_bytes)
        nodes = np.zeros(n_bytes, np.int64)
        while not rows or len(end_positions):
            edges = self._trie.get_indexer(256 * nodes + words.values[end_positions])
            end_positions = end_positions[edges >= 0]
            edges = edges[edges >= 0]
            rows.append(np.full(n_bytes, _NO_PIECE, np.int32))
            rows[-1][end_positions] = self.trie_pieces[edges]
            active = is_interior[end_positions + 1]
            end_positions = end_positions[active] + 1
            nodes = edges[active] + 1
        lattice = np.stack(rows)

        char_bounds = np.flatnonzero(
            np.append(is_code_point_start(words.values), True) | ~is_interior
        )
        char_widths = np.diff(char_bounds)
        char_pieces = lattice[
            np.minimum(char_widths, len(rows)) - 1, char_bounds[1:] - 1
        ]
        needs_fallback = np.repeat(
            (char_widths > len(rows)) | (char_pieces == _NO_PIECE), char_widths
        )
        lattice[0, needs_fallback] = self.byte_ids[words.values[needs_fallback]]
        return lattice


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    alpha: float = 0.5,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add `token_ids` (a sampled segmentation) and `round_trip` (whether it decodes to the original text).

    `alpha=0` samples segmentations uniformly, while a large `alpha` almost always picks the most likely one.
    Sampling is deterministic given `seed`, the row's key and its text, so results are stable across retries and
    repartitioning, and duplicate rows get the same ids. Use a different seed for each epoch.

    Null keys are treated like any other key. Empty text yields no ids, and null text yields null. Long texts
    are sampled in full, even if they have no word boundaries. Empty input returns no rows.
    """

    def encode_batch(texts: pa.Array, seeds: pa.Array) -> dict:
        ids = vocabulary.sample(texts, seeds.to_numpy(), alpha)
        offsets = pa.array(ids.bounds, pa.int32())
        return {
            "token_ids": pa.ListArray.from_arrays(
                offsets, ids.values, mask=texts.is_null()
            ),
            "round_trip": pc.equal(vocabulary.decode(ids), texts.fill_null(b"")),
        }

    schema = "token_ids array<int>, round_trip boolean"
    return with_text_fields(
        documents, encode_batch, schema, text, F.xxhash64(F.lit(seed), key)
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token id arrays to text, skipping control, unknown and null ids. A null array yields null."""
    vocab_size = len(vocabulary.surfaces)

    def decode_chunk(id_lists: pa.Array) -> pa.Array:
        ids = RaggedArray.from_list(id_lists)
        in_vocab = (ids.values >= 0) & (ids.values < vocab_size)
        ids = RaggedArray.from_lengths(
            ids.values[in_vocab].astype(np.int64), ids.holding(in_vocab).sums()
        )
        return pc.if_else(id_lists.is_valid(), vocabulary.decode(ids), None)

    def apply(id_lists: pa.Array) -> pa.Array:
        chunks = slice_by_size(
            id_lists.value_lengths().fill_null(0).to_numpy(), 1 << 19
        )
        return pa.concat_arrays([decode_chunk(id_lists[chunk]) for chunk in chunks])

    return F.arrow_udf(apply, "binary")(ids).cast("string")


def _filter_forward(
    words: RaggedArray, lattice: np.ndarray, log_weights: np.ndarray
) -> np.ndarray:
    """Run the forward pass and return the CDF of the last piece's length at each byte.

    Entry `[i, n]` is the probability that a path ending at byte `i` has a last piece of at most `n + 1` bytes.
    """
    longest_first = np.argsort(-words.lengths, kind="stable")
    starts = words.starts[longest_first]
    lengths = words.lengths[longest_first]
    active_counts = np.searchsorted(
        -lengths, -np.arange(min(lengths.max(initial=0), _LONG_WORD))
    )
    # Each word has one total per byte, plus one for the empty path, initialized to log(1).
    log_totals = np.zeros(len(words.values) + len(words))
    total_starts = starts + longest_first
    cdf = np.ones(lattice.shape[::-1], np.float32)
    lookback = np.arange(len(lattice))[:, None]

    def forward_step(
        end_positions: np.ndarray, prev_indices: np.ndarray, max_length: int
    ) -> None:
        scores = (
            log_totals[prev_indices - lookback[:max_length]]
            + log_weights[lattice[:max_length].take(end_positions, axis=1)]
        )
        max_scores = scores.max(axis=0)
        cum_weights = np.exp(scores - max_scores).cumsum(axis=0)
        log_totals[prev_indices + 1] = max_scores + np.log(cum_weights[-1])
        cdf[end_positions, :max_length] = (cum_weights / cum_weights[-1]).T

    for offset, count in enumerate(active_counts):
        forward_step(starts[:count] + offset, total_starts[:count] + offset, offset + 1)
    for word in np.flatnonzero(lengths > _LONG_WORD):
        for chunk_start in range(_LONG_WORD, lengths[word], _LONG_WORD):
            offsets = np.arange(
                chunk_start, min(chunk_start + _LONG_WORD, lengths[word])
            )
            end_positions, prev_indices = (
                starts[word] + offsets,
                total_starts[word] + offsets,
            )
            log_totals[prev_indices + 1] = list(
                _extend_log_totals(
                    log_totals[prev_indices[0] - lookback[:, 0]],
                    log_weights[lattice[:, end_positions]],
                )
            )
            forward_step(end_positions, prev_indices, len(lattice))
    return cdf


def _extend_log_totals(
    previous_totals: np.ndarray, log_weights: np.ndarray
) -> Iterator[float]:
    """Yield the next forward log totals for one word, given `previous_totals` (most recent first).

    Each column of `log_weights` holds the incoming edge weights for one byte.
    """
    recent_totals = deque(previous_totals.tolist(), len(previous_totals))
    for edge_weights in log_weights.T.tolist():
        scores = list(map(add, recent_totals, edge_weights))
        max_score = max(scores)
        recent_totals.appendleft(
            max_score + math.log(sum([math.exp(score - max_score) for score in scores]))
        )
        yield recent_totals[0]


def _sample_backward(
    words: RaggedArray,
    nodes: np.ndarray,
    lattice: np.ndarray,
    cdf: np.ndarray,
    rng_offsets: np.ndarray,
) -> np.ndarray:
    """Return the sampled piece id ending at each byte of `words`, or `_NO_PIECE` if none ends there.

    `nodes` holds the lattice position of each word's last byte.
    """
    sampled_ids = np.full(len(words.values), _NO_PIECE, np.int32)
    is_word_start = np.zeros(len(words.values), bool)
    is_word_start[words.starts] = True
    positions = words.bounds[1:] - 1
    lengths = words.lengths
    for word in np.flatnonzero(lengths > _LONG_WORD):
        reversed_positions = positions[word] - np.arange(lengths[word])
        steps = _sample_categorical(
            cdf[nodes[word] :: -1][: lengths[word]],
            rng_offsets[word] + reversed_positions,
        )
        path = np.fromiter(_follow_skips(steps.tolist()), np.int64)
        sampled_ids[reversed_positions[path]] = lattice[steps[path], nodes[word] - path]
    is_short = lengths <= _LONG_WORD
    positions = positions[is_short]
    nodes = nodes[is_short]
    rng_offsets = rng_offsets[is_short]
    while len(positions):
        steps = _sample_categorical(cdf.take(nodes, axis=0), rng_offsets + positions)
        sampled_ids[positions] = lattice[steps, nodes]
        active = np.flatnonzero(~is_word_start[positions - steps])
        steps = steps[active] + 1
        positions = positions[active] - steps
        nodes = nodes[active] - steps
        rng_offsets = rng_offsets[active]
    return sampled_ids


def _sample_categorical(cdf: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sample a column index from each row of `cdf`, using the hash of the row's key as the uniform draw."""
    draws = (splitmix64(keys) >> 40).astype(np.float32) / (1 << 24)
    return np.argmax(cdf > draws[:, None], axis=1)


def _follow_skips(skips: list[int]) -> Iterator[int]:
    position = 0
    while position < len(skips):
        yield position
        position += skips[position] + 1
