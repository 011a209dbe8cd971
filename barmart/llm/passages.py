"""Exact substring deduplication with sharded suffix arrays: remove passages found in an earlier document.

A window is a substring of `length` bytes. Identical windows must land in the same suffix array, so windows are
partitioned by their anchor, a content-defined substring (a mod-minimizer; Groot Koerkamp and Pibiri, 2024).
Adjacent windows usually share an anchor and are shuffled together as one text segment, called a piece.

1. Hash-partition documents into blocks and count anchors across all blocks. A window whose anchor occurs only
   once in the corpus cannot be a duplicate, so it is not shuffled.
2. Deduplicate the remaining pieces within each block and shuffle them to their anchor's bucket. To avoid skew,
   pieces with a very frequent anchor are split into single windows, each partitioned by its own hash.
3. Sort the suffixes of the pieces in each bucket. Adjacent suffixes with a common prefix of `length` bytes are
   identical windows, and all except those in the earliest document are duplicates.
4. Shuffle the duplicate positions back to their blocks and remove the bytes they cover.

Hashes are used only for routing. Window equality is always checked on the bytes. All data for a (block, bucket)
pair is packed into a single row to keep the number of shuffled rows low.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from barmart.llm.frames import count_blocks, text_bytes, unwrap_row, wrap_row
from barmart.llm.ragged import (
    RaggedArray,
    group_indices,
    splitmix64,
    concat_ranges,
    run_bounds,
)
from barmart.llm.suffix_array import (
    build_lcp_array,
    sliding_uint64_view,
    build_suffix_array,
)
from barmart.runtime import get_shuffle_partitions

_INT64_MAX = np.iinfo(np.int64).max
_WINDOWS_PER_PIECE = 32
# Text strips and bucket shards are sized to fit in the CPU cache.
_STRIP_BYTES = 1 << 15
_SHARDS_PER_BUCKET = 8

_PIECE_DTYPE = np.dtype(
    [("rank", "<i8"), ("position", "<u4"), ("windows", "u1"), ("shard", "u1")]
)
_REPEAT_DTYPE = np.dtype([("position", "<u4"), ("windows", "u1")])
# A piece that is not shuffled because its block contains the same bytes at offset `source`.
_BACK_REFERENCE_DTYPE = np.dtype(
    [("position", "<u4"), ("windows", "u1"), ("source", "<u4")]
)


def remove_repeated_passages(
    documents: DataFrame,
    length: int = 50,
    *,
    key: str = "doc_id",
    text: str = "text",
    block_bytes: int = 8 << 20,
    frequent_anchor: int = 50_000,
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that also occurs in a document with a smaller key.

    Substrings are matched against the original input and never span documents. Returns one row per input row,
    with `n_bytes`, `removed_spans` (maximal runs, as end-exclusive byte offsets), `kept_bytes`, and `text`
    replaced by the remaining text. A partially removed character becomes U+FFFD.

    Null text is treated as empty and stays null. Rows with equal keys are not deduplicated against each other,
    and null keys sort last. Empty input returns no rows. `block_bytes` and `frequent_anchor` bound the work per
    task and never affect the result.
    """
    if length < 1:
        raise ValueError("length must be positive")
    n_partitions = max(
        get_shuffle_partitions(documents), count_blocks(documents, text, block_bytes)
    )
    search = _PassageSearch(length, n_partitions, frequent_anchor)
    rows = documents.select(
        F.pmod(F.xxhash64(key, text), F.lit(n_partitions)).alias("block"),
        F.coalesce(F.col(key).cast("long"), F.lit(_INT64_MAX)).alias("rank"),
        text_bytes(text).alias("text"),
        wrap_row(documents.drop(text)),
    )
    blocks = rows.groupBy("block")

    anchors = blocks.applyInArrow(
        lambda block: search.anchors(block),
        "bucket long, block long, anchors binary, counts binary",
    )
    shared_anchors = anchors.groupBy("bucket").applyInArrow(
        lambda bucket: search.shared_anchors(bucket),
        "bucket long, block long, anchors binary, frequent binary",
    )
    pieces = blocks.cogroup(shared_anchors.groupBy("block")).applyInArrow(
        lambda block, anchor_rows: search.pieces(block, anchor_rows),
        "bucket long, block long, pieces binary, content binary, echoes binary",
    )
    repeats = pieces.groupBy("bucket").applyInArrow(
        lambda bucket: search.repeats(bucket),
        "block long, repeats binary, echoes binary",
    )
    schema = (
        rows.select("row")
        .withColumn(
            "removed_spans", F.lit(None).cast("array<struct<start: long, end: long>>")
        )
        .withColumns(
            {
                "n_bytes": F.lit(None).cast("long"),
                "kept_bytes": F.lit(None).cast("binary"),
            }
        )
        .schema
    )
    # Input timestamps carry the session time zone, but output timestamps must be tagged as UTC.
    deduplicated = blocks.cogroup(repeats.groupBy("block")).applyInArrow(
        lambda block, repeat_rows: search.cut_out(block, repeat_rows).cast(
            to_arrow_schema(schema)
        ),
        schema,
    )
    remaining_text = F.when(
        F.col("n_bytes").isNotNull(),
        F.make_valid_utf8(F.col("kept_bytes").cast("string")),
    )
    return unwrap_row(
        deduplicated,
        **{text: remaining_text},
        n_bytes=F.coalesce("n_bytes", F.lit(0)),
        removed_spans="removed_spans",
        kept_bytes="kept_bytes",
    )


@dataclass(frozen=True)
class _PassageSearch:
    """Stages of the duplicate passage search. Each stage processes one block or one bucket."""

    length: int
    buckets: int
    frequent_anchor: int

    def anchors(self, documents: pa.Table) -> pa.Table:
        """Count the anchors in a block, returning one row per bucket."""
        _, _, routing_keys = self._routed_pieces(
            RaggedArray.from_binary(_sort_documents(documents)["text"])
        )
        routing_keys, counts = np.unique(routing_keys, return_counts=True)
        bounds = run_bounds(routing_keys >> 32)
        return pa.table(
            {
                "bucket": routing_keys[bounds[:-1]] >> 32,
                "block": np.full(len(bounds) - 1, documents["block"][0].as_py()),
                "anchors": RaggedArray(
                    routing_keys.astype(np.uint32), bounds
                ).to_binary(),
                "counts": RaggedArray(counts.astype(np.uint32), bounds).to_compressed(),
            }
        )

    def shared_anchors(self, anchor_rows: pa.Table) -> pa.Table:
        """Return each block's anchors in this bucket that occur more than once overall, flagging frequent ones."""
        anchors = RaggedArray.from_binary(anchor_rows["anchors"], np.uint32)
        codes, _ = pd.factorize(anchors.values)
        totals = np.bincount(
            codes, RaggedArray.from_compressed(anchor_rows["counts"], np.uint32).values
        )[codes]
        is_shared = totals > 1
        shared = RaggedArray.from_lengths(
            anchors.values[is_shared], anchors.holding(is_shared).sums()
        )
        return pa.table(
            {
                "bucket": anchor_rows["bucket"],
                "block": anchor_rows["block"],
                "anchors": shared.to_binary(),
                "frequent": shared.holding(
                    totals[is_shared] > self.frequent_anchor
                ).to_binary(),
            }
        ).filter(shared.lengths > 0)

    def pieces(self, documents: pa.Table, anchor_rows: pa.Table) -> pa.Table:
        """Extract a block's distinct pieces that have a shared anchor, returning one row per bucket."""
        documents = _sort_documents(documents)
        texts = RaggedArray.from_binary(documents["text"])
        positions, n_windows, routing_keys = self._routed_pieces(texts)
        shared = RaggedArray.from_binary(anchor_rows["anchors"], np.uint32)
        shared_keys = (
            np.repeat(anchor_rows["bucket"].to_numpy(), shared.lengths) << 32
            | shared.values
        )
        anchor_indices = pd.Index(shared_keys).get_indexer(routing_keys)
        candidates = np.flatnonzero(anchor_indices >= 0)
        first_indices, backrefs = self._first_copies(
            texts, positions[candidates], n_windows[candidates]
        )
        candidates = candidates[first_indices]

        is_skewed = RaggedArray.from_binary(anchor_rows["frequent"], bool).values[
            anchor_indices[candidates]
        ]
        skewed_positions = concat_ranges(
            positions[candidates[is_skewed]], n_windows[candidates[is_skewed]]
        )
        first_indices, skewed_backrefs = self._first_copies(
            texts, skewed_positions, np.ones_like(skewed_positions)
        )
        skewed_positions = skewed_positions[first_indices]
        candidates = candidates[~is_skewed]
        window_keys = self._routes(
            _hash_substrings(
                sliding_uint64_view(texts.values), skewed_positions, self.length
            )
        )
        routing_keys = np.concatenate((routing_keys[candidates], window_keys))

        buckets, members = group_indices(routing_keys >> 32)
        positions = np.concatenate((positions[candidates], skewed_positions))[
            members.values
        ]
        n_windows = np.concatenate(
            (n_windows[candidates], np.ones_like(skewed_positions))
        )[members.values]
        ranks = documents["rank"].to_numpy()[texts.rows_at(positions)]
        shards = routing_keys[members.values] % _SHARDS_PER_BUCKET
        content = self._content(texts, positions, n_windows)
        backrefs = np.concatenate((backrefs, skewed_backrefs))
        backref_bounds = np.linspace(0, len(backrefs), len(buckets) + 1).astype(
            np.int64
        )
        return pa.table(
            {
                "bucket": buckets,
                "block": np.full(len(buckets), documents["block"][0].as_py()),
                "pieces": members.holding(
                    _build_records(_PIECE_DTYPE, ranks, positions, n_windows, shards)
                ).to_compressed(),
                "content": RaggedArray(
                    content.values, content.bounds[members.bounds]
                ).to_compressed(),
                "echoes": RaggedArray(backrefs, backref_bounds).to_binary(),
            }
        )

    def repeats(self, piece_rows: pa.Table) -> pa.Table:
        """Find each block's runs of windows in this bucket that also occur in an earlier document."""
        block_pieces = RaggedArray.from_compressed(piece_rows["pieces"], _PIECE_DTYPE)
        pieces = block_pieces.values
        content = RaggedArray.from_compressed(piece_rows["content"]).values
        content = RaggedArray.from_lengths(
            content, pieces["windows"].astype(np.int64) + self.length - 1
        )
        is_repeat = RaggedArray.from_lengths(
            np.zeros(pieces["windows"].sum(), bool), pieces["windows"]
        )
        for shard in np.unique(pieces["shard"]):
            members = np.flatnonzero(pieces["shard"] == shard)
            ranks = pieces["rank"][members]
            n_windows = pieces["windows"][members]
            uniques, codes = content.take(members).distinct()
            piece_ranks = np.full(len(uniques), _INT64_MAX)
            np.minimum.at(piece_ranks, codes, ranks)
            min_ranks = self._earliest_holders(uniques, piece_ranks)[
                concat_ranges(uniques.starts[codes], n_windows)
            ]
            is_repeat.values[concat_ranges(is_repeat.starts[members], n_windows)] = (
                min_ranks < np.repeat(ranks, n_windows)
            )

        starts, n_windows = is_repeat.runs(is_repeat.values)
        positions = (
            starts.values + (pieces["position"] - is_repeat.starts)[starts.owners()]
        )
        repeats = RaggedArray(
            _build_records(_REPEAT_DTYPE, positions, n_windows),
            starts.bounds[block_pieces.bounds],
        )
        return pa.table(
            {
                "block": piece_rows["block"],
                "repeats": repeats.to_binary(),
                "echoes": piece_rows["echoes"],
            }
        )

    def cut_out(self, documents: pa.Table, repeat_rows: pa.Table) -> pa.Table:
        """Remove the bytes covered by duplicate windows from a block's documents."""
        documents = _sort_documents(documents)
        texts = RaggedArray.from_binary(documents["text"])
        ranks = documents["rank"].to_numpy()
        repeats = RaggedArray.from_binary(repeat_rows["repeats"], _REPEAT_DTYPE).values
        is_repeat = np.zeros(len(texts.values), bool)
        is_repeat[concat_ranges(repeats["position"], repeats["windows"])] = True

        backrefs = RaggedArray.from_binary(
            repeat_rows["echoes"], _BACK_REFERENCE_DTYPE
        ).values
        # Two passes are needed because a back-reference can point to a piece whose windows are back-references too.
        for _ in range(2):
            for start in range(0, len(backrefs), _STRIP_BYTES):
                positions, n_windows, sources = (
                    backrefs[name][start:][:_STRIP_BYTES]
                    for name in _BACK_REFERENCE_DTYPE.names
                )
                is_later_doc = np.repeat(
                    ranks[texts.rows_at(sources)] < ranks[texts.rows_at(positions)],
                    n_windows,
                )
                is_repeat[concat_ranges(positions, n_windows)] = (
                    is_later_doc | is_repeat[concat_ranges(sources, n_windows)]
                )

        is_removed, width = is_repeat, 1
        while width < self.length:
            step = min(width, self.length - width)
            is_removed[step:] |= is_removed[:-step]
            width += step
        starts, lengths = texts.runs(is_removed)
        offsets = starts.values - texts.starts[starts.owners()]
        spans = pa.StructArray.from_arrays(
            [offsets, offsets + lengths], ["start", "end"]
        )
        remaining = RaggedArray.from_lengths(
            texts.values[~is_removed], texts.lengths - starts.holding(lengths).sums()
        )
        return pa.table(
            {
                "row": documents["row"],
                "removed_spans": pa.ListArray.from_arrays(
                    pa.array(starts.bounds, pa.int32()), spans
                ),
                "n_bytes": pa.array(
                    texts.lengths, mask=documents["text"].is_null().to_numpy()
                ),
                "kept_bytes": remaining.to_binary(),
            }
        )

    def _earliest_holders(self, pieces: RaggedArray, ranks: np.ndarray) -> np.ndarray:
        """Return, for each window position, the minimum rank of any piece containing that window."""
        piece_indices = pieces.owners()
        is_window = np.zeros(len(piece_indices), bool)
        is_window[concat_ranges(pieces.starts, pieces.lengths - self.length + 1)] = True
        suffixes = build_suffix_array(pieces.values, self.length)
        suffixes = suffixes[is_window[suffixes]]
        is_group_start = (
            build_lcp_array(pieces.values, suffixes, self.length) < self.length
        )
        group_min_ranks = np.minimum.reduceat(
            ranks[piece_indices[suffixes]], np.flatnonzero(is_group_start)
        )
        min_ranks = np.empty(len(piece_indices), np.int64)
        min_ranks[suffixes] = group_min_ranks[np.cumsum(is_group_start) - 1]
        return min_ranks

    def _routed_pieces(
        self, texts: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign each window to exactly one piece and return the piece positions, window counts and routing keys."""
        run_starts, anchors = _find_anchor_runs(texts.values, self.length)
        has_windows = texts.lengths >= self.length
        stops = texts.bounds[1:] - self.length + 1
        split_points = np.sort(
            np.concatenate((run_starts, texts.starts[has_windows], stops[has_windows]))
        )
        starts = split_points[:-1]
        sizes = np.diff(split_points)
        in_bounds = starts < np.append(stops, 0)[texts.rows_at(starts)]
        starts = starts[in_bounds]
        sizes = sizes[in_bounds]
        routing_keys = self._routes(
            anchors[np.searchsorted(run_starts, starts, "right") - 1]
        )
        n_pieces = -(-sizes // _WINDOWS_PER_PIECE)
        offsets = concat_ranges(0, n_pieces) * _WINDOWS_PER_PIECE
        n_windows = np.minimum(np.repeat(sizes, n_pieces) - offsets, _WINDOWS_PER_PIECE)
        return (
            np.repeat(starts, n_pieces) + offsets,
            n_windows,
            np.repeat(routing_keys, n_pieces),
        )

    def _routes(self, hashes: np.ndarray) -> np.ndarray:
        """Build routing keys: the high 32 bits hold the bucket and the low 32 bits identify the anchor within it."""
        return ((hashes >> 32) % self.buckets << 32 | hashes & 0xFFFFFFFF).astype(
            np.int64
        )

    def _first_copies(
        self, texts: RaggedArray, positions: np.ndarray, n_windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate pieces, returning the indices of first occurrences and back-references for the rest."""
        _, codes = self._content(texts, positions, n_windows).distinct()
        first_indices = run_bounds(np.maximum.accumulate(codes))[:-1]
        sources = positions[first_indices[codes]]
        return (
            first_indices,
            _build_records(_BACK_REFERENCE_DTYPE, positions, n_windows, sources)[
                sources != positions
            ],
        )

    def _content(
        self, texts: RaggedArray, positions: np.ndarray, n_windows: np.ndarray
    ) -> RaggedArray:
        lengths = n_windows + self.length - 1
        width = lengths.max(initial=1)
        slices = sliding_window_view(
            np.append(texts.values, np.zeros(width, np.uint8)), width
        )[positions]
        return RaggedArray.from_lengths(
            slices[np.arange(width) < lengths[:, None]], lengths
        )


def _sort_documents(documents: pa.Table) -> pa.Table:
    """Sort a block deterministically so every stage and task retry sees the same order."""
    return documents.sort_by([("rank", "ascending"), ("text", "ascending")])


def _build_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    return np.asarray(np.rec.fromarrays(fields, dtype=dtype))


def _find_anchor_runs(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where the anchor changes, and the hashes of those anchors.

    A window's anchor offset is the offset of its minimum-hash seven-byte seed, modulo the number of offsets.
    """
    seed_length = min(7, length)
    n_seeds = length - seed_length + 1
    n_offsets = max(1, n_seeds // 2)
    words = sliding_uint64_view(text)
    indices = np.arange(_STRIP_BYTES + n_seeds, dtype=np.uint32)
    run_starts = [np.empty(0, np.int64)]
    hashes = [np.empty(0, np.uint64)]
    for start in range(0, len(text) - length + 1, _STRIP_BYTES):
        n_windows = min(_STRIP_BYTES, len(text) - length + 1 - start)
        minima = (
            words[start : start + n_windows + n_seeds - 1] >> 64 - 8 * seed_length
        ) * np.uint64(0x9E3779B97F4A7C15)
        minima = minima & 0xFFFFFFFF00000000 | indices[: len(minima)]
        width = 1
        while width < n_seeds:
            step = min(width, n_seeds - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        anchors = minima.astype(np.uint32)
        anchors -= (anchors - indices[:n_windows]) // n_offsets * n_offsets
        local_starts = run_bounds(anchors)[:-1]
        run_starts.append(start + local_starts)
        hashes.append(
            _hash_substrings(
                words,
                start + anchors[local_starts].astype(np.int64),
                length - n_offsets + 1,
            )
        )
    run_starts = np.concatenate(run_starts)
    hashes = np.concatenate(hashes)
    change_indices = run_bounds(hashes)[:-1]
    return run_starts[change_indices], hashes[change_indices]


def _hash_substrings(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length`-byte substring at each start position."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, length, 8):
        hashes = splitmix64(
            hashes ^ words[starts + offset] >> 8 * max(0, offset + 8 - length)
        )
    return hashes
