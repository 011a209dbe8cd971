"""Write and read token ids in training order as fixed-stride binary shards.

Documents are tokenized and hash-partitioned into buckets called lanes. Each lane concatenates its documents,
appending the end-of-text id to each, and splits the result into fixed-length sequences, so only its last
sequence needs padding. Cumulative lane sizes give each sequence a global id, a keyed Feistel permutation maps
that id to a slot, and each range of slots is written to one file. No global sort is needed, and a trainer can
resume from any slot by seeking.

The output location contains `shards/NNNNNNNN.bin` with little-endian ids, the Parquet table `index`, and
`layout.json`, which is written last.
"""

from __future__ import annotations

import base64
import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from itertools import chain
from pathlib import Path
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barmart.llm.feistel import permute
from barmart.llm.frames import count_blocks, limit_batch_bytes, text_bytes
from barmart.llm.id_packing import pack, unpack
from barmart.llm.ragged import RaggedArray, as_strings, group_indices, slice_by_size
from barmart.sources.files import Folder

# The standard pre-tokenization pattern for byte-level BPE.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Long matches of the split pattern's `\s+(?!\S)`. Excludes U+001C to U+001F, which only Python treats as whitespace.
_LONG_WHITESPACE_PATTERN = re.compile(r"([^\S\x1c-\x1f]{64,})(?![\S\x1c-\x1f])")

_TOKENIZE_BATCH_BYTES = 12 << 20
_DOCUMENT_DTYPE = np.dtype([("order", "<i8"), ("n_tokens", "<i8")])
_SEQUENCE_DTYPE = np.dtype([("slot", "<i8"), ("sequence", "<i8"), ("n_tokens", "<i8")])


@dataclass(frozen=True)
class BpeTokenizer:
    """A byte-level BPE tokenizer. The end-of-text id is the highest rank plus one."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, rank_file: str) -> BpeTokenizer:
        """Read a `.tiktoken` file."""
        lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @cached_property
    def end_of_text(self) -> int:
        return max(self.ranks.values()) + 1

    def encode(self, column: pa.Array, dtype: str) -> RaggedArray:
        """Encode each text to token ids.

        No token spans a visible character followed by a space, so each distinct word is encoded only once.
        """
        texts = RaggedArray.from_binary(as_strings(column))
        is_boundary = _mark_word_boundaries(texts.values)
        is_boundary[texts.bounds] = True
        words = RaggedArray(texts.values, np.flatnonzero(is_boundary))
        unique_words, codes = words.distinct()
        ids = self._word_ids(unique_words, dtype).take(codes)
        return RaggedArray(
            ids.values, ids.bounds[np.searchsorted(words.bounds, texts.bounds)]
        )

    def _word_ids(self, words: RaggedArray, dtype: str) -> RaggedArray:
        """Encode each word to token ids.

        Adjacent words that no token can span are passed to tiktoken as one string, and the result is split back
        into words using the tokens' byte lengths.
        """
        mergeable_bounds = words.bounds[
            ~_mark_word_boundaries(words.values)[words.bounds]
        ]
        runs = RaggedArray(
            words.values, np.concatenate(([0], mergeable_bounds, [len(words.values)]))
        )
        parts = (
            part
            for run in runs.to_binary().to_pylist()
            for part in self._encoded_parts(run.decode())
        )
        ids = np.fromiter(chain.from_iterable(parts), dtype)
        return RaggedArray(
            ids, np.searchsorted(np.cumsum(self._widths[ids]), words.bounds, "right")
        )

    def _encoded_parts(self, text: str) -> Iterator[list[int]]:
        """Encode `text` in parts, isolating long whitespace runs that would overflow tiktoken's regex stack."""
        for i, part in enumerate(_LONG_WHITESPACE_PATTERN.split(text)):
            yield (self._blank_encoding if i % 2 else self._encoding).encode_ordinary(
                part
            )

    @cached_property
    def _widths(self) -> np.ndarray:
        widths = np.zeros(self.end_of_text, np.int64)
        widths[list(self.ranks.values())] = list(map(len, self.ranks))
        return widths

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    @cached_property
    def _blank_encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "blanks", pat_str=r"\s+", mergeable_ranks=self.ranks, special_tokens={}
        )


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read the shards, stored in `layout.json`."""

    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_of_text: int
    seed: int
    sequences: int = 0

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize


def write_token_shards(
    documents: DataFrame,
    tokenizer: BpeTokenizer,
    location: str,
    *,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    lane_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize `documents`, write the shards to a new `location`, and return the index.

    `location` must be accessible to both Spark and pyarrow. The index has one row per sequence: `slot`,
    `sequence` (its id before the permutation), `shard`, `byte_offset`, `n_tokens` (excluding padding, which
    uses the end-of-text id) and `checksum` (XXH64). The files depend only on the rows and parameters, not on
    partitioning, and are committed by rename, so task retries are idempotent.

    Null and empty texts are skipped, duplicate rows are preserved, null keys are treated like any other key,
    and other columns are ignored. Long texts are encoded in full and span multiple sequences. Empty input
    produces an empty index and no shards.
    """
    folder = Folder(documents.sparkSession, location)
    if folder.exists("index") or folder.exists("shards"):
        raise FileExistsError(f"{location} already holds token shards")
    dtype = "<u2" if tokenizer.end_of_text < 1 << 16 else "<u4"
    layout = ShardLayout(
        sequence_length, sequences_per_shard, dtype, tokenizer.end_of_text, seed
    )
    root = folder.location

    limit_batch_bytes(documents)
    sort_key = F.xxhash64(F.lit(seed), key, text)
    n_lanes = count_blocks(documents, text, lane_bytes)
    lanes = (
        documents.select(
            F.pmod(sort_key, n_lanes).alias("lane"),
            sort_key.alias("order"),
            text_bytes(text).alias("text"),
        )
        .filter(F.octet_length("text") > 0)
        .mapInArrow(
            lambda batches: _tokenize(batches, tokenizer, layout),
            "lane long, rows binary, ids binary",
        )
        .groupBy("lane")
    )
    # Only this table is moved to a single partition, and it holds just two numbers per lane.
    lane_sizes = lanes.applyInArrow(
        lambda lane: _count_sequences(lane, layout), "lane long, sequences long"
    )
    lane_offsets = lane_sizes.select(
        "lane",
        (F.sum("sequences").over(Window.orderBy("lane")) - F.col("sequences")).alias(
            "first"
        ),
        F.sum("sequences").over(Window.partitionBy()).alias("total"),
    )
    sharded_sequences = lanes.cogroup(lane_offsets.groupBy("lane")).applyInArrow(
        lambda lane, offsets: _assign_sequences_to_shards(lane, offsets, layout),
        "shard long, rows binary, ids binary",
    )
    index = sharded_sequences.groupBy("shard").applyInArrow(
        lambda shard: _write_shard(shard, root, layout),
        "slot long, sequence long, shard long, byte_offset long, n_tokens long, checksum string",
    )
    index.write.parquet(folder.resolve("index"))
    index = documents.sparkSession.read.schema(index.schema).parquet(
        folder.resolve("index")
    )
    folder.create_text(
        "layout.json",
        json.dumps(asdict(replace(layout, sequences=index.count())), indent=1),
    )
    return index


def read_sequences(location: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order from `first_slot`, without Spark. `location` is an absolute path or URI."""
    fs, root = _resolve_file_system(location)
    with fs.open_input_stream(f"{root}/layout.json") as layout_file:
        layout = ShardLayout(**json.load(layout_file))
    slot = first_slot
    while slot < layout.sequences:
        shard, slot_in_shard = divmod(slot, layout.sequences_per_shard)
        stop = min((shard + 1) * layout.sequences_per_shard, layout.sequences)
        with fs.open_input_file(_shard_path(root, shard)) as shard_file:
            shard_file.seek(slot_in_shard * layout.stride)
            for _ in range(slot, stop):
                yield np.frombuffer(
                    shard_file.read(layout.stride), layout.dtype, layout.sequence_length
                )
        slot = stop


def _mark_word_boundaries(text: np.ndarray) -> np.ndarray:
    """Return a mask marking both ends of `text` and every space that follows a visible ASCII character."""
    is_boundary = np.ones(len(text) + 1, bool)
    is_boundary[1:-1] = (text[1:] == 0x20) & (text[:-1] > 0x20) & (text[:-1] < 0x7F)
    return is_boundary


def _tokenize(
    batches: Iterator[pa.RecordBatch], tokenizer: BpeTokenizer, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _TOKENIZE_BATCH_BYTES
        ):
            ids = tokenizer.encode(batch["text"][chunk], layout.dtype)
            ids = RaggedArray.from_lengths(
                np.insert(ids.values, ids.bounds[1:], layout.end_of_text),
                ids.lengths + 1,
            )
            metadata = np.rec.fromarrays(
                [batch["order"][chunk].to_numpy(), ids.lengths], dtype=_DOCUMENT_DTYPE
            )
            yield from _pack_shuffle_rows(
                "lane", batch["lane"][chunk].to_numpy(), metadata, ids
            ).to_batches()


def _count_sequences(lane: pa.Table, layout: ShardLayout) -> pa.Table:
    n_tokens = (
        RaggedArray.from_binary(lane["rows"], _DOCUMENT_DTYPE).values["n_tokens"].sum()
    )
    return pa.table(
        {
            "lane": lane["lane"][:1],
            "sequences": [-(-n_tokens // layout.sequence_length)],
        }
    )


def _assign_sequences_to_shards(
    lane: pa.Table, lane_offsets: pa.Table, layout: ShardLayout
) -> pa.Table:
    """Split a lane into fixed-length sequences and assign each to the shard that contains its slot."""
    documents = RaggedArray.from_binary(lane["rows"], _DOCUMENT_DTYPE).values
    length = layout.sequence_length
    ids = RaggedArray.from_lengths(
        unpack(lane["ids"], layout.dtype), documents["n_tokens"]
    )
    ids = ids.take(np.argsort(documents["order"])).values
    starts = np.arange(0, len(ids), length)
    sequence_ids = lane_offsets["first"][0].as_py() + np.arange(len(starts))
    slots = permute(sequence_ids, lane_offsets["total"][0].as_py(), layout.seed)
    metadata = np.rec.fromarrays(
        [slots, sequence_ids, np.minimum(len(ids) - starts, length)],
        dtype=_SEQUENCE_DTYPE,
    )
    padded = np.pad(ids, (0, -len(ids) % length), constant_values=layout.end_of_text)
    return _pack_shuffle_rows(
        "shard",
        slots // layout.sequences_per_shard,
        metadata,
        RaggedArray(padded, np.append(starts, len(padded))),
    )


def _pack_shuffle_rows(
    key_column: str, shuffle_keys: np.ndarray, metadata: np.ndarray, ids: RaggedArray
) -> pa.Table:
    """Pack record metadata and compressed token ids into one row per shuffle key."""
    shuffle_keys, groups = group_indices(shuffle_keys)
    ids = ids.take(groups.values)
    packed_ids = pack(RaggedArray(ids.values, ids.bounds[groups.bounds]))
    return pa.table(
        {
            key_column: shuffle_keys,
            "rows": groups.holding(metadata[groups.values]).to_binary(),
            "ids": packed_ids,
        }
    )


def _write_shard(
    shuffle_rows: pa.Table, location: str, layout: ShardLayout
) -> pa.Table:
    shard = shuffle_rows["shard"][0].as_py()
    metadata = RaggedArray.from_binary(shuffle_rows["rows"], _SEQUENCE_DTYPE).values
    order = np.argsort(metadata["slot"])
    ids = unpack(shuffle_rows["ids"], layout.dtype).reshape(len(metadata), -1)[order]
    fs, root = _resolve_file_system(location)
    temp_path = f"{root}/shards/.{uuid.uuid4().hex}"
    fs.create_dir(f"{root}/shards")
    with fs.open_output_stream(temp_path) as shard_file:
        shard_file.write(ids.tobytes())
    fs.move(temp_path, _shard_path(root, shard))
    return pa.table(
        {
            **{name: metadata[name][order] for name in _SEQUENCE_DTYPE.names},
            "shard": np.full(len(metadata), shard),
            "byte_offset": np.arange(len(metadata)) * layout.stride,
            "checksum": [
                xxhash.xxh64_hexdigest(sequence.tobytes()) for sequence in ids
            ],
        }
    )


def _resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Return the file system and path for `location`. URIs are percent-encoded, as Spark leaves them unescaped."""
    return FileSystem.from_uri(
        quote(location, safe=":/@") if urlsplit(location).scheme else location
    )


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/shards/{shard:08d}.bin"
