"""SimHash near-duplicate detection (Charikar, 2002) with pivot distance tables.

Hamming distances from each fingerprint to a set of reference fingerprints (pivots) are precomputed. By the
triangle inequality, the difference between two fingerprints' distances to any pivot is a lower bound on their
distance to each other. Candidate pairs whose lower bound exceeds the threshold are pruned, and the rest are
verified exactly.

Candidates are compared within buckets, which Spark builds using the pigeonhole principle: fingerprints that
differ in at most `k` bits match on at least three of `k + 3` bit blocks. Oversized buckets are repeatedly split
by the same principle on the bits that vary within them. No step introduces false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmart.llm.frames import unwrap_row, wrap_row, with_text_fields
from barmart.llm.linking import to_star_edges, find_components
from barmart.llm.ragged import RaggedArray, splitmix64, concat_ranges, slice_by_size
from barmart.operators.joins import salted_left_join
from barmart.runtime import materialize_as_table

_HASH_SEED = 42
_MATCHING_BLOCKS = 3
_BUCKET_KEY = ["mask", "bits"]
_PAIR_BATCH_SIZE = 1 << 19


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of `text`: the bits set in more than half of its shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_words` words forms
    a single shingle, and a text with no words returns zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(np.packbits(bit_counts > len(hashes) // 2), "little")


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key, signed `fingerprint` and `component_id` (the smallest key in its component).

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Null and empty texts have
    fingerprint zero, so they fall in the same group. Duplicate rows are preserved. `component_id` is null only
    if every key in the group is null. Empty input returns no rows.
    """
    members = _assign_groups(documents, shingle_words, max_distance, key, text)
    return members.select(
        F.col("id.key").alias(key),
        "fingerprint",
        F.col("first.key").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key in each group from `find_near_duplicate_groups`.

    Exactly one row is returned per group, even if that row has duplicates.
    """
    members = _assign_groups(documents, shingle_words, max_distance, key, text)
    # Unlike a struct, a string join key needs no cast, so the window can reuse the join's shuffle.
    canonical_ids = members.filter(F.col("id") == F.col("first")).select(
        F.to_json("id").alias("id")
    )
    rows = documents.select(
        F.to_json(_row_id(key, text)).alias("id"), wrap_row(documents)
    )
    row_number = F.row_number().over(Window.partitionBy("id").orderBy("id"))
    return unwrap_row(
        rows.join(canonical_ids, "id", "left_semi")
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = 3,
    n_pivots: int = 16,
    max_cell: int = 1024,
) -> DataFrame:
    """Return edges `(a, b)` between distinct near-duplicate fingerprints.

    The edges yield the same connected components as the full set of pairs within `max_distance`.
    """
    pivots = splitmix64(np.arange(n_pivots))

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for edges in _search_buckets(
                RaggedArray.from_list(batch["members"]), pivots, max_distance
            ):
                yield pa.record_batch(list(edges), ["a", "b"])

    buckets = _assign_buckets(fingerprints, max_distance, max_cell)
    candidate_buckets = (
        buckets.groupBy(_BUCKET_KEY)
        .agg(F.collect_set("fingerprint").alias("members"))
        .filter("size(members) > 1")
    )
    return candidate_buckets.select("members").mapInArrow(find_edges, "a long, b long")


def _row_id(key: str, text: str) -> Column:
    """Build a row id that sorts by key, nulls last, and distinguishes different texts with the same key."""
    fields = (
        F.col(key).isNull().alias("keyless"),
        F.col(key).alias("key"),
        F.xxhash64(text).alias("text"),
    )
    return F.struct(*fields).alias("id")


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int, key: str, text: str
) -> DataFrame:
    """Return each row's `id`, `fingerprint` and `first` (the smallest id in its group)."""

    def fingerprint_batch(texts: pa.Array) -> dict:
        values = [fingerprint(text or b"", shingle_words) for text in texts.to_pylist()]
        return {"fingerprint": np.array(values, np.uint64).view(np.int64)}

    texts = documents.select(_row_id(key, text), F.col(text).alias("text"))
    rows = materialize_as_table(
        with_text_fields(texts, fingerprint_batch, "fingerprint long", "text").drop(
            "text"
        )
    )
    unique_fingerprints = materialize_as_table(
        rows.groupBy("fingerprint").agg(F.min("id").alias("first"))
    )
    components = find_components(
        find_near_duplicate_edges(unique_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    component_members = materialize_as_table(
        unique_fingerprints.join(components, "fingerprint")
    )
    component_min_ids = component_members.groupBy("component").agg(
        F.min("first").alias("first")
    )
    relabeled = salted_left_join(
        component_members.drop("first"), component_min_ids, "component", "fingerprint"
    ).drop("component")
    canonical_ids = (
        unique_fingerprints.unionByName(relabeled)
        .groupBy("fingerprint")
        .agg(F.min("first").alias("first"))
    )
    return salted_left_join(rows, canonical_ids, "fingerprint", "id")


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, max_cell: int
) -> DataFrame:
    """Return a row per fingerprint and bucket. Fingerprints in a bucket have the same `bits` under its `mask`."""

    def explode_buckets(df: DataFrame, masks: Column) -> DataFrame:
        exploded = df.select("fingerprint", F.explode(masks).alias("mask"))
        return exploded.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )

    n_blocks = max_distance + _MATCHING_BLOCKS
    block_masks = [
        sum(1 << bit for bit in range(first_bit, 64, n_blocks))
        for first_bit in range(n_blocks)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(block_masks, _MATCHING_BLOCKS)],
        np.uint64,
    )
    varying_bits = F.expr(
        "filter(transform(sequence(0, 63), i -> shiftleft(1L, i)), bit -> bit & varying != 0)"
    )
    refined_masks = F.expr(
        f"transform(sequence(0, {max_distance}), part -> aggregate("
        f"filter(varying, (bit, i) -> i % {max_distance + 1} = part), mask, (finer, bit) -> finer | bit))"
    )
    buckets = explode_buckets(fingerprints, F.lit(masks.view(np.int64)))
    final_buckets = []
    while True:
        oversized = materialize_as_table(
            buckets.groupBy(_BUCKET_KEY)
            .agg(
                F.count("*").alias("size"),
                F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
            )
            .filter(
                (F.col("size") > max_cell) & (F.bit_count("varying") > max_distance)
            )
            .withColumn("varying", varying_bits)
            .select(*_BUCKET_KEY, refined_masks.alias("finer"))
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, final_buckets, buckets)
        final_buckets.append(buckets.join(oversized, _BUCKET_KEY, "left_anti"))
        buckets = materialize_as_table(
            explode_buckets(
                buckets.join(oversized, _BUCKET_KEY), F.col("finer")
            ).distinct()
        )


def _search_buckets(
    buckets: RaggedArray, pivots: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    fingerprints = buckets.values.view(np.uint64)
    pivot_distances = np.bitwise_count(pivots[:, None] ^ fingerprints).astype(np.int8)
    # Sort by bucket and distance to the first pivot, so each fingerprint's candidates directly follow it.
    sort_keys = 256 * buckets.owners() + pivot_distances[0]
    order = np.argsort(sort_keys)
    fingerprints = fingerprints[order]
    pivot_distances = pivot_distances.take(order, axis=1)
    sort_keys = sort_keys[order]
    indices = np.arange(len(sort_keys))
    candidate_counts = (
        np.searchsorted(sort_keys, sort_keys + max_distance, "right") - indices - 1
    )
    for chunk in slice_by_size(candidate_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(indices[chunk], candidate_counts[chunk])
        right = concat_ranges(indices[chunk] + 1, candidate_counts[chunk])
        for distances in pivot_distances[1:]:
            is_candidate = np.abs(distances[left] - distances[right]) <= max_distance
            left = left[is_candidate]
            right = right[is_candidate]
        left = fingerprints[left]
        right = fingerprints[right]
        is_match = np.bitwise_count(left ^ right) <= max_distance
        yield to_star_edges(
            left[is_match].view(np.int64), right[is_match].view(np.int64)
        )
