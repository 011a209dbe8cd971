"""Two-stage suffix sorting (Itoh and Tanaka, 1999) of one shard of text."""

from __future__ import annotations

import numpy as np

from barmart.llm.ragged import concat_ranges

_BYTE_STEPS = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start offsets, sorted by the first `depth` bytes. Shorter suffixes compare as zero-padded.

    Only S-type suffixes (those smaller than their successor, about half) are sorted directly. The remaining
    L-type suffixes are placed by induced sorting: each is larger than its successor, so a left-to-right scan
    of the first-byte buckets reaches the successor first and writes the suffix to its own bucket's head.
    """
    suffixes = np.empty(len(text), np.int64)
    if not len(text):
        return suffixes
    is_s_type = _is_s_type(text)
    bucket_sizes = np.bincount(text, minlength=256)
    s_type_counts = np.bincount(text[is_s_type], minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    sorted_s_suffixes = _radix_sort_suffixes(text, np.flatnonzero(is_s_type), depth)
    suffixes[concat_ranges(bucket_ends - s_type_counts, s_type_counts)] = (
        sorted_s_suffixes
    )

    bucket_heads = bucket_ends - bucket_sizes
    follows_l_type = np.concatenate(([False], ~is_s_type))

    def induce_from(sorted_suffixes: np.ndarray) -> None:
        induced = sorted_suffixes[follows_l_type[sorted_suffixes]] - 1
        buckets = text[induced]
        counts = np.bincount(buckets, minlength=256)
        suffixes[concat_ranges(bucket_heads, counts)] = induced[
            np.argsort(buckets, kind="stable")
        ]
        bucket_heads[:] += counts

    induce_from(np.array([len(text)]))
    for bucket in np.flatnonzero(bucket_sizes):
        cursor = bucket_ends[bucket] - bucket_sizes[bucket]
        while cursor < bucket_heads[bucket]:
            start, cursor = cursor, bucket_heads[bucket]
            induce_from(suffixes[start:cursor])
        induce_from(suffixes[cursor : bucket_ends[bucket]])
    return suffixes


def build_lcp_array(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and the previous entry, capped at `depth`."""
    words = sliding_uint64_view(text, depth)
    lcp = np.zeros(len(suffixes), np.int64)
    active = np.arange(1, len(suffixes))
    for offset in range(0, depth, 8):
        diff_bits = (
            words[suffixes[active] + offset] ^ words[suffixes[active - 1] + offset]
        )
        lcp[active] += 8 - np.searchsorted(_BYTE_STEPS, diff_bits, "right")
        active = active[diff_bits == 0]
    min_suffix_lengths = len(text) - np.maximum(suffixes, np.roll(suffixes, 1))
    return np.minimum(lcp, np.minimum(min_suffix_lengths, depth))


def sliding_uint64_view(text: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return a view of the 8-byte window at each position as a big-endian uint64, zero-padded past the end."""
    padded = np.concatenate((text, np.zeros(padding + 8, np.uint8)))
    return np.ndarray(len(text) + padding, ">u8", padded, strides=(1,))


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. In a run of equal bytes, the next different byte determines the type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    run_is_s_type = np.append(text[run_ends] < text[run_ends + 1], False)
    return np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1, append=len(text) - 1))


def _radix_sort_suffixes(
    text: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Sort `suffixes` in place by MSD radix sort, re-sorting only the groups still tied after each pass."""
    words = sliding_uint64_view(text, depth)
    tied = np.arange(len(suffixes))
    group_ids = np.zeros(len(suffixes), np.uint64)
    offset = 0
    while len(tied) and offset < depth:
        step = (64 - int(group_ids[-1]).bit_length()) // 8
        starts = suffixes[tied]
        keys = words[starts + offset] >> np.uint64(
            64 - 8 * step
        ) | group_ids << np.uint64(8 * step % 64)
        order = np.argsort(keys)
        keys, suffixes[tied] = keys[order], starts[order]
        equals_previous = np.concatenate(([False], keys[1:] == keys[:-1], [False]))
        still_tied = equals_previous[:-1] | equals_previous[1:]
        tied = tied[still_tied]
        group_ids = np.cumsum(~equals_previous[:-1][still_tied], dtype=np.uint64)
        offset = offset + step
    return suffixes
