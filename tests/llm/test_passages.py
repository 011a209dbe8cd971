import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barmart.llm import queries
from barmart.llm.passages import remove_repeated_passages
from barmart.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    generate_text,
    add_conflicting_columns,
)


def brute_force_dedup(rows, min_length):
    """Yield (id, size in bytes, removed spans, kept bytes) for each (id, text) row."""
    texts = [
        (key, math.inf if key is None else key, (text or "").encode())
        for key, text, *_ in rows
    ]
    min_rank_by_passage = {}
    for _, rank, text in sorted(texts, key=lambda row: row[1]):
        for start in range(len(text) - min_length + 1):
            min_rank_by_passage.setdefault(text[start : start + min_length], rank)
    for key, rank, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if min_rank_by_passage[text[start : start + min_length]] < rank:
                removal_mask[start : start + min_length] = b"x" * min_length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield key, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def collect_results(result):
    rows = result.select("doc_id", "n_bytes", "removed_spans", "kept_bytes").collect()
    return Counter(
        (key, size, tuple(map(tuple, spans)), bytes(kept_bytes))
        for key, size, spans, kept_bytes in rows
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=120),
    st.sampled_from([1, 5, 13, 200]),
)
def test_suffix_array_is_sorted_and_lcp_array_is_exact(values, depth):
    text = bytes(values)
    suffixes = build_suffix_array(np.frombuffer(text, np.uint8), depth)
    prefixes = [text[start : start + depth] for start in suffixes]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert sorted(suffixes) == list(range(len(text))) and padded == sorted(padded)
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert (
        build_lcp_array(np.frombuffer(text, np.uint8), suffixes, depth).tolist()
        == expected
    )


def test_removes_only_repeats_of_at_least_50_bytes(spark):
    passage = generate_text(7, 30)[:50]
    rows = [
        (1, f"<{passage}>"),
        (2, f"[{passage}]"),
        (3, f"({passage[:49]})"),
        (0, passage[:25]),
    ]
    result = remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    assert {row.doc_id: row.text for row in result.collect()} == dict(rows) | {2: "[]"}


@pytest.mark.parametrize(
    ("length", "frequent_anchor"), [(50, 50_000), (50, 3), (9, 2), (1, 5)]
)
def test_overlapping_and_periodic_repeats_match_brute_force(
    spark, length, frequent_anchor
):
    rng = random.Random(length)
    parts = [generate_text(seed, 14, "bb") for seed in range(12)] + [
        "a" * 130,
        "ab" * 70,
        "\0" * 60,
        "é" * 40,
    ]
    rows = [
        (
            rng.randrange(150),
            "".join(
                rng.choice(parts)[rng.randrange(40) :] for _ in range(rng.randrange(6))
            ),
        )
        for _ in range(200)
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    result = remove_repeated_passages(
        documents, length, block_bytes=4000, frequent_anchor=frequent_anchor
    )
    assert collect_results(result) == Counter(brute_force_dedup(rows, length))


def test_handles_edge_cases_and_conflicting_columns(odd_documents, no_documents):
    result = remove_repeated_passages(
        add_conflicting_columns(odd_documents, "n_bytes", "kept_bytes")
    )
    assert collect_results(result) == Counter(
        brute_force_dedup(EDGE_CASE_DOCUMENTS, 50)
    )
    assert result.filter("text IS NULL").count() == 2
    assert_columns_preserved(result)
    assert remove_repeated_passages(no_documents).isEmpty()


def test_query_matches_brute_force(spark, realistic_folder, corpus):
    rows = brute_force_dedup([(row["doc_id"], row["text"]) for row in corpus], 50)
    expected = [
        (
            key,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for key, size, spans, kept_bytes in rows
    ]
    assert sorted(
        map(tuple, queries.repeated_passages(spark, realistic_folder).collect())
    ) == sorted(expected)
