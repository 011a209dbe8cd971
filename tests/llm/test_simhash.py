import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from barmart.llm import queries
from barmart.llm.frames import WORD_PATTERN
from barmart.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.llm.brute_force import min_reachable_keys
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    add_conflicting_columns,
)


def reference_simhash(text):
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_dedup(rows):
    keys = [row[0] for row in rows]
    fingerprints = np.array([reference_simhash(row[1]) for row in rows], np.uint64)
    group_ids = min_reachable_keys(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3, keys
    )
    return list(zip(keys, fingerprints.tolist(), group_ids))


@pytest.mark.parametrize(("max_distance", "max_cell"), [(3, 1024), (3, 16), (1, 16)])
def test_connected_components_match_all_pairs_comparison(spark, max_distance, max_cell):
    rng = np.random.default_rng(max_distance)
    values = rng.integers(0, 2**64, 30, np.uint64).tolist()
    for _ in range(600):
        flipped_bits = rng.choice(64, rng.integers(1, 6), replace=False).tolist()
        values.append(
            values[rng.integers(len(values))] ^ sum(1 << bit for bit in flipped_bits)
        )
    values += [values[0] ^ int(bits) << 46 for bits in rng.integers(0, 2**18, 400)]
    fingerprints = np.unique(np.array(values, np.uint64))
    signed = fingerprints.view(np.int64).tolist()
    df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    ).coalesce(1)
    adjacency = np.eye(len(signed), dtype=bool)
    for a, b in (
        find_near_duplicate_edges(df, max_distance, max_cell=max_cell)
        .distinct()
        .collect()
    ):
        adjacency[signed.index(a), signed.index(b)] = True
    expected_adjacency = (
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )
    assert (
        min_reachable_keys(adjacency | adjacency.T, signed)
        == min_reachable_keys(expected_adjacency, signed)
        != signed
    )


def test_handles_edge_cases_and_conflicting_columns(odd_documents, no_documents):
    documents = add_conflicting_columns(
        odd_documents, "fingerprint", "id", "first", "copy"
    )
    groups = find_near_duplicate_groups(documents).collect()
    assert Counter(
        (key, fingerprint % 2**64, group_id) for key, fingerprint, group_id in groups
    ) == Counter(brute_force_dedup(EDGE_CASE_DOCUMENTS))
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        -(2**63),
        1,
        4,
        5,
        6,
        6,
        8,
        9,
        10,
        2**62,
    ]
    assert_columns_preserved(deduplicated_df)
    assert drop_near_duplicates(no_documents).isEmpty()


def test_query_matches_brute_force(spark, realistic_folder, corpus):
    rows = brute_force_dedup([(row["doc_id"], row["text"]) for row in corpus])
    expected = [
        (key, f"{fingerprint:016x}", group_id) for key, fingerprint, group_id in rows
    ]
    assert sorted(
        map(tuple, queries.simhash_groups(spark, realistic_folder).collect())
    ) == sorted(expected)
