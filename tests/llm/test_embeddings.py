import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from barmart.llm import queries
from barmart.llm.cap_filters import SphericalCapFilters
from barmart.llm.embeddings import find_near_duplicate_vectors
from tests.llm.brute_force import min_reachable_keys
from tests.llm.samples import add_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def rotate_vectors(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(keys, vectors, labels):
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    group_ids = min_reachable_keys(adjacency, keys)
    return [
        (key, n_matches - 1, group_id, key == group_id)
        for key, n_matches, group_id in zip(keys, adjacency.sum(axis=1), group_ids)
    ]


def test_decoding_returns_exactly_the_filters_above_threshold():
    filters = SphericalCapFilters(blocks=3, words=12, per_vector=20, at_least=8)
    vectors = normalize_vectors(np.random.default_rng(0).normal(size=(200, 70)))
    (first, second, third), threshold = filters.code(70)
    directions = (first[:, None, None] + second[:, None] + third).reshape(-1, 70)
    filter_ids = filters.passed(vectors)
    for row, scores in enumerate(vectors @ directions.T):
        cutoff = min(threshold, np.sort(scores)[-8])
        assert (
            set(np.flatnonzero(scores >= cutoff))
            <= set(filter_ids[row])
            <= set(np.flatnonzero(scores > cutoff - 1e-5))
        )
    assert 15 < filter_ids.lengths.mean() < 30


@pytest.mark.parametrize("dimensions", [3, 64, 300])
def test_recall_at_similarity_threshold(dimensions):
    rng = np.random.default_rng(dimensions)
    filters = SphericalCapFilters()
    vectors = normalize_vectors(rng.normal(size=(1000, dimensions)))
    filter_ids = filters.passed(vectors)
    rotated_filter_ids = filters.passed(rotate_vectors(rng, vectors, 0.93))
    assert (
        np.mean(
            [
                np.isin(filter_ids[row], rotated_filter_ids[row]).any()
                for row in range(1000)
            ]
        )
        > 0.99
    )


def test_dense_clusters_chains_and_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = normalize_vectors(rng.normal(size=(40, 64)))
    chain = [centres[2]]
    for _ in range(12):
        chain.append(rotate_vectors(rng, chain[-1], 0.95))
    large_cluster = rotate_vectors(
        rng, np.tile(centres[0], (300, 1)), rng.uniform(0.95, 1, (300, 1))
    )
    tight_cluster = rotate_vectors(rng, np.tile(centres[1], (150, 1)), 0.995)
    vectors = np.concatenate(
        [
            centres,
            rotate_vectors(rng, centres, 0.929),
            chain,
            large_cluster,
            tight_cluster,
            large_cluster[:30],
            3 * centres[:9],
        ]
    )
    labels = np.where(np.arange(len(vectors)) % 50 == 49, 1, 0)
    keys = rng.permutation(len(vectors)).tolist()
    df = spark.createDataFrame(
        list(zip(keys, vectors.tolist(), labels.tolist())), EMBEDDINGS_SCHEMA
    )
    result = find_near_duplicate_vectors(
        df,
        filters=SphericalCapFilters(words=32, per_vector=30, at_least=30),
        tile_rows=64,
    )
    assert sorted(map(tuple, result.collect())) == sorted(
        brute_force_dedup(keys, vectors, labels)
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None, 2.0],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singletons = [
        *((vector, 0) for vector in invalid_vectors * 2),
        *[([1.0, 2.0], None)] * 2,
        ([1.0, 2.0, 0.0], 0),
    ]
    duplicates = [
        (50, [1.0, 2.0]),
        (50, [1.0, 2.0]),
        (51, [1e300, 2e300]),
        (None, [1e-300, 2.1e-300]),
    ]
    rows = [(key, *row) for key, row in enumerate(singletons)] + [
        (*row, 0) for row in duplicates
    ]
    df = add_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), "vector", "digest", "kept"
    )
    expected = [(key, 0, key, True) for key in range(len(singletons))] + [
        (key, 3, 50, key == 50) for key, _ in duplicates
    ]
    assert Counter(map(tuple, find_near_duplicate_vectors(df).collect())) == Counter(
        expected
    )
    assert find_near_duplicate_vectors(df.limit(0)).isEmpty()


def test_query_matches_brute_force(spark, realistic_folder):
    keys, vectors, labels = (
        pq.read_table(f"{realistic_folder}/embeddings.parquet").to_pydict().values()
    )
    expected = brute_force_dedup(keys, np.array(vectors), np.array(labels))
    assert sorted(
        map(tuple, queries.embedding_groups(spark, realistic_folder).collect())
    ) == sorted(expected)
