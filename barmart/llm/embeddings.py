"""Near-duplicate detection for embeddings, based on cosine similarity.

Identical vectors are first deduplicated into one point. Points are bucketed by the spherical caps that contain
them (see `cap_filters`), and candidate pairs in each cap are verified in double precision. A pair is counted only
in its first shared cap, so tasks emit just counts and a few connecting edges rather than every pair.

Oversized caps are split into tiles of bounded size. A cap's core is the set of points within half the threshold
angle of its centroid. These all match by the triangle inequality, so they are counted without pairwise
comparison and a large cluster of near duplicates takes linear time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmart.llm.cap_filters import SphericalCapFilters
from barmart.llm.linking import to_star_edges, find_components
from barmart.llm.ragged import RaggedArray
from barmart.operators.joins import salted_left_join
from barmart.runtime import materialize_as_table

_NO_CORE = 0


def find_near_duplicate_vectors(
    df: DataFrame,
    min_cosine: float = 0.93,
    filters: SphericalCapFilters | None = None,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    tile_rows: int = 128,
) -> DataFrame:
    """Return only each row's key, `n_links`, `component_id` (smallest key in its connected component) and `kept`.

    Rows match if they have the same label and dimension and a cosine similarity of at least `min_cosine`. There
    are no false positives. The default filters miss about one match in 1,000 at cosine 0.93, and far fewer above
    it; a lower threshold needs more filters per vector.

    A row never matches if its label is null, or its vector is null, empty, zero or contains a null or non-finite
    value. Duplicate rows match each other. `component_id` is null only if every key in the component is null.
    Empty input returns no rows.
    """
    content_cols = F.col(label).alias("label"), F.col(vector).cast(
        "array<double>"
    ).alias("vector")
    digest = F.struct(
        *(
            F.xxhash64(F.lit(salt), "label", F.to_json("vector")).alias(salt)
            for salt in "ab"
        )
    )
    hashed_df = df.select(F.col(key).alias("key"), *content_cols).withColumn(
        "digest", digest
    )
    points_df = _build_distinct_points(hashed_df, filters or SphericalCapFilters())
    candidates_df = _with_cores(_find_candidates(points_df), min_cosine, tile_rows)
    matches_df = materialize_as_table(
        _build_tiles(candidates_df, tile_rows)
        .mapInArrow(
            lambda batches: _verify_candidates(batches, min_cosine),
            "point long, links long, partner long",
        )
        .unionByName(_build_core_edges(candidates_df))
        .groupBy("point", "partner")
        .agg(F.sum("links").alias("links"))
    )

    edges_df = matches_df.filter("point != partner").select(
        F.col("partner").alias("a"), F.col("point").alias("b")
    )
    components_df = materialize_as_table(
        points_df.join(
            matches_df.groupBy("point").agg(F.sum("links").alias("links")),
            "point",
            "left",
        )
        .join(
            find_components(edges_df).withColumnRenamed("node", "point"),
            "point",
            "left",
        )
        .select(
            "digest",
            "first_key",
            F.coalesce("component", "point").alias("component"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    min_keys_df = components_df.groupBy("component").agg(
        F.min("first_key").alias("leader")
    )
    results_df = salted_left_join(
        components_df.drop("first_key"), min_keys_df, "component", "digest"
    )
    component_id = F.coalesce("leader", "key")
    return salted_left_join(
        hashed_df.select("key", "digest"), results_df, "digest", "key"
    ).select(
        F.col("key").alias(key),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("key")).alias("kept"),
    )


def _build_distinct_points(df: DataFrame, filters: SphericalCapFilters) -> DataFrame:
    """Return the distinct valid vectors, L2-normalized, with their occurrence counts and caps."""

    def assign_caps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = RaggedArray.from_list(batch["vector"])
            for dim in np.setdiff1d(vectors.lengths, [0]):
                row_idx = np.flatnonzero(vectors.lengths == dim)
                matrix = vectors.take(row_idx).values.reshape(-1, dim)
                is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
                if is_valid.any():
                    unit_vectors = matrix[is_valid] / np.abs(matrix[is_valid]).max(
                        axis=1, keepdims=True
                    )
                    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
                    flat = RaggedArray.from_lengths(
                        unit_vectors.ravel(), np.full(len(unit_vectors), dim)
                    )
                    output = (
                        batch.drop_columns("vector")
                        .take(row_idx[is_valid])
                        .append_column("unit", flat.to_list())
                    )
                    yield output.append_column(
                        "caps", filters.passed(unit_vectors).to_list()
                    )

    distinct_df = (
        df.dropna(subset=["label", "vector"])
        .groupBy("digest", "label", "vector")
        .agg(F.count("*").alias("copies"), F.min("key").alias("first_key"))
    )
    new_cols = {
        "unit": F.lit(None).cast("array<double>"),
        "caps": F.lit(None).cast("array<long>"),
    }
    points_df = distinct_df.mapInArrow(
        assign_caps, distinct_df.drop("vector").withColumns(new_cols).schema
    )
    cap_keys = F.array_distinct(
        F.transform("caps", lambda cap: F.xxhash64("label", F.size("unit"), cap))
    )
    return materialize_as_table(
        points_df.withColumns(
            {"caps": cap_keys, "point": F.monotonically_increasing_id()}
        )
    )


def _find_candidates(points_df: DataFrame) -> DataFrame:
    """Return points that share a cap, with only their shared caps. Caps with identical members are deduplicated."""
    memberships_df = points_df.select("point", F.explode("caps").alias("cap"))
    shared_caps_df = materialize_as_table(
        memberships_df.groupBy("cap")
        .agg(
            F.count("*").alias("size"), F.bit_xor(F.xxhash64("point")).alias("members")
        )
        .filter("size > 1")
        .groupBy("size", "members")
        .agg(F.min("cap").alias("cap"))
        .drop("members")
    )
    return (
        salted_left_join(memberships_df, shared_caps_df, "cap", "point")
        .filter("size > 1")
        .groupBy("point")
        .agg(
            F.collect_list("cap").alias("caps"),
            F.max(F.struct("size", "cap")).alias("fullest"),
        )
        .join(points_df.select("point", "label", "copies", "unit"), "point")
    )


def _with_cores(
    candidates_df: DataFrame, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Add a `core` column: the point's largest cap, if it is oversized and the point is near its centroid."""
    oversized_cap = F.when(F.col("fullest.size") > tile_rows, F.col("fullest.cap"))
    candidates_df = materialize_as_table(
        candidates_df.withColumn("core", oversized_cap).drop("fullest")
    )
    centroids_df = (
        candidates_df.filter("core IS NOT NULL")
        .select("core", F.posexplode("unit"))
        .groupBy("core", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("core")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias(
                "centre"
            )
        )
    )
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9
    is_near_centroid = _dot("unit", "centre") > half_angle_cosine * F.sqrt(
        _dot("centre", "centre")
    )
    joined_df = salted_left_join(candidates_df, centroids_df, "core", "point")
    core = F.when(is_near_centroid, F.col("core")).otherwise(_NO_CORE)
    return materialize_as_table(joined_df.withColumn("core", core).drop("centre"))


def _build_core_edges(candidates_df: DataFrame) -> DataFrame:
    members_df = candidates_df.filter(F.col("core") != _NO_CORE).select(
        "core", "point", "copies"
    )
    cores_df = members_df.groupBy("core").agg(
        F.sum("copies").alias("total"), F.min("point").alias("partner")
    )
    joined_df = salted_left_join(members_df, cores_df, "core", "point")
    return joined_df.select(
        "point", (F.col("total") - F.col("copies")).alias("links"), "partner"
    )


def _build_tiles(candidates_df: DataFrame, tile_rows: int) -> DataFrame:
    """Hash each cap into slices and collect `members` per slice pair, skipping pairs within its largest core."""
    memberships_df = candidates_df.withColumn("cap", F.explode("caps"))
    largest_core = F.max(F.when(F.col("core") != _NO_CORE, F.struct("count", "core")))
    core_size = F.coalesce(largest_core["count"], F.lit(0))
    layouts_df = (
        memberships_df.groupBy("cap", "core")
        .count()
        .groupBy("cap")
        .agg(
            largest_core["core"].alias("largest_core"),
            F.ceil(core_size / tile_rows).alias("inner"),
            F.ceil((F.sum("count") - core_size) / tile_rows).alias("outer"),
        )
        .filter("outer > 0")
    )
    n_inner = F.col("inner")
    n_outer = F.col("outer")
    slice_id = F.col("slice")
    point_hash = F.xxhash64("point")
    in_core = F.col("core").eqNullSafe(F.col("largest_core"))
    paired_slices = F.sequence(
        F.lit(0), F.when(in_core, n_outer).otherwise(n_outer + n_inner) - 1
    )
    return (
        salted_left_join(
            memberships_df.select("cap", "point", "core"), layouts_df, "cap", "point"
        )
        .filter(n_outer > 0)
        .withColumn(
            "slice",
            F.when(in_core, n_outer + F.pmod(point_hash, n_inner)).otherwise(
                F.pmod(point_hash, n_outer)
            ),
        )
        .select("cap", "point", slice_id, paired_slices.alias("partners"))
        .join(candidates_df, "point")
        .withColumn("other", F.explode("partners"))
        .withColumn("earlier", F.filter("caps", lambda cap: cap < F.col("cap")))
        .groupBy(
            "cap",
            "label",
            F.size("unit"),
            F.least(slice_id, "other").alias("a"),
            F.greatest(slice_id, "other").alias("b"),
        )
        .agg(
            F.collect_list(
                F.struct("point", "copies", "core", "slice", "unit", "earlier")
            ).alias("members")
        )
        .select("a", "b", "members")
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Verify each tile's pairs, yielding every matched point's match count and component root within the tile."""
    for batch in batches:
        members = batch["members"].flatten()
        points, copies, cores, slices = (
            members.field(n).to_numpy() for n in ("point", "copies", "core", "slice")
        )
        vectors, earlier_caps = (
            RaggedArray.from_list(members.field(name)) for name in ("unit", "earlier")
        )
        tiles = RaggedArray.from_lengths(
            np.arange(len(points)), batch["members"].value_lengths().to_numpy()
        )
        match_counts = np.zeros(len(points), np.int64)
        root_ids = points.copy()
        for tile, (a, b) in enumerate(
            zip(batch["a"].to_numpy(), batch["b"].to_numpy(), strict=True)
        ):
            idx = tiles[tile]
            left = np.flatnonzero(slices[idx] == a)
            right = np.flatnonzero(slices[idx] == b)
            matrix = vectors.values[
                vectors.bounds[idx[0]] : vectors.bounds[idx[-1] + 1]
            ].reshape(len(idx), -1)
            is_match = (matrix[left] @ matrix[right].T >= min_cosine) & (
                (left[:, None] < right) | (a != b)
            )
            is_match &= (cores[idx[left], None] != cores[idx[right]]) | (
                cores[idx[right]] == _NO_CORE
            )
            if is_match.any():
                in_earlier_cap = _incidence_matrix(earlier_caps.take(idx))
                is_match &= in_earlier_cap[left] @ in_earlier_cap[right].T == 0
                left, right = idx[left], idx[right]
                match_counts[left] += is_match @ copies[right]
                match_counts[right] += copies[left] @ is_match
                rows, columns = np.nonzero(is_match)
                roots, leaves = to_star_edges(left[rows], right[columns])
                root_ids[leaves] = points[roots]
        yield pa.record_batch(
            [points, match_counts, root_ids], ["point", "links", "partner"]
        ).filter(match_counts > 0)


def _incidence_matrix(sets: RaggedArray) -> np.ndarray:
    elements, columns = np.unique(sets.values, return_inverse=True)
    matrix = np.zeros((len(sets), len(elements)), np.float32)
    matrix[sets.owners(), columns] = 1
    return matrix


def _dot(left_col: str, right_col: str) -> Column:
    return F.aggregate(
        F.zip_with(left_col, right_col, lambda x, y: x * y),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
