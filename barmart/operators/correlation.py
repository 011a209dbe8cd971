"""Similarity search for instruments with highly correlated returns.

Each instrument's yearly returns are normalized to a centred unit vector, so correlation is a dot product. The caller
chooses the candidate generation strategy, which is used regardless of input size.

- LSH: random-hyperplane hashing assigns vectors to buckets (Charikar, 2002), with enough bands to keep the
  false negative probability below a configured limit. Only compact sketches are shuffled to the buckets.
  Each vector is then sent once to each block of its year that contains a similar sketch.
- Exact: vectors are binned into rings by their angle to the year's mean direction. By the triangle
  inequality, rings further apart than the threshold angle contain no correlated pairs and are pruned.

Candidates are never truncated. Large buckets and rings are split into blocks, and a task multiplies one tile (a pair
of blocks) at a time. Tasks emit only the pairs that meet the threshold, with their exact correlation.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmart.functions.dates import format_year
from barmart.operators import sessions
from barmart.operators.components import connected_components
from barmart.operators.metrics import filter_valid_returns
from barmart.operators.tiles import (
    Tile,
    as_matrix,
    likely_partners,
    linked_pairs,
    spanning_links,
    iter_tiles,
)
from barmart.runtime import materialize_as_table

_SERIES_KEY = ["year", "instrument_id"]
_BUCKET_KEY = ["year", "band", "bucket"]
_TILE_KEY = [*_BUCKET_KEY, "low", "high"]
_SKETCH_BITS = 1024
# Number of rings spanned by the threshold angle.
_MAX_RING_DISTANCE = 4
# Buckets with more blocks than this are treated as skewed and first checked for a dominant component.
_SKEW_THRESHOLD_BLOCKS = 4


@dataclass(frozen=True)
class SearchConfig:
    """Correlation threshold and false negative limit. A `miss_chance` of 0 selects exact search; above 0, LSH.

    `bits` (per band) and `block_size` (vectors per block) only affect performance. With the defaults, a year
    of a million series has a few hundred series per bucket.
    """

    threshold: float = 0.9
    miss_chance: float = 0.0
    bits: int = 16
    block_size: int = 2048

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 <= self.miss_chance < 1
            and 0 < self.bits < 32
            and self.block_size > 0
        ):
            raise ValueError(f"Out of range: {self}")

    @property
    def agreement(self) -> float:
        """Probability that a pair at the threshold falls on the same side of a random hyperplane."""
        return 1 - math.acos(self.threshold) / math.pi

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_chance) / math.log1p(-(self.agreement**self.bits))
        )

    @property
    def sketch_distance(self) -> int:
        """Maximum Hamming distance between candidate sketches, given the `miss_chance` left after banding."""
        error_budget = self.miss_chance - (1 - self.agreement**self.bits) ** self.bands
        for distance in range(_SKETCH_BITS, 0, -1):
            log_prob = distance * math.log1p(-self.agreement) + (
                _SKETCH_BITS - distance
            ) * math.log(self.agreement)
            error_budget -= math.exp(
                math.log(math.comb(_SKETCH_BITS, distance)) + log_prob
            )
            if error_budget < 0:
                return distance
        return 0


def build_yearly_series(bars: DataFrame, min_returns: int = 100) -> DataFrame:
    """Build `(year, instrument_id, vector)` over each year's sessions, filling missing or invalid returns with 0.

    Series that are constant or have fewer than `min_returns` returns are dropped. Vectors are packed doubles, so
    shuffles and Arrow serialize one binary value instead of hundreds of elements. The result is materialized.
    """
    year_window = Window.partitionBy("year")
    slots = (
        bars.select("trade_date", F.year("trade_date").alias("year"))
        .distinct()
        .withColumn("slot", F.row_number().over(year_window.orderBy("trade_date")) - 1)
        .withColumn("length", F.count("*").over(year_window))
    )
    is_constant = (F.min("return") == F.max("return")) & (
        (F.count("*") == F.col("length")) | (F.max("return") == 0)
    )
    sparse = (
        sessions.join_daily(filter_valid_returns(bars), slots)
        .groupBy(*_SERIES_KEY, "length")
        .agg(
            F.collect_list(F.struct("slot", "return")).alias("days"),
            is_constant.alias("is_constant"),
        )
        .where((F.size("days") >= min_returns) & ~F.col("is_constant"))
    )
    vector = F.pandas_udf(_build_unit_vectors, "binary")(
        "length", "days.slot", "days.return"
    )
    return materialize_as_table(sparse.select(*_SERIES_KEY, vector.alias("vector")))


def find_correlated_pairs(
    series: DataFrame, search: SearchConfig = SearchConfig(miss_chance=1e-6)
) -> DataFrame:
    """Return each year's pairs that meet the threshold, lower id first, with their correlation.

    Each pair of vectors is compared in at most one tile, so no deduplication is needed.
    """
    series = _index_series(series, search)
    tiles = _select_candidate_tiles(
        _explode_buckets(series).withColumn("settled", F.lit(False)), series, search
    )
    columns = "instrument_a bigint, instrument_b bigint, correlation double"
    return _search_tiles(tiles, series, search, linked_pairs, columns).withColumn(
        "year", format_year("year")
    )


def find_comovement_groups(
    series: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Label each series with the minimum id and size of its connected component in the correlation graph.

    A group of near duplicates has quadratically many edges, but few are needed to connect it. Each tile therefore
    emits at most one edge per series, and bucket members already known to be connected are not compared.
    """
    series = _index_series(series, search)
    members, known_edges = _resolve_skewed_buckets(
        _explode_buckets(series), series, search
    )
    edges = _find_spanning_edges(
        _select_candidate_tiles(members, series, search), series, search
    )
    if known_edges is not None:
        edges = edges.unionByName(known_edges)
    labelled = _with_component(
        series.select(*_SERIES_KEY), connected_components(edges, "year")
    )
    groups = labelled.groupBy("year", "component").agg(
        F.min("instrument_id").alias("group_id"), F.count("*").alias("group_size")
    )
    # Materialize the groups so the join uses a plain shuffle, which lets Spark split skewed partitions.
    return labelled.join(materialize_as_table(groups), ["year", "component"]).select(
        format_year("year").alias("year"), "instrument_id", "group_id", "group_size"
    )


def _build_unit_vectors(
    lengths: pd.Series, slots: pd.Series, returns: pd.Series
) -> pd.Series:
    def build_unit_vector(
        length: int, indices: np.ndarray, values: np.ndarray
    ) -> bytes:
        vector = np.zeros(length)
        vector[indices] = values
        vector -= vector.mean()
        return (vector / np.linalg.norm(vector)).tobytes()

    return pd.Series(map(build_unit_vector, lengths, slots, returns))


def _index_series(series: DataFrame, search: SearchConfig) -> DataFrame:
    """Add `buckets` (one per band), `ring` and, for LSH, `sketch` to each series, and materialize the result."""
    if search.miss_chance:
        hashes = {
            "buckets": _lsh_signatures(search),
            "sketch": F.pandas_udf(_compute_sketches, "binary")("vector"),
        }
        return materialize_as_table(series.withColumns(hashes | {"ring": F.lit(0)}))
    # Pad the width so that rounding error cannot push a matching pair beyond the maximum ring distance.
    ring_width = math.acos(search.threshold) / _MAX_RING_DISTANCE + 1e-6
    schema = "year int, vector binary"
    axes = series.mapInPandas(
        lambda batches: map(_sum_vectors_by_year, batches), schema
    ).groupBy("year")
    axes = axes.applyInPandas(
        lambda pdf: _sum_vectors_by_year(pdf), schema
    ).withColumnRenamed("vector", "axis")
    ring = F.floor(
        F.pandas_udf(_compute_angles, "double")("vector", "axis") / ring_width
    )
    indexed = series.join(F.broadcast(axes), "year").withColumns(
        {"buckets": F.lit([0]), "ring": ring}
    )
    return materialize_as_table(indexed.drop("axis"))


def _lsh_signatures(search: SearchConfig) -> Column:
    def compute_signatures(vectors: pd.Series) -> pd.Series:
        planes = np.random.default_rng(0).standard_normal(
            (search.bands, 366, search.bits)
        )
        weights = 1 << np.arange(search.bits, dtype=np.int32)
        parts = []
        for _, group in vectors.groupby(vectors.map(len)):
            matrix = as_matrix(group)
            buckets = np.column_stack(
                [(matrix @ band[: matrix.shape[1]] > 0) @ weights for band in planes]
            )
            parts.append(pd.Series(list(buckets), group.index))
        return pd.concat(parts).sort_index()

    return F.pandas_udf(compute_signatures, "array<int>")("vector")


def _compute_sketches(vectors: pd.Series) -> pd.Series:
    """Compute a bit-packed SimHash sketch of each vector, using hyperplanes independent of the LSH bands."""
    planes = np.random.default_rng(1).standard_normal((_SKETCH_BITS // 64, 366, 64))
    parts = []
    for _, group in vectors.groupby(vectors.map(len)):
        matrix = as_matrix(group)
        packed = np.hstack(
            [
                np.packbits(matrix @ word[: matrix.shape[1]] > 0, axis=1)
                for word in planes
            ]
        )
        parts.append(pd.Series([row.tobytes() for row in packed], group.index))
    return pd.concat(parts).sort_index()


def _sum_vectors_by_year(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.groupby("year", as_index=False)["vector"].agg(
        lambda group: as_matrix(group).sum(axis=0).tobytes()
    )


def _compute_angles(vectors: pd.Series, axes: pd.Series) -> pd.Series:
    pairs = zip(map(np.frombuffer, vectors), map(np.frombuffer, axes), strict=True)
    cosines = [vector @ axis / (np.linalg.norm(axis) or 1) for vector, axis in pairs]
    return pd.Series(np.arccos(np.clip(cosines, -1, 1)))


def _explode_buckets(series: DataFrame) -> DataFrame:
    return series.select(
        *_SERIES_KEY, "ring", F.posexplode("buckets").alias("band", "bucket")
    )


def _resolve_skewed_buckets(
    members: DataFrame, series: DataFrame, search: SearchConfig
) -> tuple[DataFrame, DataFrame | None]:
    """Flag each skewed bucket's largest component as `settled`, and return the members and the edges found.

    Each bucket is hash-partitioned into blocks twice, and comparisons stay within a block. This takes linear
    time and connects any component that makes up a significant fraction of the bucket.
    """
    sizes = members.groupBy(*_BUCKET_KEY).agg(
        _block_count(F.count("*"), search).alias("blocks")
    )
    skewed_buckets = materialize_as_table(
        sizes.where(F.col("blocks") > _SKEW_THRESHOLD_BLOCKS)
    )
    if skewed_buckets.isEmpty():
        return members.withColumn("settled", F.lit(False)), None

    replicated = members.join(skewed_buckets, _BUCKET_KEY).withColumn(
        "low", F.explode(F.lit([0, 1]))
    )
    block_id = F.pmod(F.xxhash64("instrument_id", "low"), "blocks")
    tiles = replicated.withColumns(
        {"high": block_id, "diagonal": F.lit(True), "is_left": F.lit(True)}
    )
    components = materialize_as_table(
        connected_components(_find_spanning_edges(tiles, series, search), "year")
    )

    labelled = _with_component(members, components)
    counts = labelled.groupBy(*_BUCKET_KEY, "component").count()
    most_common = F.max_by("component", "count").alias("largest")
    largest = materialize_as_table(counts.groupBy(*_BUCKET_KEY).agg(most_common))
    in_largest = F.col("component").eqNullSafe(F.col("largest")).alias("settled")
    edges = components.withColumnsRenamed({"node": "a", "component": "b"})
    return (
        labelled.join(largest, _BUCKET_KEY, "left").select(
            *members.columns, in_largest
        ),
        edges,
    )


def _select_candidate_tiles(
    members: DataFrame, series: DataFrame, search: SearchConfig
) -> DataFrame:
    """Return the candidate tile assignments for each vector.

    With LSH, a series has one bucket per band, which would replicate its vector over a hundred times, so sketches
    are compared instead. Each year is then split into blocks once, and a series is assigned only to those tiles
    of its block that contain one of its candidate matches.
    """
    tiles = _assign_tiles(members, search)
    if not search.miss_chance:
        return tiles
    block_counts = series.groupBy("year").agg(
        _block_count(F.count("*"), search).alias("blocks")
    )
    block = F.pmod(F.xxhash64("instrument_id"), "blocks").alias("block")
    sketches = series.join(F.broadcast(block_counts), "year").select(
        *_SERIES_KEY, "sketch", block
    )
    compare = partial(likely_partners, key=_TILE_KEY, distance=search.sketch_distance)
    candidates = _join_tile_payloads(tiles, sketches).mapInArrow(
        compare, "year int, instrument_id long, block long, partner long"
    )
    return _with_tile(
        candidates.distinct().withColumns({"band": F.lit(0), "bucket": F.lit(0)})
    )


def _assign_tiles(members: DataFrame, search: SearchConfig) -> DataFrame:
    """Assign each member to its block's tiles, pruning block pairs that are too many rings apart or both `settled`.

    Each bucket is grouped into cells by `(ring, settled)`, and each cell is split into blocks.
    """
    ring, settled = F.col("ring"), F.col("settled")
    first_block = F.shiftleft(2 * ring + settled.cast("long"), 32)
    cell = F.struct(
        ring,
        settled,
        first_block.alias("first"),
        _block_count(F.col("count"), search).alias("blocks"),
    )
    buckets = (
        members.groupBy(*_BUCKET_KEY, ring, settled)
        .count()
        .groupBy(*_BUCKET_KEY)
        .agg(F.collect_list(cell).alias("cells"), F.sum("count").alias("size"))
    )
    member_cell = F.filter("cells", lambda cell: cell["first"] == first_block)[0]
    nearby_cells = F.filter(
        "cells",
        lambda c: (F.abs(c.ring - ring) <= _MAX_RING_DISTANCE) & ~(c.settled & settled),
    )
    candidate_blocks = F.transform(
        nearby_cells, lambda c: F.sequence(c["first"], c["first"] + c.blocks - 1)
    )
    return _with_tile(
        members.join(materialize_as_table(buckets.where("size > 1")), _BUCKET_KEY)
        .withColumn(
            "block",
            first_block + F.pmod(F.xxhash64("instrument_id"), member_cell.blocks),
        )
        .withColumn("partner", F.explode(F.flatten(candidate_blocks)))
    )


def _with_tile(members: DataFrame) -> DataFrame:
    """Add the tile coordinates for each `(block, partner)` pair and flag which side the member is on."""
    return members.withColumns(
        {
            "low": F.least("block", "partner"),
            "high": F.greatest("block", "partner"),
            "diagonal": F.col("block") == F.col("partner"),
            "is_left": F.col("block") <= F.col("partner"),
        }
    )


def _join_tile_payloads(tiles: DataFrame, payloads: DataFrame) -> DataFrame:
    """Join `payloads` to the tile members, then partition and sort by tile with the left block first.

    Payloads are joined last, using a sort-merge join, to distribute their replication across all tasks.
    """
    members = tiles.select(*_TILE_KEY, "diagonal", "instrument_id", "is_left").join(
        payloads.hint("merge"), _SERIES_KEY
    )
    return members.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, F.desc("is_left")
    )


def _find_spanning_edges(
    tiles: DataFrame, series: DataFrame, search: SearchConfig
) -> DataFrame:
    """Return the edges `(year, a, b)` of a spanning forest for each tile."""
    return _search_tiles(tiles, series, search, spanning_links, "a bigint, b bigint")


def _search_tiles(
    tiles: DataFrame,
    series: DataFrame,
    search: SearchConfig,
    find: Callable[[Tile, float], dict],
    columns: str,
) -> DataFrame:
    """Apply `find` to each tile. Members are streamed one per row, so a task holds only one tile and one batch."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for year, tile in iter_tiles(batches, _TILE_KEY):
            matches = pa.record_batch(find(tile, search.threshold))
            if len(matches):
                yield matches.add_column(0, "year", pa.repeat(year, len(matches)))

    return _join_tile_payloads(tiles, series.select(*_SERIES_KEY, "vector")).mapInArrow(
        search_partition, f"year int, {columns}"
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(
        components.withColumnRenamed("node", "instrument_id"), _SERIES_KEY, "left"
    )
    return joined.withColumn("component", F.coalesce("component", "instrument_id"))


def _block_count(member_count: Column, search: SearchConfig) -> Column:
    return F.ceil(member_count / search.block_size)
