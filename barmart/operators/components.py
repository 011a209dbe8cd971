"""Connected components by repeated contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmart.runtime import materialize, materialize_as_table


def connected_components(edges: DataFrame, scope: str) -> DataFrame:
    """Find the connected components of undirected edges `(scope, a, b)`, returning `(scope, node, component)`.

    Each value of `scope` is a separate graph, and a component is labelled with one of its nodes. Each step
    merges every node into its lowest-ranked neighbour. The first step ranks by id, which collapses stars and
    cliques immediately. Later steps rank by hash, which shrinks any graph by a constant factor on average,
    so even a chain takes a logarithmic number of steps. Every step is materialized to shared storage.
    """
    mappings: list[DataFrame] = []
    edges = materialize(edges.select(scope, "a", "b").distinct())
    while not mappings or not edges.isEmpty():
        representatives = materialize(
            _select_representatives(edges, scope, len(mappings))
        )
        mappings.append(representatives)
        for endpoint in ("a", "b"):
            edges = _relabel(edges, endpoint, representatives, scope)
        contracted = edges.select(
            scope, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = materialize_as_table(
            contracted.filter(F.col("a") != F.col("b")).distinct()
        )
    return reduce(
        lambda acc, mapping: _relabel(mapping, "component", acc, scope),
        reversed(mappings),
    )


def _select_representatives(edges: DataFrame, scope: str, step: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours."""

    def build_sort_key(endpoint: str) -> Column:
        rank = F.xxhash64(F.lit(step), endpoint) if step else F.col(endpoint)
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("id"))

    min_endpoint = F.least(build_sort_key("a"), build_sort_key("b")).alias("foremost")
    endpoints = edges.select(
        scope, min_endpoint, F.explode(F.array("a", "b")).alias("node")
    )
    return endpoints.groupBy(scope, "node").agg(
        F.min("foremost")["id"].alias("component")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame, scope: str) -> DataFrame:
    """Replace the nodes in `column` with their component labels, leaving unmatched nodes unchanged."""
    lookup = labels.select(
        scope, F.col("node").alias(column), F.col("component").alias("label")
    )
    joined = df.join(lookup, [scope, column], "left")
    return joined.withColumn(column, F.coalesce("label", column)).select(*df.columns)
