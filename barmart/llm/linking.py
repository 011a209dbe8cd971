"""Cluster near-duplicate pairs into connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.operators.components import connected_components


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return edges that link each node to the smallest node in its component, preserving connectivity.

    Each task applies this to the pairs it finds, so it never emits every pair in a dense cluster.
    """
    nodes, edges = np.unique(np.stack((src, dst)), return_inverse=True)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[roots[is_leaf]], nodes[is_leaf]


def find_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for every endpoint of the `(a, b)` edges. A component's id is one of its nodes."""
    return connected_components(edges.withColumn("graph", F.lit(0)), "graph").drop(
        "graph"
    )
