import numpy as np


def min_reachable_keys(adjacency: np.ndarray, keys: list) -> list:
    """Return the smallest non-null key in each node's connected component, given an adjacency matrix."""
    components, previous = np.arange(len(keys)), None
    while not np.array_equal(components, previous):
        components, previous = (
            np.minimum(
                components, np.where(adjacency, components, len(keys)).min(axis=1)
            ),
            components,
        )
    return [
        min(
            (
                keys[node]
                for node in np.flatnonzero(components == component)
                if keys[node] is not None
            ),
            default=None,
        )
        for component in components
    ]
