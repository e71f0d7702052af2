"""Reference implementations of graph algorithms, used to compute expected results."""

import numpy as np

from tests.support.compare import group_by_key, least
from tests.support.shapes import great_circle_metres


def find_connected_components(edges):
    """Map each node to the smallest node in its connected component."""
    neighbours = group_by_key(pair for a, b in edges for pair in ((a, b), (b, a)))
    labels = {}
    for start in sorted(neighbours):
        queue = [start]
        for node in queue:
            if node not in labels:
                labels[node] = start
                queue.extend(neighbours[node])
    return labels


def distances_of(edges, sources, limit):
    """Compute shortest distances from `sources`, up to `limit`, by Bellman-Ford on undirected (a, b, length) edges."""
    distances = dict.fromkeys(sources, 0.0)
    changed = True
    while changed:
        changed = False
        for a, b, length in edges:
            for src, dst in ((a, b), (b, a)):
                new_distance = distances.get(src, np.inf) + length
                if new_distance <= limit and new_distance < distances.get(dst, np.inf):
                    distances[dst], changed = new_distance, True
    return distances


def brute_force_dbscan(points, radius_metres, min_points):
    """Yield the expected `density_clusters` rows for positions keyed by ID, using all pairwise distances."""
    ids = list(points)
    positions = np.array(list(points.values()))
    neighbours = {
        key: [
            ids[i]
            for i in np.flatnonzero(great_circle_metres(xy, positions) <= radius_metres)
        ]
        for key, xy in points.items()
    }
    core_ids = {key for key in ids if len(neighbours[key]) >= min_points}
    labels = find_connected_components(
        (core, other)
        for core in core_ids
        for other in neighbours[core]
        if other in core_ids
    )
    for key in ids:
        label = least(labels.get(other) for other in neighbours[key])
        yield key, len(neighbours[key]), (
            "core" if key in core_ids else "noise" if label is None else "border"
        ), label
