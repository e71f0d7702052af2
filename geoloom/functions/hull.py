"""Vectorised convex hulls for batches of geometries."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from geoloom.functions.arrays import (
    GeometryArray,
    expand_counts,
    counts_to_offsets,
    orientation,
)
from geoloom.functions.batched import geometry_function
from geoloom.functions.geometry import GEOMETRY, LINESTRING, POINT, POLYGON


@geometry_function(GEOMETRY)
def convex_hull(geometries: pa.Array) -> pa.Array:
    """Return each geometry's convex hull: a point, a line if all vertices are collinear, or a polygon.

    The hull starts at the lexicographically smallest (x, y), runs counter-clockwise and has no collinear vertices.
    """
    geoms = GeometryArray.from_arrow(geometries)
    geom_idx, _ = expand_counts(np.diff(geoms.vertex_offsets()))
    hull_vertices = convex_hull_indices(geom_idx, geoms.x, geoms.y)
    counts = np.bincount(geom_idx[hull_vertices], minlength=len(geometries))
    ring_sizes = counts + (counts > 2)
    hull_idx, position = expand_counts(ring_sizes)
    ring = hull_vertices[
        counts_to_offsets(counts)[hull_idx] + position % counts[hull_idx]
    ]
    geom_type = np.select(
        [counts == 0, counts == 1, counts == 2],
        [geoms.kind, POINT, LINESTRING],
        POLYGON,
    )
    return GeometryArray.of_rings(
        geom_type, ring_sizes, geoms.x[ring], geoms.y[ring]
    ).to_arrow()


def convex_hull_indices(group: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the hull vertex indices, ordered by group and then counter-clockwise from the smallest (x, y)."""
    order = np.lexsort((y, x, group))
    is_distinct = np.ones(len(order), bool)
    is_distinct[1:] = np.any(
        [np.diff(key[order]) != 0 for key in (group, x, y)], axis=0
    )
    order = order[is_distinct]
    lower = _prune_to_convex_chain(order, group, x, y)
    upper = _prune_to_convex_chain(order[::-1], group, x, y)
    ring = np.concatenate([lower, upper[~np.isin(upper, lower)]])
    return ring[np.argsort(group[ring], kind="stable")]


def _prune_to_convex_chain(
    chain: np.ndarray, group: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Remove vertices from each group's sorted chain in vectorised passes until only left turns remain."""
    while True:
        interior = np.flatnonzero(group[chain[:-2]] == group[chain[2:]]) + 1
        prev_idx = chain[interior - 1]
        curr_idx = chain[interior]
        next_idx = chain[interior + 1]
        non_convex = interior[
            orientation(
                x[prev_idx],
                y[prev_idx],
                x[curr_idx],
                y[curr_idx],
                x[next_idx],
                y[next_idx],
            )
            <= 0
        ]
        if not len(non_convex):
            return chain
        chain = np.delete(chain, non_convex)
