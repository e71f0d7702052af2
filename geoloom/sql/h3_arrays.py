"""H3 covers as arrays, which is how SQL text asks for them. `HexGrid` does the same for whole tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from geoloom.functions import h3, topology
from geoloom.functions.arrays import GeometryArray, counts_to_offsets, to_numpy
from geoloom.functions.geometry import GEOMETRY, POINT
from geoloom.runtime.tasks import batch_function

# A line that spans more cells than this is searched along its edges instead of over its bounds.
_COMPACT_CELLS = 3

# The vertices that are tested against candidate cells at a time.
_VERTICES_PER_CHUNK = 1 << 19


@batch_function("array<bigint>")
def h3_cover(
    geometries: pa.Array, resolutions: pa.Array, full_covers: pa.Array
) -> pa.Array:
    """The sorted H3 cells whose outline meets a geometry; without a full cover, those whose middle a polygon holds."""
    shapes = GeometryArray.from_arrow(geometries)
    levels = to_numpy(resolutions, -1)
    pairs = [
        _find_candidate_cells(shapes, levels == level, int(level))
        for level in np.unique(levels[levels >= 0])
    ]
    row, cell = np.concatenate([np.empty((2, 0), np.int64), *pairs], axis=1)
    order = np.lexsort((cell, row))
    order = order[
        (np.diff(row[order], prepend=-1) != 0) | (np.diff(cell[order], prepend=-1) != 0)
    ]
    row, cell = row[order], cell[order]

    by_middle = (shapes.kind % 3 == 0) & ~to_numpy(full_covers, True)
    work = (
        counts_to_offsets(np.diff(shapes.vertex_offsets())[row])[:-1]
        // _VERTICES_PER_CHUNK
    )
    is_kept = np.zeros(len(row), bool)
    for chunk in filter(
        len, np.split(np.arange(len(row)), np.flatnonzero(np.diff(work)) + 1)
    ):
        is_kept[chunk] = _covers(
            geometries.take(row[chunk]), cell[chunk], by_middle[row[chunk]]
        )
    offsets = pa.array(
        counts_to_offsets(np.bincount(row[is_kept], minlength=len(levels))), pa.int32()
    )
    return pa.ListArray.from_arrays(
        offsets, cell[is_kept], mask=pa.array((shapes.kind == 0) | (levels < 0))
    )


def _find_candidate_cells(
    shapes: GeometryArray, wanted: np.ndarray, resolution: int
) -> np.ndarray:
    bounds, (owner, (x1, y1, x2, y2)) = shapes.bounds(), shapes.edges()
    extent = (bounds[2:] - bounds[:2]).max(axis=0)
    by_edges = (shapes.kind % 3 != 0) & (
        extent > _COMPACT_CELLS * h3.spacing_degrees(resolution)
    )
    edge_bounds = np.stack(
        [np.minimum(x1, x2), np.minimum(y1, y2), np.maximum(x1, x2), np.maximum(y1, y2)]
    )
    whole = np.flatnonzero(wanted & ~by_edges & ~np.isnan(extent))
    along = (wanted & by_edges)[owner]
    box, cell = h3.sample_bbox_cells(
        *np.hstack([bounds[:, whole], edge_bounds[:, along]]), resolution
    )
    return np.stack([np.append(whole, owner[along])[box], cell])


def _covers(
    geometries: pa.Array, cells: np.ndarray, by_middle: np.ndarray
) -> np.ndarray:
    distinct, which = np.unique(cells, return_inverse=True)
    outlines = h3.h3_outline.kernel(pa.array(distinct))
    ones = np.ones(len(distinct), np.int64)
    west, south, east, north = GeometryArray.from_arrow(outlines).bounds()
    middles = GeometryArray.of_rings(
        POINT * ones, ones, (west + east) / 2, (south + north) / 2
    ).to_arrow()
    tested = pa.concat_arrays([outlines, middles]).take(
        which + len(distinct) * by_middle
    )
    relations = np.asarray(topology.relation.kernel(geometries, tested))
    return np.where(by_middle, relations == "contains", relations != "disjoint")


@batch_function(f"array<{GEOMETRY}>")
def h3_outlines(lists: pa.Array) -> pa.Array:
    """The outline of each cell in an array."""
    offsets = pa.array(
        counts_to_offsets(to_numpy(lists.value_lengths(), 0)), pa.int32()
    )
    return pa.ListArray.from_arrays(
        offsets, h3.h3_outline.kernel(lists.flatten()), mask=lists.is_null()
    )
