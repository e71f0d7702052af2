"""Flat NumPy representation of a batch of geometries, for the few operations that run in Python workers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from geoloom.functions.geometry import BOUNDS, POINT

# Number of pairs to expand at a time; small enough for the arrays to fit in the CPU cache.
_MAX_PAIRS_PER_CHUNK = 1 << 17

# Relative error bound for a 2x2 determinant in double precision (Shewchuk, 1997).
DETERMINANT_ERROR_BOUND = 4e-16


@dataclass(frozen=True)
class GeometryArray:
    """Geometries stored in flat arrays. `kind` is 0 for null; a point has one member, one ring and one vertex."""

    kind: np.ndarray
    members_per_shape: np.ndarray
    rings_per_member: np.ndarray
    vertices_per_ring: np.ndarray
    x: np.ndarray
    y: np.ndarray

    @classmethod
    def of_rings(
        cls, kind: np.ndarray, sizes: np.ndarray, x: np.ndarray, y: np.ndarray
    ) -> GeometryArray:
        """Build single-ring geometries. A size of 0 produces an empty geometry."""
        non_empty = sizes > 0
        return cls(
            kind,
            non_empty.astype(np.int64),
            np.ones(non_empty.sum(), np.int64),
            sizes[non_empty],
            x,
            y,
        )

    @classmethod
    def from_arrow(cls, geometries: pa.StructArray) -> GeometryArray:
        xmin, ymin, _, _, kind, parts = geometries.flatten()
        members = parts.flatten()
        rings = members.flatten()
        counts = [
            to_numpy(level.value_lengths(), 0).astype(np.int64)
            for level in (parts, members, rings)
        ]
        x, y = (to_numpy(axis, np.nan) for axis in rings.flatten().flatten())
        kind = to_numpy(kind, 0)
        xmin = to_numpy(xmin, np.nan)
        ymin = to_numpy(ymin, np.nan)

        point_idx = np.flatnonzero((kind == POINT) & ~np.isnan(xmin))
        member_idx = counts_to_offsets(counts[0])[point_idx]
        ring_idx = counts_to_offsets(counts[1])[member_idx]
        vertex_idx = counts_to_offsets(counts[2])[ring_idx]
        counts[0][point_idx] = 1
        x = np.insert(x, vertex_idx, xmin[point_idx])
        y = np.insert(y, vertex_idx, ymin[point_idx])
        return cls(
            kind,
            counts[0],
            np.insert(counts[1], member_idx, 1),
            np.insert(counts[2], ring_idx, 1),
            x,
            y,
        )

    def to_arrow(self) -> pa.StructArray:
        parts = pa.StructArray.from_arrays(
            [pa.array(self.x), pa.array(self.y)], ["x", "y"]
        )
        for counts in (
            self.vertices_per_ring,
            self.rings_per_member,
            self.members_per_shape,
        ):
            parts = pa.ListArray.from_arrays(
                pa.array(counts_to_offsets(counts), pa.int32()), parts
            )
        if (self.kind == POINT).any():
            padded_parts = pa.concat_arrays([parts, pa.array([[]], parts.type)])
            parts = padded_parts.take(
                np.where(self.kind == POINT, len(parts), np.arange(len(parts)))
            )
        fields = [
            *(pa.array(bound, from_pandas=True) for bound in self.bounds()),
            pa.array(self.kind, pa.int8()),
        ]
        return pa.StructArray.from_arrays(
            [*fields, parts], [*BOUNDS, "kind", "parts"], mask=pa.array(self.kind == 0)
        )

    def vertex_offsets(self) -> np.ndarray:
        """Return the start offset of each geometry's vertices, followed by the total vertex count."""
        return counts_to_offsets(self.vertices_per_ring)[
            counts_to_offsets(self.rings_per_member)[
                counts_to_offsets(self.members_per_shape)
            ]
        ]

    def bounds(self) -> np.ndarray:
        """Return a (4, n) array of xmin, ymin, xmax and ymax, with NaN for geometries that have no vertices."""
        offsets = self.vertex_offsets()
        non_empty = np.diff(offsets) > 0
        bounds = np.full((4, len(self.kind)), np.nan)
        starts = offsets[:-1][non_empty]
        axes = self.x, self.y
        bounds[:, non_empty] = [
            ufunc.reduceat(axis, starts)
            for ufunc in (np.minimum, np.maximum)
            for axis in axes
        ]
        return bounds

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each edge's geometry index and a (4, n) array of x1, y1, x2 and y2.

        A single-vertex ring produces a zero-length edge.
        """
        sizes = self.vertices_per_ring
        ring_idx, edge_idx = expand_counts(sizes - (sizes > 1))
        start = counts_to_offsets(sizes)[ring_idx] + edge_idx
        end = start + (sizes[ring_idx] > 1)
        ring_to_geometry = np.repeat(
            expand_counts(self.members_per_shape)[0], self.rings_per_member
        )
        return ring_to_geometry[ring_idx], np.stack(
            [self.x[start], self.y[start], self.x[end], self.y[end]]
        )


def edges_from_arrow(edge_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert lists of `(x1, y1, x2, y2)` structs to the format returned by `GeometryArray.edges`."""
    geometry_idx, _ = expand_counts(to_numpy(edge_lists.value_lengths(), 0))
    return geometry_idx, np.stack(
        [to_numpy(coords, np.nan) for coords in edge_lists.flatten().flatten()]
    )


def to_numpy(values: pa.Array, fill_value: float) -> np.ndarray:
    """Convert a numeric Arrow array to NumPy, filling nulls. Values are cast to float64 if `fill_value` is a float."""
    typed_values = (
        values.cast(pa.float64()) if isinstance(fill_value, float) else values
    )
    return pc.fill_null(typed_values, fill_value).to_numpy(zero_copy_only=False)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_idx = np.repeat(np.arange(len(counts)), counts)
    return run_idx, np.arange(len(run_idx)) - counts_to_offsets(counts)[run_idx]


def expand_ranges(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges, returning the range index and the value of every element."""
    range_idx, offset = expand_counts(np.maximum(stop - start, 0))
    return range_idx, start[range_idx] + offset


def iter_matching_indices(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of index pairs (i, j) where `left[i] == right[j]`.

    `right` must be sorted. Always yields at least one chunk, which may be empty.
    """
    first_match = np.searchsorted(right, left, "left")
    counts = np.searchsorted(right, left, "right") - first_match
    split_points = (
        np.flatnonzero(np.diff(counts_to_offsets(counts)[:-1] // _MAX_PAIRS_PER_CHUNK))
        + 1
    )
    for rows in np.split(np.arange(len(left)), split_points):
        run_idx, offset = expand_counts(counts[rows])
        yield rows[run_idx], first_match[rows][run_idx] + offset


def unaligned_view(buffer, dtype: str) -> np.ndarray:
    """Return a view in which element i is the `dtype` value starting at byte i of `buffer`."""
    return np.ndarray(
        (max(len(buffer) - np.dtype(dtype).itemsize + 1, 0),),
        dtype,
        buffer,
        strides=(1,),
    )


def interpolate_edge_x(x1, y1, x2, y2, y) -> np.ndarray:
    """Return the approximate x coordinate of an edge at `y`, clamped to the nearer endpoint if `y` is out of range."""
    return x1 + (x2 - x1) * np.clip((y - y1) / np.where(y1 == y2, 1, y2 - y1), 0, 1)


def orientation(x1, y1, x2, y2, x, y) -> np.ndarray:
    """Return the exact orientation of (x, y) to the line from (x1, y1) to (x2, y2): 1 left, -1 right, 0 collinear."""
    left = (x2 - x1) * (y - y1)
    right = (y2 - y1) * (x - x1)
    sign = np.sign(left - right).astype(np.int8)
    needs_exact = (
        np.abs(left - right) < DETERMINANT_ERROR_BOUND * (np.abs(left) + np.abs(right))
    ) & ((x != x2) | (y != y2))
    for row in np.flatnonzero(needs_exact):
        ax, ay, bx, by, px, py = (
            Fraction(coords[row]) for coords in (x1, y1, x2, y2, x, y)
        )
        determinant = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
        sign[row] = (determinant > 0) - (determinant < 0)
    return sign
