"""Topological predicates (contains, within, covers, etc.) with Simple Features semantics for all geometry types.

These predicates distinguish interiors from boundaries, which needs more iteration than Spark expressions handle well,
so the candidate pairs from a join are evaluated in batches with NumPy.

An outline can only move between the interior, boundary and exterior of the other geometry where the two intersect. It
is therefore enough to test *probes*: the start of each ring, each contact point, and the position an infinitesimal step
further along. A probe is encoded as an edge from its point towards its heading. Only input coordinates are compared, so
the result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from geoloom.functions.arrays import (
    GeometryArray,
    edges_from_arrow,
    iter_matching_indices,
    orientation,
)
from geoloom.functions.batched import geometry_function
from geoloom.functions.geometry import POLYGON
from geoloom.functions.predicates import INSIDE, ON_BOUNDARY, OUTSIDE
from geoloom.runtime.tasks import batch_function

# The values of `relation(a, b)` that satisfy each predicate.
PREDICATE_RELATIONS = {
    "equals": ("equals",),
    "contains": ("equals", "contains"),
    "within": ("equals", "within"),
    "covers": ("equals", "contains", "borders"),
    "overlaps": ("overlaps",),
    "crosses": ("crosses",),
    "touches": ("touches", "borders"),
}

_Edges = tuple[np.ndarray, np.ndarray]


def meets(a: Column | str, b: Column | str) -> Column:
    """Return whether the geometries intersect. Faster than `predicates.intersects` when neither is a point."""
    return relation(a, b) != "disjoint"


def equals(a: Column | str, b: Column | str) -> Column:
    """Return whether the geometries represent the same set of points."""
    return relation(a, b).isin(*PREDICATE_RELATIONS["equals"])


def contains(a: Column | str, b: Column | str) -> Column:
    """Return whether `a` covers `b` and their interiors intersect. For points, `contains_point` is faster."""
    return relation(a, b).isin(*PREDICATE_RELATIONS["contains"])


def within(a: Column | str, b: Column | str) -> Column:
    """Return whether `b` contains `a`."""
    return relation(a, b).isin(*PREDICATE_RELATIONS["within"])


def covers(a: Column | str, b: Column | str) -> Column:
    """Return whether no point of `b` is outside `a`."""
    return relation(a, b).isin(*PREDICATE_RELATIONS["covers"])


def overlaps(a: Column | str, b: Column | str) -> Column:
    """Return whether the geometries and their shared interior have the same dimension and neither covers the other."""
    return relation(a, b).isin(*PREDICATE_RELATIONS["overlaps"])


def crosses(a: Column | str, b: Column | str) -> Column:
    """Return whether the interiors intersect without overlapping and neither geometry covers the other."""
    return relation(a, b).isin(*PREDICATE_RELATIONS["crosses"])


def touches(a: Column | str, b: Column | str) -> Column:
    """Return whether the geometries share a point but their interiors are disjoint."""
    return relation(a, b).isin(*PREDICATE_RELATIONS["touches"])


@geometry_function("string")
def relation(first: pa.Array, second: pa.Array) -> pa.Array:
    """Return the topological relation of the first geometry to the second.

    The result is the first match among 'disjoint', 'borders' (`second` lies on the boundary of `first`), 'touches',
    'equals', 'contains', 'within', 'overlaps' and 'crosses', or null if either input is null.
    """
    a = GeometryArray.from_arrow(first)
    b = GeometryArray.from_arrow(second)
    return _relate(a.edges(), b.edges(), a.kind, b.kind)


@batch_function("string")
def outline_relation(outlines: pa.Array, geometries: pa.Array) -> pa.Array:
    """Compute `relation` for a polygon given as an unordered array of edges."""
    geoms = GeometryArray.from_arrow(geometries)
    return _relate(
        edges_from_arrow(outlines),
        geoms.edges(),
        np.full(len(outlines), POLYGON),
        geoms.kind,
    )


def _relate(a: _Edges, b: _Edges, kind_a: np.ndarray, kind_b: np.ndarray) -> pa.Array:
    dimension_a = (kind_a - 1) % 3
    dimension_b = (kind_b - 1) % 3
    crossing_pair_ids, contact_probes = _find_edge_intersections(
        _filter_edges_by_bbox(a, b, len(kind_a)),
        _filter_edges_by_bbox(b, a, len(kind_a)),
    )
    pair_ids, probes = _concat_edges(
        [*contact_probes, _chain_starts(a), _chain_starts(b)]
    )
    loc_a, east_in_a = _locate_probes(pair_ids, probes, a, dimension_a)
    loc_b, east_in_b = _locate_probes(pair_ids, probes, b, dimension_b)

    def any_per_pair(mask: np.ndarray) -> np.ndarray:
        return np.bincount(pair_ids[mask], minlength=len(kind_a)) > 0

    is_polygon_a = dimension_a[pair_ids] == 2
    is_polygon_b = dimension_b[pair_ids] == 2
    in_both = (loc_a != OUTSIDE) & (loc_b != OUTSIDE)
    shared_segment = in_both & (probes[:2] != probes[2:]).any(axis=0)
    shared_boundary = (
        shared_segment
        & is_polygon_a
        & is_polygon_b
        & (loc_a == ON_BOUNDARY)
        & (loc_b == ON_BOUNDARY)
    )
    opposite_sides = shared_boundary & (east_in_a != east_in_b)
    inside_polygon_a = is_polygon_a & (loc_a == INSIDE)
    inside_polygon_b = is_polygon_b & (loc_b == INSIDE)

    # An outline that properly crosses a polygon's boundary has points both inside and outside that polygon.
    has_crossing = np.bincount(crossing_pair_ids, minlength=len(kind_a)) > 0
    shared_interior = (
        inside_polygon_a
        | inside_polygon_b
        | (shared_boundary & ~opposite_sides)
        | ((loc_a == INSIDE) & (loc_b == INSIDE))
    )
    interiors_intersect = any_per_pair(shared_interior) | has_crossing
    a_extends_outside_b = any_per_pair(
        (loc_b == OUTSIDE) | inside_polygon_a | opposite_sides
    ) | (has_crossing & (dimension_b == 2))
    b_extends_outside_a = any_per_pair(
        (loc_a == OUTSIDE) | inside_polygon_b | opposite_sides
    ) | (has_crossing & (dimension_a == 2))
    a_extends_outside_b |= dimension_a > dimension_b
    b_extends_outside_a |= dimension_b > dimension_a
    dimensions_match = (dimension_a == dimension_b) & (
        (dimension_a != 1) | any_per_pair(shared_segment)
    )
    cases = {
        "disjoint": ~any_per_pair(in_both) & ~has_crossing,
        "borders": ~interiors_intersect & ~b_extends_outside_a,
        "touches": ~interiors_intersect,
        "equals": ~a_extends_outside_b & ~b_extends_outside_a,
        "contains": ~b_extends_outside_a,
        "within": ~a_extends_outside_b,
        "overlaps": dimensions_match,
        "crosses": ~dimensions_match,
    }
    first_match = pa.array(
        np.argmax(list(cases.values()), axis=0), mask=(kind_a == 0) | (kind_b == 0)
    )
    return pa.array(list(cases)).take(first_match)


def _concat_edges(edge_sets: list[_Edges]) -> _Edges:
    return np.concatenate([ids for ids, _ in edge_sets]), np.concatenate(
        [coords for _, coords in edge_sets], axis=1
    )


def _edge_bounds(coords: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [np.minimum(coords[:2], coords[2:]), np.maximum(coords[:2], coords[2:])]
    )


def _filter_edges_by_bbox(edges: _Edges, other_edges: _Edges, num_pairs: int) -> _Edges:
    """Keep the edges whose bounding box intersects that of the other geometry in their pair."""
    pair_ids, coords = edges
    bbox = _edge_bounds(coords)
    other_bbox = _edge_bounds(other_edges[1])
    is_candidate = np.ones(len(pair_ids), bool)
    for axis in (0, 1):
        low = np.full(num_pairs, np.inf)
        high = np.full(num_pairs, -np.inf)
        np.minimum.at(low, other_edges[0], other_bbox[axis])
        np.maximum.at(high, other_edges[0], other_bbox[axis + 2])
        is_candidate &= (bbox[axis] <= high[pair_ids]) & (
            bbox[axis + 2] >= low[pair_ids]
        )
    return pair_ids[is_candidate], coords[:, is_candidate]


def _chain_starts(edges: _Edges) -> _Edges:
    """Return the edges that start a chain, i.e. do not continue from a preceding edge of nonzero length."""
    pair_ids, coords = edges
    is_start = np.ones(len(pair_ids), bool)
    is_degenerate = (coords[:2] == coords[2:]).all(axis=0)
    is_start[1:] = (
        (pair_ids[1:] != pair_ids[:-1])
        | (coords[:2, 1:] != coords[2:, :-1]).any(axis=0)
        | is_degenerate[:-1]
    )
    return pair_ids[is_start], coords[:, is_start]


def _find_edge_intersections(a: _Edges, b: _Edges) -> tuple[np.ndarray, list[_Edges]]:
    """Return the ids of pairs whose outlines properly cross, and the probes at all other contact points."""
    bbox_a = _edge_bounds(a[1])
    bbox_b = _edge_bounds(b[1])
    candidates = []
    for i, j in iter_matching_indices(a[0], b[0]):
        for axis in (0, 1):
            overlap = (bbox_a[axis][i] <= bbox_b[axis + 2][j]) & (
                bbox_a[axis + 2][i] >= bbox_b[axis][j]
            )
            i, j = i[overlap], j[overlap]
        candidates.append((i, j))
    i, j = np.concatenate(candidates, axis=1)
    pair_ids = a[0][i]
    edge_a = a[1][:, i]
    edge_b = b[1][:, j]

    endpoint_tests = [
        (edge_a, edge_b[:2]),
        (edge_a, edge_b[2:]),
        (edge_b, edge_a[:2]),
        (edge_b, edge_a[2:]),
    ]
    sides = [orientation(*edge, *endpoint) for edge, endpoint in endpoint_tests]
    contacts = []
    for (edge, endpoint), side in zip(endpoint_tests, sides):
        bbox = _edge_bounds(edge)
        rows = np.flatnonzero(
            (side == 0) & ((bbox[:2] <= endpoint) & (endpoint <= bbox[2:])).all(axis=0)
        )
        contacts.append((rows, endpoint[:, rows]))
    rows, points = _concat_edges(contacts)

    # A crossing is not proper if a third edge ends exactly on it, e.g. where a hole touches its shell.
    crossings = np.flatnonzero((sides[0] * sides[1] < 0) & (sides[2] * sides[3] < 0))
    is_proper = np.ones(len(crossings), bool)
    for contact_idx, crossing_idx in iter_matching_indices(
        pair_ids[rows], pair_ids[crossings]
    ):
        point = points[:, contact_idx]
        row = crossings[crossing_idx]
        on_both = (orientation(*edge_a[:, row], *point) == 0) & (
            orientation(*edge_b[:, row], *point) == 0
        )
        is_proper[crossing_idx[on_both]] = False
        contacts.append((row[on_both], point[:, on_both]))
    rows, points = _concat_edges(contacts)

    headings = points, edge_a[2:, rows], edge_b[2:, rows]
    return pair_ids[crossings[is_proper]], [
        (pair_ids[rows], np.concatenate([points, heading])) for heading in headings
    ]


def _locate_probes(
    pair_ids: np.ndarray, probes: np.ndarray, edges: _Edges, dimension: np.ndarray
):
    """Return each probe's location in one geometry of its pair, and whether the polygon interior is just east of it."""
    on_edge_counts, crossing_counts, endpoint_counts = np.zeros(
        (3, len(pair_ids)), np.int64
    )
    _, min_y, _, max_y = _edge_bounds(edges[1])
    for i, j in iter_matching_indices(pair_ids, edges[0]):
        in_y_range = (min_y[j] <= probes[1][i]) & (probes[1][i] <= max_y[j])
        i, edge = i[in_y_range], edges[1][:, j[in_y_range]]
        point, heading = probes[:2, i], probes[2:, i]
        # Sign of each endpoint's offset from the probe, with ties broken by the probe's infinitesimal step.
        start, end = (
            np.sign(np.where(vertex != point, vertex - point, point - heading))
            for vertex in (edge[:2], edge[2:])
        )
        side = orientation(*edge, *point)
        side[side == 0] = orientation(*edge[:, side == 0], *heading[:, side == 0])
        np.add.at(on_edge_counts, i[(side == 0) & (start * end <= 0).all(axis=0)], 1)
        np.add.at(
            crossing_counts,
            i[((start[1] > 0) != (end[1] > 0)) & (side * (end[1] - start[1]) > 0)],
            1,
        )
        np.add.at(endpoint_counts, i[start.any(axis=0) != end.any(axis=0)], 1)

    is_enclosed = crossing_counts % 2 == 1
    polygon_loc = np.where(
        on_edge_counts > 0, ON_BOUNDARY, np.where(is_enclosed, INSIDE, OUTSIDE)
    )
    line_loc = np.where(
        on_edge_counts > 0,
        np.where(endpoint_counts % 2 == 1, ON_BOUNDARY, INSIDE),
        OUTSIDE,
    )
    return np.where(dimension[pair_ids] == 2, polygon_loc, line_loc), is_enclosed
