"""The geometry column type, its constructors and its accessors.

A geometry is a plain struct, so Catalyst can prune its fields and push bounding box filters down to a Parquet scan:

* `xmin, ymin, xmax, ymax`: the bounding box, null if empty. A point stores its coordinates here and has no parts.
* `kind`: the WKB type code, 1 to 6.
* `parts`: a list of members, each a list of rings, each a list of `(x, y)` vertices. A line is stored as one ring;
  a polygon's rings are closed, with the exterior ring first.
"""

from __future__ import annotations

from typing import NamedTuple

from geoloom.functions.formula import formula, let, struct_type, typed_struct

POINT, LINESTRING, POLYGON, MULTIPOINT, MULTILINESTRING, MULTIPOLYGON = range(1, 7)

# OGC Simple Features type names, ordered by WKB type code.
KIND_NAMES = (
    "Point",
    "LineString",
    "Polygon",
    "MultiPoint",
    "MultiLineString",
    "MultiPolygon",
)

BOUNDS = ("xmin", "ymin", "xmax", "ymax")
PARTS_TYPE = "array<array<array<struct<x:double,y:double>>>>"
_FIELDS = {**dict.fromkeys(BOUNDS, "double"), "kind": "tinyint", "parts": PARTS_TYPE}
GEOMETRY = struct_type(_FIELDS)


class Box(NamedTuple):
    """An axis-aligned bounding box with constant coordinates."""

    xmin: float
    ymin: float
    xmax: float
    ymax: float


WORLD_BOUNDS = Box(-180.0, -90.0, 180.0, 90.0)


@formula
def is_position(longitude: str, latitude: str) -> str:
    """Check whether the coordinates are in range. Never true for null, or for NaN (Spark sorts it above any number)."""
    return f"{longitude} >= -180 AND {longitude} <= 180 AND {latitude} >= -90 AND {latitude} <= 90"


@formula
def vertex(x: str, y: str) -> str:
    """Build the `(x, y)` struct for a ring vertex."""
    return f"named_struct('x', double({x}), 'y', double({y}))"


@formula
def from_fields(
    xmin: str, ymin: str, xmax: str, ymax: str, kind: str, parts: str
) -> str:
    """Build a geometry with precomputed bounds."""
    return typed_struct(_FIELDS, (xmin, ymin, xmax, ymax, kind, parts))


@formula
def from_parts(kind: str, parts: str) -> str:
    """Build a geometry from its type code and parts, computing its bounds."""
    xs, ys = (f"flatten(flatten({parts})).{axis}" for axis in "xy")
    bounds = (
        f"array_min({xs})",
        f"array_min({ys})",
        f"array_max({xs})",
        f"array_max({ys})",
    )
    return f"IF({parts} IS NULL, NULL, {from_fields.sql(*bounds, kind, f'IF({kind} = {POINT}, array(), {parts})')})"


@formula
def known_point(x: str, y: str) -> str:
    """Build a point from non-null coordinates. Skipping the null check lets Catalyst constant-fold `kind`."""
    return from_fields.sql(x, y, x, y, POINT, "array()")


@formula
def point(x: str, y: str) -> str:
    """Return the point (x, y), or null if either coordinate is null."""
    return f"IF({x} IS NULL OR {y} IS NULL, NULL, {known_point.sql(x, y)})"


@formula
def rectangle(xmin: str, ymin: str, xmax: str, ymax: str) -> str:
    """Build a rectangular polygon from the given bounds."""
    corners = (xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax), (xmin, ymin)
    ring = ", ".join(vertex.sql(*corner) for corner in corners)
    polygon = from_fields.sql(
        xmin, ymin, xmax, ymax, POLYGON, f"array(array(array({ring})))"
    )
    return f"IF({xmin} IS NULL OR {ymin} IS NULL OR {xmax} IS NULL OR {ymax} IS NULL, NULL, {polygon})"


@formula
def segment(x1: str, y1: str, x2: str, y2: str) -> str:
    """Build the line segment from (x1, y1) to (x2, y2)."""
    bounds = (
        f"least({x1}, {x2})",
        f"least({y1}, {y2})",
        f"greatest({x1}, {x2})",
        f"greatest({y1}, {y2})",
    )
    return from_fields.sql(
        *bounds,
        LINESTRING,
        f"array(array(array({vertex.sql(x1, y1)}, {vertex.sql(x2, y2)})))",
    )


@formula
def make_line(geometries: str) -> str:
    """Build a LineString from the vertices of an array of geometries, in order; null if fewer than two vertices."""
    path = f"flatten(transform(array_compact({geometries}), _stop -> {vertices.sql('_stop')}))"
    return let(
        "_path",
        path,
        f"IF(size(_path) < 2, NULL, {from_parts.sql(LINESTRING, 'array(array(_path))')})",
    )


@formula
def kind_name(g: str) -> str:
    """Return the geometry type name: 'Point', 'LineString', 'Polygon' or one of their 'Multi' variants."""
    return f"elt({g}.kind, {', '.join(map(repr, KIND_NAMES))})"


@formula
def dimension(g: str) -> str:
    """Return the topological dimension: 0 for points, 1 for lines and 2 for polygons."""
    return f"({g}.kind - 1) % 3"


@formula
def is_polygonal(g: str) -> str:
    """Check whether the geometry is a polygon or multipolygon."""
    return f"{g}.kind = {POLYGON} OR {g}.kind = {MULTIPOLYGON}"


@formula
def has_vertices(g: str) -> str:
    """Check whether the geometry is neither null nor empty."""
    return f"{g}.xmin IS NOT NULL"


@formula
def members(g: str) -> str:
    """Return `parts`, expanding a point into one member with a single vertex."""
    return f"""CASE WHEN {g}.kind != {POINT} THEN {g}.parts
        WHEN {g}.xmin IS NOT NULL THEN array(array(array({vertex.sql(f"{g}.xmin", f"{g}.ymin")})))
        WHEN {g}.kind = {POINT} THEN CAST(array() AS {PARTS_TYPE}) END"""


@formula
def rings(g: str) -> str:
    """Return the rings of all members, each as an array of vertices."""
    return f"flatten({members.sql(g)})"


@formula
def vertices(g: str) -> str:
    """Return all vertices in order, including ring-closing vertices."""
    return f"flatten({rings.sql(g)})"


@formula
def num_vertices(g: str) -> str:
    """Return the number of vertices, including ring-closing vertices."""
    return f"array_size({vertices.sql(g)})"


@formula
def ring_edges(ring: str) -> str:
    """Return a ring's edges as `(x1, y1, x2, y2)` structs. A single-vertex ring produces one zero-length edge."""
    num_edges = f"greatest(size({ring}) - 1, 1)"
    return f"""zip_with(slice({ring}, 1, {num_edges}), slice({ring}, -{num_edges}, {num_edges}),
        (_from, _to) -> named_struct('x1', _from.x, 'y1', _from.y, 'x2', _to.x, 'y2', _to.y))"""


@formula
def edges(g: str) -> str:
    """Return the edges of all rings."""
    return f"flatten(transform({rings.sql(g)}, _ring -> {ring_edges.sql('_ring')}))"


def get_bounds_columns(geometry: str) -> list[str]:
    """Return the four bounding box field paths of a geometry column, for use in `select`."""
    return [f"{geometry}.{bound}" for bound in BOUNDS]
