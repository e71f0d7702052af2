"""Point buffers, approximated by regular polygons with a vertex due east and slightly smaller than the true circle."""

from __future__ import annotations

import math

from geoloom.functions.formula import formula, let
from geoloom.functions.geometry import POINT, POLYGON, from_fields, from_parts, vertex

BUFFER_EDGES = 32

# WGS84 spheroid parameters.
EQUATORIAL_RADIUS_M = 6378137.0
FLATTENING = 1 / 298.257223563

_ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)
_ANGLE_STEP = 2 * math.pi / BUFFER_EDGES
_UNIT_CIRCLE_VERTICES = [
    (math.cos(k * _ANGLE_STEP), math.sin(k * _ANGLE_STEP))
    for k in (*range(BUFFER_EDGES), 0)
]


@formula
def regular_polygon(x: str, y: str, radius: str) -> str:
    """Build a regular polygon centred on (x, y) with circumradius `radius`."""
    vertices = (
        vertex.sql(f"{x} + {radius} * {dx}D", f"{y} + {radius} * {dy}D")
        for dx, dy in _UNIT_CIRCLE_VERTICES
    )
    bounds = f"{x} - {radius}", f"{y} - {radius}", f"{x} + {radius}", f"{y} + {radius}"
    return from_fields.sql(
        *bounds, POLYGON, f"array(array(array({', '.join(vertices)})))"
    )


@formula
def buffer(g: str, radius: str) -> str:
    """Return the planar buffer of a point, with `radius` in the same units as its coordinates."""
    return _point_buffer_sql(
        g, radius, regular_polygon.sql(f"{g}.xmin", f"{g}.ymin", radius)
    )


@formula
def spheroid_buffer(g: str, metres: str) -> str:
    """Return the buffer of a longitude/latitude point, with vertices `metres` away on the WGS84 spheroid.

    Vertices are computed on the sphere tangent to the spheroid along the point's parallel, then their latitudes are
    corrected for meridional curvature. The error is about 1 mm at a 1 km radius and grows quadratically with the
    radius. Longitudes are not wrapped.
    """
    latitude = f"radians({g}.ymin)"
    arc = f"{metres} / {_prime_vertical_radius(latitude)}"
    shared_terms = f"""named_struct('sin', sin({latitude}), 'cos', cos({latitude}),
        'sin_arc', sin({arc}), 'cos_arc', cos({arc}), 'stretch', {_curvature_radius_ratio(latitude)})"""
    delta_lon = "atan2(_to.x * _at.sin_arc, _at.cos * _at.cos_arc - _at.sin * _at.sin_arc * _to.y)"
    delta_lat = f"(asin(_at.sin * _at.cos_arc + _at.cos * _at.sin_arc * _to.y) - {latitude}) * _at.stretch"
    vertex_sql = vertex.sql(
        f"{g}.xmin + degrees({delta_lon})", f"{g}.ymin + degrees({delta_lat})"
    )
    directions = ", ".join(
        vertex.sql(*direction) for direction in _UNIT_CIRCLE_VERTICES
    )
    parts = let(
        "_at",
        shared_terms,
        f"array(array(transform(array({directions}), _to -> {vertex_sql})))",
    )
    return _point_buffer_sql(
        g, metres, let("_parts", parts, from_parts.sql(POLYGON, "_parts"))
    )


@formula
def in_spheroid_buffer(
    centre_x: str, centre_y: str, metres: str, x: str, y: str
) -> str:
    """Check whether (x, y) is inside or on the centre's `spheroid_buffer`, using only distance and bearing."""
    lat1 = f"radians({centre_y})"
    delta_lon = f"radians({x} - {centre_x})"
    lat2 = f"{lat1} + radians({y} - {centre_y}) / {_curvature_radius_ratio(lat1)}"
    east = f"cos({lat2}) * sin({delta_lon})"
    north = f"cos({lat1}) * sin({lat2}) - sin({lat1}) * cos({lat2}) * cos({delta_lon})"
    normal_distance = f"hypot({east}, {north}) * cos(pmod(atan2({north}, {east}), {_ANGLE_STEP}D) - {_ANGLE_STEP / 2}D)"
    return f"{normal_distance} <= sin({metres} / {_prime_vertical_radius(lat1)}) * {math.cos(_ANGLE_STEP / 2)}D"


def _point_buffer_sql(g: str, radius: str, polygon: str) -> str:
    empty_polygon = from_fields.sql("NULL", "NULL", "NULL", "NULL", POLYGON, "array()")
    return f"""CASE WHEN {g}.kind != {POINT} THEN raise_error('Only points can be buffered')
        WHEN {g} IS NULL OR {radius} IS NULL THEN NULL
        WHEN {g}.xmin IS NULL OR {radius} <= 0 THEN {empty_polygon} ELSE {polygon} END"""


def _prime_vertical_radius(latitude: str) -> str:
    """Return SQL for the spheroid's prime vertical (east-west) radius of curvature in metres."""
    return f"({EQUATORIAL_RADIUS_M}D / sqrt(1 - {_ECCENTRICITY_SQUARED}D * pow(sin({latitude}), 2)))"


def _curvature_radius_ratio(latitude: str) -> str:
    """Return SQL for the ratio of the prime vertical to the meridional (north-south) radius of curvature."""
    return f"((1 - {_ECCENTRICITY_SQUARED}D * pow(sin({latitude}), 2)) / {1 - _ECCENTRICITY_SQUARED}D)"
