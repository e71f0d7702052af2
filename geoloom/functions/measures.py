"""Planar area, length and centroid, in the units of the coordinates."""

from __future__ import annotations

from geoloom.functions.formula import formula, let
from geoloom.functions.geometry import (
    POINT,
    edges,
    is_polygonal,
    known_point,
    ring_edges,
    vertices,
)


@formula
def edge_length(edge: str) -> str:
    """Return the length of an edge."""
    return f"hypot({edge}.x2 - {edge}.x1, {edge}.y2 - {edge}.y1)"


@formula
def length(g: str) -> str:
    """Return the length of a line or the perimeter of a polygon."""
    return f"aggregate({edges.sql(g)}, 0D, (_sum, _edge) -> _sum + {edge_length.sql('_edge')})"


@formula
def signed_ring_area(ring: str) -> str:
    """Return the signed area of a closed ring, negative if it is clockwise."""
    triangle_area = _signed_triangle_area("_edge", f"{ring}[0].x", f"{ring}[0].y")
    return f"aggregate({ring_edges.sql(ring)}, 0D, (_sum, _edge) -> _sum + {triangle_area})"


@formula
def area(g: str) -> str:
    """Return the area of the shells minus the holes, or 0 for points and lines."""
    ring_areas = _map_rings_sql(
        g, f"IF(_place = 0, 1, -1) * abs({signed_ring_area.sql('_ring')})"
    )
    return f"""CASE WHEN {is_polygonal.sql(g)} THEN aggregate({ring_areas}, 0D, (_sum, _area) -> _sum + _area)
        WHEN {g} IS NOT NULL THEN 0D END"""


@formula
def centroid(g: str) -> str:
    """Return the centroid, weighted by area for polygons and by length for lines, falling back to the vertex mean.

    Moments are relative to the bounding box corner to preserve precision for footprints only a few metres wide.
    """
    x0, y0 = f"{g}.xmin", f"{g}.ymin"
    endpoint_sums = (
        f"(_item.x1 - {x0}) + (_item.x2 - {x0})",
        f"(_item.y1 - {y0}) + (_item.y2 - {y0})",
    )

    def centroid_from_moments(moments: str, num_vertices: int) -> str:
        x = f"{x0} + _total.x / ({num_vertices} * _total.mass)"
        y = f"{y0} + _total.y / ({num_vertices} * _total.mass)"
        return let(
            "_total", moments, f"IF(_total.mass > 0, {known_point.sql(x, y)}, NULL)"
        )

    ring_moments = _moments(
        ring_edges.sql("_ring"),
        _signed_triangle_area("_item", x0, y0),
        "1",
        *endpoint_sums,
    )
    all_ring_moments = _map_rings_sql(
        g, f"named_struct('is_shell', _place = 0, 'sums', {ring_moments})"
    )
    ring_sign = "sign(_item.sums.mass) * IF(_item.is_shell, 1, -1)"
    area_moments = _moments(
        all_ring_moments, ring_sign, "_item.sums.mass", "_item.sums.x", "_item.sums.y"
    )
    length_moments = _moments(
        edges.sql(g), edge_length.sql("_item"), "1", *endpoint_sums
    )
    vertex_moments = _moments(
        vertices.sql(g), "1", "1", f"_item.x - {x0}", f"_item.y - {y0}"
    )
    return f"""CASE WHEN {g}.kind = {POINT} THEN {g} WHEN {g} IS NOT NULL THEN coalesce(
        IF({is_polygonal.sql(g)}, {centroid_from_moments(area_moments, 3)}, NULL), {centroid_from_moments(length_moments, 2)}, {centroid_from_moments(vertex_moments, 1)},
        {known_point.sql("NULL", "NULL")}) END"""


def _signed_triangle_area(edge: str, x: str, y: str) -> str:
    """Build SQL for the signed area of the triangle formed by an edge and the point (x, y)."""
    return f"(({edge}.x1 - {x}) * ({edge}.y2 - {y}) - ({edge}.x2 - {x}) * ({edge}.y1 - {y})) / 2"


def _map_rings_sql(g: str, expr: str) -> str:
    """Build a SQL array of `expr` for each `_ring`. `_place` is the ring's index within its part, 0 for a shell."""
    return f"flatten(transform({g}.parts, _member -> transform(_member, (_ring, _place) -> {expr})))"


def _moments(items: str, weight: str, mass: str, x: str, y: str) -> str:
    """Build SQL for the weighted sums of `mass`, `x` and `y` over each `_item` of an array."""
    return f"""aggregate({items}, named_struct('mass', 0D, 'x', 0D, 'y', 0D), (_sum, _item) -> named_struct(
        'mass', _sum.mass + ({weight}) * ({mass}),
        'x', _sum.x + ({weight}) * ({x}),
        'y', _sum.y + ({weight}) * ({y})))"""
