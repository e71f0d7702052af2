"""Clipping lines to polygons."""

from __future__ import annotations

from geoloom.functions.formula import formula, let
from geoloom.functions.geometry import (
    MULTILINESTRING,
    get_bounds_columns,
    dimension,
    edges,
    from_parts,
    vertex,
)
from geoloom.functions.predicates import ON_BOUNDARY, edge_bbox_intersects, locate


@formula
def clip_line(line: str, area: str) -> str:
    """Clip a line to a polygon, returning a MultiLineString of segments. Other geometry types raise an error.

    Each edge is split where it intersects the boundary. A segment is kept if its midpoint is inside the polygon or
    on its boundary.
    """

    def cross_product(x: str, y: str, edge: str) -> str:
        return f"({x}) * ({edge}.y2 - {edge}.y1) - ({y}) * ({edge}.x2 - {edge}.x1)"

    def interpolate(fraction: str) -> list[str]:
        return [
            f"IF({fraction} = 1, _own.{axis}2, _own.{axis}1 + {fraction} * (_own.{axis}2 - _own.{axis}1))"
            for axis in "xy"
        ]

    determinant = cross_product("_own.x2 - _own.x1", "_own.y2 - _own.y1", "_side")
    line_fraction, boundary_fraction = (
        f"try_divide({cross_product('_side.x1 - _own.x1', '_side.y1 - _own.y1', other)}, {determinant})"
        for other in ("_side", "_own")
    )
    crossings = f"transform(_outline, _side -> IF(abs({boundary_fraction} - 0.5D) <= 0.5D + 1e-9, {line_fraction}, NULL))"
    splits = f"sort_array(array_distinct(filter({crossings}, _cut -> _cut > 0 AND _cut < 1)))"
    midpoint = vertex.sql(*interpolate("((_start + _end) / 2)"))
    is_covered = let(
        "_middle",
        midpoint,
        f"{locate.sql('_outline', '_middle.x', '_middle.y')} >= {ON_BOUNDARY}",
    )
    segment = f"array(array({vertex.sql(*interpolate('_start'))}, {vertex.sql(*interpolate('_end'))}))"
    segments = f"zip_with(array(0D) || _cuts, _cuts || array(1D), (_start, _end) -> IF({is_covered}, {segment}, NULL))"
    candidate_edges = f"filter({edges.sql(line)}, _own -> {edge_bbox_intersects('_own', *get_bounds_columns(area))})"
    parts = let(
        "_outline",
        edges.sql(area),
        f"flatten(transform({candidate_edges}, _own -> {let('_cuts', splits, segments)}))",
    )
    clipped = let(
        "_parts",
        f"filter({parts}, _piece -> _piece IS NOT NULL)",
        from_parts.sql(MULTILINESTRING, "_parts"),
    )
    return f"""CASE WHEN {line}.kind IS NULL OR {area}.kind IS NULL THEN NULL
        WHEN {dimension.sql(line)} = 1 AND {dimension.sql(area)} = 2 THEN {clipped}
        ELSE raise_error('Only a line can be cut, and only by an area') END"""
