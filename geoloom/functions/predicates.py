"""The spatial tests that run natively: bounds, point in polygon, and intersects for every kind.

All are planar and exact, with no snapping distance. They give null for a null geometry and false for an empty one.
The tests that tell interiors from boundaries of lines and polygons are in `geoloom.functions.topology`.
"""

from __future__ import annotations

from collections.abc import Sequence

from geoloom.functions.arrays import DETERMINANT_ERROR_BOUND
from geoloom.functions.formula import formula, let
from geoloom.functions.geometry import POINT, edges, is_polygonal, rings

OUTSIDE, ON_BOUNDARY, INSIDE = -1, 0, 1


@formula
def bounds_meet(a: str, b: str) -> str:
    """Whether the closed bounding boxes of two geometries share a point."""
    return meets_box.sql(a, f"{b}.xmin", f"{b}.ymin", f"{b}.xmax", f"{b}.ymax")


@formula
def meets_box(g: str, xmin: str, ymin: str, xmax: str, ymax: str) -> str:
    """Whether the bounds of `g` meet a closed rectangle. A Parquet scan can skip data by this test."""
    return f"{g}.xmin <= {xmax} AND {g}.xmax >= {xmin} AND {g}.ymin <= {ymax} AND {g}.ymax >= {ymin}"


@formula
def inside_box(g: str, xmin: str, ymin: str, xmax: str, ymax: str) -> str:
    """Whether all of `g` is strictly inside a rectangle. A Parquet scan can skip data by this test."""
    return f"{g}.xmin > {xmin} AND {g}.xmax < {xmax} AND {g}.ymin > {ymin} AND {g}.ymax < {ymax}"


@formula
def side_of(edge: str, x: str, y: str) -> str:
    """1 if (x, y) lies left of the directed edge, -1 if right, and 0 on its line.

    Doubles decide unless their rounding could have changed the sign; then the determinant is worked out exactly.
    """
    x1, y1, x2, y2 = (f"{edge}.{name}" for name in ("x1", "y1", "x2", "y2"))
    left = f"({x2} - {x1}) * ({y} - {y1})"
    right = f"({y2} - {y1}) * ({x} - {x1})"
    is_sure = f"abs({left} - {right}) >= {3 * DETERMINANT_ERROR_BOUND}D * abs({left}) OR ({x} = {x2} AND {y} = {y2})"
    exact = _leading_term_of_dot_product(
        (x1, f"-{x2}", x2, f"-{x}", x, f"-{x1}"), (y2, y1, y, y2, y1, y)
    )
    return f"sign(IF({is_sure}, {left} - {right}, {exact}))"


@formula
def locate(outline: str, x: str, y: str) -> str:
    """INSIDE, ON_BOUNDARY or OUTSIDE, by how many edges of `outline` a ray going east from (x, y) crosses."""
    falls = f"IF(_e.y1 > {y}, -1, 1)"
    rises = f"IF(_e.y2 > {y}, -1, 1)"
    in_line = f"IF(_e.x1 <= {x} OR _e.x2 <= {x}, {ON_BOUNDARY}, 1)"
    return f"""aggregate({outline}, {OUTSIDE}, (_place, _e) -> IF(
        (_e.y1 > {y} AND _e.y2 > {y}) OR (_e.y1 < {y} AND _e.y2 < {y}) OR (_e.x1 < {x} AND _e.x2 < {x}), _place,
        _place * array({falls}, {in_line}, {rises})[int({side_of.sql("_e", x, y)}) + 1]))"""


@formula
def edges_meet(a: str, b: str) -> str:
    """Whether two edges share a point. Either may have no length."""
    box = (
        f"least({b}.x1, {b}.x2)",
        f"least({b}.y1, {b}.y2)",
        f"greatest({b}.x1, {b}.x2)",
        f"greatest({b}.y1, {b}.y2)",
    )
    return (
        f"{edge_bbox_intersects(a, *box)} AND {_straddles(a, b)} AND {_straddles(b, a)}"
    )


@formula
def outline_meets(outline: str, is_filled: str, g: str) -> str:
    """Whether `g` meets an array of edges or, if `is_filled`, the area that they enclose.

    Unless two edges meet, one shape can only share points with the other by having a whole ring inside it.
    """
    starts_inside = f"exists({rings.sql(g)}, _start -> {locate.sql(outline, '_start[0].x', '_start[0].y')} >= 0)"
    near = f"filter({outline}, _a -> {edge_bbox_intersects('_a', f'{g}.xmin', f'{g}.ymin', f'{g}.xmax', f'{g}.ymax')})"
    reached = f"""exists(_near, _a -> exists(_own, _b -> {edges_meet.sql("_a", "_b")})
        OR ({is_polygonal.sql(g)} AND {locate.sql("_own", "_a.x1", "_a.y1")} >= 0))"""
    any_reached = let(
        "_near", near, f"size(_near) > 0 AND {let('_own', edges.sql(g), reached)}"
    )
    return f"({is_filled} AND {starts_inside}) OR {any_reached}"


@formula
def intersects(a: str, b: str) -> str:
    """Whether two geometries share at least one point."""
    return with_bbox_prefilter(
        a,
        b,
        let(
            "_outline",
            edges.sql(a),
            outline_meets.sql("_outline", is_polygonal.sql(a), b),
        ),
    )


@formula
def contains_point(polygon: str, g: str) -> str:
    """Whether `g` is a point strictly inside a polygon: not on a border, nor in a hole."""
    inside = f"{locate.sql(edges.sql(polygon), f'{g}.xmin', f'{g}.ymin')} = {INSIDE}"
    return with_bbox_prefilter(
        polygon, g, f"{g}.kind = {POINT} AND {is_polygonal.sql(polygon)} AND {inside}"
    )


@formula
def in_interior(shape: str, x: str, y: str) -> str:
    """Whether (x, y) is in the interior of a shape. Where an even number of lines end, they run on into each other."""
    ends_here = " + ".join(
        f"int({end}.x = {x} AND {end}.y = {y})"
        for end in ("_ring[0]", "element_at(_ring, -1)")
    )
    return f"""{locate.sql(edges.sql(shape), x, y)} = IF({is_polygonal.sql(shape)}, {INSIDE}, {ON_BOUNDARY})
        AND aggregate({rings.sql(shape)}, 0, (_ends, _ring) -> _ends + {ends_here}) % 2 = 0"""


@formula
def point_within(g: str, polygon: str) -> str:
    """`contains_point` with the arguments swapped."""
    return contains_point.sql(polygon, g)


def with_bbox_prefilter(a: str, b: str, test: str) -> str:
    """SQL for a predicate that begins with plain comparisons of bounds, which a Parquet scan can skip data by."""
    return f"""{bounds_meet.sql(a, b)} AND CASE WHEN {a}.xmin IS NOT NULL AND {b}.xmin IS NOT NULL THEN {test}
        WHEN {a}.kind IS NOT NULL AND {b}.kind IS NOT NULL THEN false END"""


def edge_bbox_intersects(e: str, xmin: str, ymin: str, xmax: str, ymax: str) -> str:
    """SQL for whether the bounds of an edge meet a closed rectangle."""
    return f"""({e}.x1 <= {xmax} OR {e}.x2 <= {xmax}) AND ({e}.x1 >= {xmin} OR {e}.x2 >= {xmin})
        AND ({e}.y1 <= {ymax} OR {e}.y2 <= {ymax}) AND ({e}.y1 >= {ymin} OR {e}.y2 >= {ymin})"""


def _straddles(edge: str, line: str) -> str:
    """Whether the ends of `edge` are not both on one side of `line`."""
    start, end = (side_of.sql(line, f"{edge}.x{end}", f"{edge}.y{end}") for end in "12")
    return f"{start} * {end} <= 0"


def _leading_term_of_dot_product(a: Sequence[str], b: Sequence[str]) -> str:
    """SQL for a double with the exact sign of a dot product (Shewchuk, 1997).

    Each factor is split into halves whose products need no rounding. These are added into an *expansion*: doubles of
    rising size that do not overlap, and whose sum is exact.
    """
    high = f"({2**27 + 1}D * _v - ({2**27 + 1}D * _v - _v))"
    a, b = (
        f"transform(array({', '.join(map(str, factors))}), _v -> array({high}, _v - {high}))"
        for factors in (a, b)
    )
    products = f"zip_with({a}, {b}, (_p, _q) -> array(_p[0] * _q[0], _p[0] * _q[1], _p[1] * _q[0], _p[1] * _q[1]))"
    total = "(_sums[0] + _part)"
    rounded = "(_sums[0] + _part - _sums[0])"
    error = f"(_sums[0] - ({total} - {rounded})) + (_part - {rounded})"
    grown = f"""aggregate(_expansion, array(_term),
        (_sums, _part) -> array({total}) || slice(_sums, 2, size(_sums)) || array({error}),
        _sums -> filter(slice(_sums, 2, size(_sums)) || array(_sums[0]), _part -> _part != 0))"""
    return f"""aggregate(flatten({products}), CAST(array() AS array<double>), (_expansion, _term) -> {grown},
        _expansion -> coalesce(try_element_at(_expansion, -1), 0D))"""
