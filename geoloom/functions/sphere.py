"""Distances on a spherical Earth, for coordinates in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoloom.functions.formula import formula
from geoloom.functions.geometry import edges

EARTH_RADIUS_M = 6371008.8


@formula
def great_circle_m(x1: str, y1: str, x2: str, y2: str) -> str:
    """Return the great-circle distance between two points in metres, using the haversine formula."""
    haversine = f"""pow(sin(radians({y2} - {y1}) / 2), 2)
        + cos(radians({y1})) * cos(radians({y2})) * pow(sin(radians({x2} - {x1}) / 2), 2)"""
    return f"IF({x1} + {y1} + {x2} + {y2} IS NULL, NULL, {2 * EARTH_RADIUS_M}D * asin(least(sqrt({haversine}), 1D)))"


@formula
def length_m(g: str) -> str:
    """Return the length of a line in metres, treating each edge as a great-circle arc."""
    edge_length = great_circle_m.sql("_edge.x1", "_edge.y1", "_edge.x2", "_edge.y2")
    return f"aggregate({edges.sql(g)}, 0D, (_sum, _edge) -> _sum + {edge_length})"


@formula
def unit_vector(x: str, y: str) -> str:
    """Convert a point to a unit vector `(u, v, w)`, so the poles and antimeridian need no special handling."""
    return f"""named_struct(
        'u', cos(radians({y})) * cos(radians({x})),
        'v', cos(radians({y})) * sin(radians({x})),
        'w', sin(radians({y})))"""


@formula
def squared_chord(a: str, b: str) -> str:
    """Return the squared Euclidean distance between two vectors. It has the same ordering as great-circle distance."""
    return " + ".join(
        f"({a}.{axis} - {b}.{axis}) * ({a}.{axis} - {b}.{axis})" for axis in "uvw"
    )


def cube_of(x: str, y: str, metres: float, halvings: int = 0) -> Column:
    """Return the key of the 3D grid cell containing a point. Points in the same cell are less than `metres` apart.

    The cell size is halved `halvings` times, so each finer cell is fully contained in one coarser cell.
    """
    cell_size = 0.999 * arc_to_chord_length(metres) / math.sqrt(3) / 2**halvings
    return F.concat_ws(
        " ",
        *(
            F.expr(f"floor({unit_vector.sql(x, y)}.{axis} / {cell_size}D)")
            for axis in "uvw"
        ),
    )


def arc_to_chord_length(metres: float) -> float:
    """Convert a surface distance in metres to a chord length on the unit sphere."""
    return 2 * math.sin(min(metres / EARTH_RADIUS_M, math.pi) / 2)
