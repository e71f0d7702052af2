"""Column functions of geometry and rasters. They take column names or Columns, and compose with the built-ins."""

from geoloom.functions.buffers import buffer, spheroid_buffer
from geoloom.functions.cells import geohash, hilbert_key, s2_cell
from geoloom.functions.geometry import (
    GEOMETRY,
    Box,
    is_position,
    kind_name,
    make_line,
    num_vertices,
    point,
    rectangle,
)
from geoloom.functions.h3 import h3_cell, h3_outline
from geoloom.functions.hull import convex_hull
from geoloom.functions.measures import area, centroid, length
from geoloom.functions.predicates import (
    contains_point,
    inside_box,
    intersects,
    meets_box,
    point_within,
)
from geoloom.functions.raster import RASTER, band_summary, footprint, map_algebra
from geoloom.functions.sphere import great_circle_m, length_m
from geoloom.functions.topology import (
    contains,
    covers,
    crosses,
    equals,
    overlaps,
    relation,
    touches,
    within,
)
from geoloom.functions.wkt import from_wkt, to_wkt

__all__ = [
    "GEOMETRY",
    "RASTER",
    "Box",
    "area",
    "band_summary",
    "buffer",
    "centroid",
    "contains",
    "contains_point",
    "convex_hull",
    "covers",
    "crosses",
    "equals",
    "footprint",
    "from_wkt",
    "geohash",
    "great_circle_m",
    "h3_cell",
    "h3_outline",
    "hilbert_key",
    "inside_box",
    "intersects",
    "is_position",
    "kind_name",
    "length",
    "length_m",
    "make_line",
    "map_algebra",
    "meets_box",
    "num_vertices",
    "overlaps",
    "point",
    "point_within",
    "rectangle",
    "relation",
    "s2_cell",
    "spheroid_buffer",
    "to_wkt",
    "touches",
    "within",
]
