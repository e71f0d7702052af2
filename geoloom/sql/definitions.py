"""SQL function definitions, each either a CREATE FUNCTION signature and body or an Arrow UDF.

Functions prefixed with `geoloom_` are internal helpers. SQL function arguments are evaluated once, so a helper can
bind an intermediate value to a name while keeping the full expression foldable.
"""

from __future__ import annotations

from geoloom.functions import (
    buffers,
    cells,
    geometry,
    h3,
    hull,
    measures,
    overlay,
    predicates,
    raster,
    sphere,
    topology,
    wkb,
    wkt,
)
from geoloom.functions.batched import for_python, only_if
from geoloom.functions.geometry import GEOMETRY, MULTIPOINT, PARTS_TYPE, POINT
from geoloom.functions.raster import RASTER
from geoloom.runtime.tasks import BatchFunction
from geoloom.sources import geotiff
from geoloom.sql import h3_arrays, loaded_rasters

_SHAPE = f"g {GEOMETRY}"
_PAIR = f"a {GEOMETRY}, b {GEOMETRY}"
_IMAGE = f"r {RASTER}"


def _function_sql(parameters: str, body: str) -> str:
    return f"({parameters}) RETURN {body}"


def _points_only_sql(body: str) -> str:
    return f"""CASE WHEN g.kind != {POINT} THEN raise_error('Only points are supported')
        WHEN g.xmin IS NOT NULL THEN {body} END"""


def _predicate_sql(predicate: str, point_sql: str | None = None) -> str:
    """Build SQL for a predicate that sends only pairs with intersecting bounding boxes to the Python UDF.

    If given, `point_sql` is used instead of the UDF when `b` is a point. The expression references `b` only through
    its fields, so Catalyst eliminates the UDF call when `b` is known to be a point.
    """
    is_general_case = "true" if point_sql is None else f"b.kind > {POINT}"
    needs_python = f"{is_general_case} AND {predicates.bounds_meet.sql('a', 'b')}"
    b = geometry.from_fields.sql(*geometry.get_bounds_columns("b"), "b.kind", "b.parts")
    relation_sql = f"geoloom_relation({only_if.sql(needs_python, 'a')}, {only_if.sql(needs_python, b)})"
    match_sql = f"{relation_sql} IN ({', '.join(map(repr, topology.PREDICATE_RELATIONS[predicate]))})"
    return predicates.with_bbox_prefilter(
        "a", "b", f"IF({is_general_case}, {match_sql}, {point_sql or 'NULL'})"
    )


def _define_constructors() -> dict:
    members_sql = f"flatten(transform(sort_array(points), g -> {_points_only_sql(geometry.members.sql('g'))}))"
    bounds_params = ", ".join(f"{bound} double" for bound in geometry.BOUNDS)
    # Keep the fields nullable, or Spark casts the function's result and Catalyst can no longer tell it is a point.
    has_coords = "x IS NOT NULL AND y IS NOT NULL"
    fields = (
        f"IF({has_coords}, {value}, NULL)"
        for value in ("x", "y", "x", "y", POINT, "array()")
    )
    return {
        "st_point": _function_sql(
            "x double, y double",
            f"IF({has_coords}, {geometry.from_fields.sql(*fields)}, NULL)",
        ),
        "st_polygonfromenvelope": _function_sql(
            bounds_params, geometry.rectangle.sql(*geometry.BOUNDS)
        ),
        "st_makeline": _function_sql(
            f"stops array<{GEOMETRY}>", geometry.make_line.sql("stops")
        ),
        "geoloom_multipoint": _function_sql(
            f"parts {PARTS_TYPE}", geometry.from_parts.sql(MULTIPOINT, "parts")
        ),
        "st_collect": _function_sql(
            f"points array<{GEOMETRY}>", f"geoloom_multipoint({members_sql})"
        ),
        "geoloom_from_parts": _function_sql(
            f"tidy string, parts {PARTS_TYPE}", wkt.wkt_geometry.sql("tidy", "parts")
        ),
        "geoloom_from_tidy": _function_sql(
            "tidy string", f"geoloom_from_parts(tidy, {wkt.wkt_parts.sql('tidy')})"
        ),
        "st_geomfromwkt": _function_sql(
            "text string", f"geoloom_from_tidy({wkt.tidy_wkt.sql('text')})"
        ),
        "st_geomfromtext": _function_sql("text string", "st_geomfromwkt(text)"),
        "st_astext": _function_sql(_SHAPE, wkt.to_wkt.sql("g")),
        "st_fromwkb": wkb.from_wkb,
        "geoloom_to_wkb": wkb.to_wkb,
        "st_towkb": _function_sql(_SHAPE, f"geoloom_to_wkb({for_python.sql('g')})"),
    }


def _define_measures() -> dict:
    buffer_sql = f"IF(in_metres, {buffers.spheroid_buffer.sql('g', 'radius')}, {buffers.buffer.sql('g', 'radius')})"
    return {
        "st_x": _function_sql(_SHAPE, f"IF(g.kind = {POINT}, g.xmin, NULL)"),
        "st_y": _function_sql(_SHAPE, f"IF(g.kind = {POINT}, g.ymin, NULL)"),
        "st_geometrytype": _function_sql(
            _SHAPE, f"'ST_' || {geometry.kind_name.sql('g')}"
        ),
        "st_npoints": _function_sql(_SHAPE, geometry.num_vertices.sql("g")),
        "st_area": _function_sql(_SHAPE, measures.area.sql("g")),
        "st_length": _function_sql(_SHAPE, measures.length.sql("g")),
        "st_lengthsphere": _function_sql(_SHAPE, sphere.length_m.sql("g")),
        "st_intersection": _function_sql(_PAIR, overlay.clip_line.sql("a", "b")),
        "st_distancesphere": _function_sql(
            _PAIR, sphere.great_circle_m.sql("st_x(a)", "st_y(a)", "st_x(b)", "st_y(b)")
        ),
        "st_envelope": _function_sql(
            _SHAPE, geometry.rectangle.sql(*geometry.get_bounds_columns("g"))
        ),
        "st_centroid": _function_sql(_SHAPE, measures.centroid.sql("g")),
        "geoloom_convex_hull": hull.convex_hull,
        "st_convexhull": _function_sql(
            _SHAPE, f"geoloom_convex_hull({for_python.sql('g')})"
        ),
        "st_buffer": _function_sql(
            f"{_SHAPE}, radius double, in_metres boolean DEFAULT false", buffer_sql
        ),
    }


def _define_predicates() -> dict:
    """Define the spatial predicates.

    `st_intersects` and `st_containspoint` use no Python UDF, so they also work in the ON clause of an outer join.
    """
    contains_sql = _predicate_sql(
        "contains", predicates.in_interior.sql("a", "b.xmin", "b.ymin")
    )
    udf_predicates = "equals", "covers", "overlaps", "crosses", "touches"
    return {
        "geoloom_relation": topology.relation,
        "st_intersects": _function_sql(_PAIR, predicates.intersects.sql("a", "b")),
        "st_containspoint": _function_sql(
            _PAIR, predicates.contains_point.sql("a", "b")
        ),
        "st_contains": _function_sql(_PAIR, contains_sql),
        "st_within": _function_sql(f"b {GEOMETRY}, a {GEOMETRY}", contains_sql),
        **{
            f"st_{name}": _function_sql(_PAIR, _predicate_sql(name))
            for name in udf_predicates
        },
    }


def _define_grid_functions() -> dict:
    bbox_center = "(g.xmin + g.xmax) / 2", "(g.ymin + g.ymax) / 2"
    return {
        "st_geohash": _function_sql(
            f"{_SHAPE}, n int", cells.geohash.sql(*bbox_center, "n")
        ),
        "geoloom_s2_cell": cells.s2_cell,
        "st_s2cellids": _function_sql(
            f"{_SHAPE}, n int",
            _points_only_sql("array(geoloom_s2_cell(g.xmin, g.ymin, n))"),
        ),
        "geoloom_h3_cell": h3.h3_cell,
        "st_h3cell": _function_sql(
            f"{_SHAPE}, n int", _points_only_sql("geoloom_h3_cell(g.xmin, g.ymin, n)")
        ),
        "st_h3togeom": h3_arrays.h3_outlines,
        "st_h3cellids": h3_arrays.h3_cover,
    }


def _define_raster_functions() -> dict:
    """Define the raster functions. `rs_tileexplode` is a table-valued function for use with LATERAL."""
    from_header_sql = f"IF(header.problem IS NULL, {geotiff.header_raster_sql('header', 'uri')}, NULL)"
    header_sql = (
        "geoloom_tiff_header(named_struct('uri', uri, 'content', binary(NULL)))"
    )
    tile_schema = f"tile_x int, tile_y int, tile {RASTER}"
    tiles_sql = f"SELECT inline({raster.cut_tiles.sql('r', 'w', 'h')})"
    single_band_sql = raster.build_raster_sql(
        "r", num_bands=1, nodata="array()", bands="array(pixels)"
    )
    sum_sql = (
        "aggregate(pixels, double(NULL), (total, pixel) -> coalesce(total, 0) + pixel)"
    )
    statistic_sql = f"""CASE lower(name) WHEN 'count' THEN array_size(pixels) WHEN 'sum' THEN {sum_sql}
        WHEN 'min' THEN array_min(pixels) WHEN 'max' THEN array_max(pixels)
        WHEN 'mean' THEN try_divide({sum_sql}, size(pixels)) ELSE raise_error('Unknown statistic ' || name) END"""
    return {
        "geoloom_tiff_header": geotiff.read_header,
        "geoloom_from_header": _function_sql(
            f"header {geotiff.read_header.return_type}, uri string", from_header_sql
        ),
        "rs_frompath": _function_sql(
            "uri string", f"geoloom_from_header({header_sql}, uri)"
        ),
        "rs_loadpixels": loaded_rasters.load_pixels,
        "rs_numbands": _function_sql(_IMAGE, "r.num_bands"),
        "rs_bandpath": _function_sql(_IMAGE, "r.path"),
        "rs_envelope": _function_sql(_IMAGE, raster.footprint.sql("r")),
        "rs_intersects": _function_sql(
            f"{_IMAGE}, {_SHAPE}",
            f"st_intersects(g, {raster.lon_lat_footprint.sql('r')})",
        ),
        "rs_tileexplode": f"({_IMAGE}, w int, h int) RETURNS TABLE ({tile_schema}) RETURN {tiles_sql}",
        "rs_band": _function_sql(f"{_IMAGE}, n int", raster.band_values.sql("r", "n")),
        "rs_withband": _function_sql(
            f"{_IMAGE}, pixels array<double>", single_band_sql
        ),
        "geoloom_zone_values": loaded_rasters.zone_values,
        "rs_zonevalues": _function_sql(
            f"{_IMAGE}, {_SHAPE}", f"geoloom_zone_values(r, {for_python.sql('g')})"
        ),
        "geoloom_statistic": _function_sql(
            "pixels array<double>, name string", statistic_sql
        ),
        "rs_zonalstats": _function_sql(
            f"{_IMAGE}, {_SHAPE}, name string",
            "geoloom_statistic(rs_zonevalues(r, g), name)",
        ),
    }


DEFINITIONS: dict[str, str | BatchFunction] = (
    _define_constructors()
    | _define_measures()
    | _define_predicates()
    | _define_grid_functions()
    | _define_raster_functions()
)
