import numpy as np
import pytest

from geoloom.functions.geometry import point
from geoloom.sources.geoparquet import read_geoparquet
from geoloom.sources.geoparquet_writer import POINTS_ONLY_METADATA, write_geoparquet
from geoloom.sql import register_functions, spatial_sql
from tests.support.cells import get_h3_boundaries, hexagons_around, s2_of
from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.shapes import Shape, shapes_to_df
from tests.support.writers import encode_geotiff

SQUARE = "ST_PolygonFromEnvelope(0, 0, 4, 4)"
STOPS = "VALUES (3, 4), (0, 0), (3, 4), (3, 0) AS stops (x, y)"


@pytest.mark.parametrize(
    "query, answer",
    [
        ("st_astext(ST_POINT(1, 2.5))", "POINT (1.0 2.5)"),
        (
            "ST_GeometryType(ST_FromWKB(ST_ToWKB(ST_GeomFromText('MULTIPOINT (1 2)'))))",
            "ST_MultiPoint",
        ),
        ("ST_GeomFromWKT('POINT (1)')", None),
        (
            f"ST_Length(ST_MakeLine(sort_array(collect_list(ST_Point(x, y))))) FROM {STOPS}",
            7,
        ),
        (
            f"ST_Area(ST_ConvexHull(ST_Collect(collect_set(ST_Point(x, y))))) FROM {STOPS}",
            6,
        ),
        (
            "ST_X(ST_Centroid(ST_GeomFromWKT('POLYGON ((0 0, 4 0, 4 1, 1 1, 1 4, 0 4, 0 0))')))",
            pytest.approx(19 / 14),
        ),
        ("ST_Area(ST_Envelope(ST_Buffer(ST_Point(0, 0), 2)))", 16),
        ("ST_NPoints(ST_Buffer(ST_Point(-74.006, 40.7128), 1000, true))", 33),
        (
            "ST_DistanceSphere(ST_Point(0, 0), ST_Point(0, 1))",
            pytest.approx(111_195.08),
        ),
        (f"ST_Within(ST_Point(0, 1), {SQUARE})", False),
        (f"ST_Intersects(ST_Point(0, 1), {SQUARE})", True),
        (f"ST_Covers({SQUARE}, ST_Point(0, 1))", True),
        (f"ST_Contains({SQUARE}, ST_GeomFromWKT('LINESTRING (0 0, 1 1)'))", True),
        (f"ST_Contains({SQUARE}, NULL)", None),
        ("ST_Contains(ST_GeomFromWKT('LINESTRING (0 0, 2 2)'), ST_Point(1, 1))", True),
        ("ST_Contains(ST_GeomFromWKT('LINESTRING (0 0, 2 2)'), ST_Point(2, 2))", False),
        ("ST_Within(ST_Point(1, 2), ST_GeomFromWKT('MULTIPOINT (1 2, 3 4)'))", True),
        (
            f"ST_Length(ST_Intersection(ST_GeomFromWKT('LINESTRING (-4 1, 4 1, 4 9, 9 9)'), {SQUARE}))",
            7,
        ),
        (f"ST_Overlaps({SQUARE}, ST_Buffer(ST_Point(0, 0), 1))", True),
        (f"ST_Touches({SQUARE}, ST_Point(9, 9))", False),
        ("ST_GeoHash(ST_Point(-97.7431, 30.2672), 5)", "9v6kp"),
        ("array_max(ST_S2CellIds(ST_Point(-74, 40), 2))", s2_of(-74, 40, 2)),
        ("ST_H3Cell(ST_Point(-122.0553238, 37.3615593), 7)", 0x87283472BFFFFFF),
        (
            "ST_Contains(ST_H3ToGeom(array(603929423816687615))[0], ST_Point(5.3, 52.4))",
            True,
        ),
    ],
)
def test_sql_functions_return_expected_values(spark, query, answer):
    assert spatial_sql(spark, f"SELECT {query}").first()[0] == answer


def test_h3_covering_of_linestring(spark):
    line = Shape.line([(5, 52), (5.4, 52.1)])
    expected = [
        cell
        for cell, boundary in get_h3_boundaries(hexagons_around(line)).items()
        if boundary.intersects(line)
    ]
    actual_df = spatial_sql(
        spark,
        "SELECT ST_H3CellIDs(ST_GeomFromWKT(:line), 6, true)",
        line="LINESTRING (5 52, 5.4 52.1)",
    )
    assert sorted(actual_df.first()[0]) == sorted(expected)


def test_h3_covering_explodes_in_single_select_expression(spark):
    shapes = [
        Shape.line([(5, 52), (5.9, 52.4), (5.9, 52)]),
        Shape.box(4, 50, 4.3, 50.2),
        Shape.point(3, 3),
    ]
    shapes_to_df(spark, [*shapes, Shape(2, []), None]).createOrReplaceTempView("shapes")
    cells = [
        (i, *cell)
        for i, shape in enumerate(shapes)
        for cell in get_h3_boundaries(hexagons_around(shape)).items()
    ]
    query = "SELECT id, EXPLODE(ST_H3CellIDs(geometry, 6, :full)) FROM shapes"
    intersecting_cells = [
        (i, cell) for i, cell, boundary in cells if boundary.intersects(shapes[i])
    ]
    assert_same_rows(spatial_sql(spark, query, full=True), intersecting_cells)
    centres = [
        (i, cell, Shape.point(*Shape.box(*boundary.bounds).centroid))
        for i, cell, boundary in cells
    ]
    polyfill_cells = [
        (i, cell)
        for i, cell, centre in centres
        if i == 1 and shapes[i].contains(centre)
    ]
    assert_same_rows(
        spatial_sql(spark, query, full=False).filter("id = 1"), polyfill_cells
    )


def test_point_in_bbox_filter_avoids_python_udfs(spark, tmp_path):
    spark.range(9).createOrReplaceTempView("steps")
    write_geoparquet(
        spark.range(9).select(
            "id", point("id", "id").alias("at", metadata=POINTS_ONLY_METADATA)
        ),
        str(tmp_path),
    )
    read_geoparquet(spark, str(tmp_path)).createOrReplaceTempView("stored")
    for query in (
        f"SELECT id FROM steps WHERE ST_Within(ST_Point(nullif(id, 7), id), {SQUARE})",
        f"SELECT id FROM stored WHERE ST_Within(at, {SQUARE})",
        f"SELECT id FROM stored WHERE ST_Contains({SQUARE}, at)",
    ):
        assert "EvalPython" not in get_physical_plan(spatial_sql(spark, query)), query
        assert_same_rows(spatial_sql(spark, query), [[1], [2], [3]])


def test_sql_bbox_filter_is_pushed_down_to_scan(spark, tmp_path):
    register_functions(spark)
    write_geoparquet(
        shapes_to_df(spark, [Shape.point(i, i) for i in range(9)]), str(tmp_path)
    )
    filtered_df = (
        read_geoparquet(spark, str(tmp_path))
        .filter(f"ST_Within(geometry, {SQUARE})")
        .select("id")
    )
    assert "LessThanOrEqual(geometry_bbox.xmin,4.0)" in get_physical_plan(filtered_df)
    assert_same_rows(filtered_df, [[1], [2], [3]])


def test_raster_functions(spark, tmp_path):
    red_band = np.arange(1, 21, dtype="u1").reshape(4, 5)
    (tmp_path / "photo.tif").write_bytes(
        encode_geotiff(np.stack([red_band, 3 * red_band]), corner=(0, 4), pixel=1)
    )
    spark.createDataFrame(
        [[f"{tmp_path}/photo.tif"]], ["path"]
    ).createOrReplaceTempView("photo_files")
    raster_subquery = "(SELECT RS_FromPath(path) AS r FROM photo_files)"
    metadata_exprs = "RS_NumBands(r), RS_BandPath(r), ST_Area(RS_Envelope(r)), RS_Intersects(r, ST_Point(5, 0))"
    assert_same_rows(
        spatial_sql(spark, f"SELECT {metadata_exprs} FROM {raster_subquery}"),
        [(2, f"{tmp_path}/photo.tif", 20.0, True)],
    )

    stats_exprs = ", ".join(
        f"RS_ZonalStats(tile, {SQUARE}, '{name}') AS {name}"
        for name in ("count", "max")
    )
    tile_stats_df = spatial_sql(
        spark,
        f"SELECT tile_x, {stats_exprs} FROM {raster_subquery}, LATERAL RS_TileExplode(r, 2, 4)",
    )
    assert_same_rows(tile_stats_df, [(0, 8.0, 17.0), (1, 8.0, 19.0), (2, 0.0, None)])

    index_expr = "RS_WithBand(r, zip_with(RS_Band(r, 0), RS_Band(r, 1), (red, green) -> (green - red) / (green + red)))"
    pixels_subquery = f"(SELECT RS_LoadPixels(r) AS r FROM {raster_subquery})"
    assert (
        spatial_sql(
            spark,
            f"SELECT RS_ZonalStats({index_expr}, {SQUARE}, 'mean') FROM {pixels_subquery}",
        ).first()[0]
        == 0.5
    )
