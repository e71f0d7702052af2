import math
import random

import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geoloom.functions import buffers, geometry, measures, sphere, wkt
from geoloom.functions.hull import convex_hull
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.shapes import (
    Shape,
    shapes_to_df,
    compute_convex_hull,
    great_circle_metres,
    random_shapes,
)

EMPTY_SHAPES = [Shape(kind, []) for kind in range(1, 7)]

vertices = st.tuples(*[st.floats(allow_nan=False, allow_infinity=False)] * 2)
paths = st.lists(vertices, min_size=2, max_size=5)
MEMBER_STRATEGIES = {
    1: vertices.map(lambda vertex: [[vertex]]),
    2: paths.map(lambda path: [path]),
    0: st.lists(paths, min_size=1, max_size=3),
}
any_shape = st.integers(1, 6).flatmap(
    lambda kind: st.lists(
        (
            MEMBER_STRATEGIES[kind % 3] | st.just([])
            if kind > 3
            else MEMBER_STRATEGIES[kind % 3]
        ),
        max_size=3 if kind > 3 else 1,
    ).map(lambda members: Shape(kind, members))
)


def evaluate(spark, shapes, column):
    return [
        value
        for _, value in sorted(
            collect_rows(shapes_to_df(spark, shapes).select("id", column))
        )
    ]


def test_wkt_round_trip_is_lossless(spark):
    long_line = Shape.line([(i / 7, math.sin(i) * 1e-9) for i in range(20_000)])
    shapes = [
        *random_shapes(random.Random(1), 60),
        *EMPTY_SHAPES,
        None,
        long_line,
        Shape.point(1e300, -2.2250738585072014e-308),
    ]
    assert [
        text and Shape.from_wkt(text)
        for text in evaluate(spark, shapes, wkt.to_wkt("geometry"))
    ] == shapes
    assert (
        list(
            map(
                Shape.from_row,
                evaluate(spark, shapes, wkt.from_wkt(wkt.to_wkt("geometry"))),
            )
        )
        == shapes
    )


def test_from_wkt_parses_syntax_variants_and_returns_null_for_invalid_input(spark):
    multipoint = Shape(4, [[[(1, 2)]], [[(3, 4)]]])
    valid_wkt = {
        " point\t( +1.  .5E1 )\n": Shape.point(1, 5),
        "POINT(007 -0.1e-2)": Shape.point(7, -0.001),
        "MultiPoint (1 2, 3 4)": multipoint,
        "MULTIPOINT((1 2),3 4)": multipoint,
        "polygon  empty": Shape(3, []),
        "POLYGON ((0 0, 1 0, 1 1, 0 1, 0.0 0e0))": Shape.box(0, 0, 1, 1),
    }
    # Intentionally malformed WKT.
    invalid_wkt = [
        "",
        "POINT",
        "POINT (1)",
        "POINT (1 2 3)",
        "POINT Z (1 2 3)",
        "POINT (1 2",
        "POINT (1 2) x",
        "POINT (1 2, 3 4)",
    ]
    invalid_wkt += [
        "POINT (1e999 0)",
        "POINT (NaN 0)",
        "LINESTRING (1 2)",
        "POLYGON ((0 0, 1 1, 0 0))",
        "POINTEMPTY",
        None,
    ]
    invalid_wkt += [
        "POLYGON ((0 0, 1 0, 1 1, 0 1))",
        "GEOMETRYCOLLECTION (POINT (1 2))",
        "POLYGON (0 0, 1 0, 1 1, 0 0)",
    ]
    wkt_df = spark.createDataFrame(
        [[text] for text in (*valid_wkt, *invalid_wkt)], "text string"
    )
    actual = {
        text: Shape.from_row(value)
        for text, value in collect_rows(wkt_df.select("text", wkt.from_wkt("text")))
    }
    assert actual == valid_wkt | dict.fromkeys(invalid_wkt)


def test_measures_match_jts(spark):
    shapes = random_shapes(random.Random(2), 150)
    centroid = measures.centroid("geometry")
    actual_df = shapes_to_df(spark, shapes).select(
        "id",
        measures.area("geometry"),
        measures.length("geometry"),
        centroid.xmin,
        centroid.ymin,
    )
    jts_references = [(shape.java, shape.java.getCentroid()) for shape in shapes]
    expected = [
        (i, geom.getArea(), geom.getLength(), centre.getX(), centre.getY())
        for i, (geom, centre) in enumerate(jts_references)
    ]
    assert_same_rows(actual_df, expected, absolute=1e-12)


def test_centroids_of_degenerate_geometries(spark):
    zero_area_box = Shape.box(0, 1, 4, 1)
    zero_length_line = Shape.line([(2, 3), (2, 3)])
    tiny_box = Shape.box(179, 89, 179 + 2**-30, 89 + 2**-30)
    actual = map(
        Shape.from_row,
        evaluate(
            spark,
            [zero_area_box, zero_length_line, tiny_box, None, *EMPTY_SHAPES],
            measures.centroid("geometry"),
        ),
    )
    assert list(actual) == [
        Shape.point(2, 1),
        Shape.point(2, 3),
        Shape.point(*tiny_box.centroid),
        None,
        *[Shape(1, [])] * 6,
    ]


def test_convex_hulls_are_exact(spark):
    nearly_collinear = Shape.line([(0.1 * i, 0.3 * i) for i in range(50)])
    shapes = [*random_shapes(random.Random(3), 200, side=3), nearly_collinear]
    actual = list(
        map(
            Shape.from_row,
            evaluate(spark, [*shapes, None, *EMPTY_SHAPES], convex_hull("geometry")),
        )
    )
    assert actual == [
        *(compute_convex_hull(shape.vertices) for shape in shapes),
        None,
        *EMPTY_SHAPES,
    ]


def test_constructors_accept_sql_expressions_literals_and_columns(spark):
    origin = geometry.point(0, 0.0)
    endpoint = geometry.point(F.col("id") + 3, "id + 4")
    line = geometry.make_line(F.array(origin, geometry.point("NULL", 1), endpoint))
    row = (
        spark.range(1)
        .select(
            line,
            geometry.make_line(F.array(origin)),
            geometry.rectangle(0, "id - 1", 2.5, 3),
        )
        .first()
    )
    assert list(map(Shape.from_row, row)) == [
        Shape.line([(0, 0), (3, 4)]),
        None,
        Shape.box(0, -1, 2.5, 3),
    ]


def test_planar_buffer(spark):
    unit_buffer, null_buffer, empty_buffer = map(
        Shape.from_row,
        evaluate(
            spark,
            [Shape.point(5, 5), None, EMPTY_SHAPES[0]],
            buffers.buffer("geometry", 1),
        ),
    )
    assert (len(unit_buffer.vertices), unit_buffer.area, null_buffer, empty_buffer) == (
        33,
        pytest.approx(3.12144515225805),
        None,
        Shape(3, []),
    )
    with pytest.raises(Exception, match="Only points"):
        evaluate(spark, [Shape.box(0, 0, 1, 1)], buffers.buffer("geometry", 1))


@pytest.mark.parametrize(
    "centre", [(0.0, 0.0), (5.0, 52.0), (179.999, -70.0), (-30.0, 89.0)]
)
def test_spheroid_buffer(spark, centre):
    def to_ecef(x, y):
        eccentricity_sq = buffers.FLATTENING * (2 - buffers.FLATTENING)
        lon, lat = math.radians(x), math.radians(y)
        radius = buffers.EQUATORIAL_RADIUS_M / math.sqrt(
            1 - eccentricity_sq * math.sin(lat) ** 2
        )
        parallel_radius = radius * math.cos(lat)
        return (
            parallel_radius * math.cos(lon),
            parallel_radius * math.sin(lon),
            radius * (1 - eccentricity_sq) * math.sin(lat),
        )

    polygon = Shape.from_row(
        *evaluate(
            spark, [Shape.point(*centre)], buffers.spheroid_buffer("geometry", 1000)
        )
    )
    for a, b in polygon.edges:
        assert math.dist(to_ecef(*centre), to_ecef(*a)) == pytest.approx(1000, abs=0.01)
        assert math.dist(to_ecef(*a), to_ecef(*b)) == pytest.approx(
            2000 * math.sin(math.pi / 32), abs=0.01
        )
    near_edge_points = [
        (
            *(
                origin + ((p + q) / 2 - origin) * scale
                for origin, p, q in zip(centre, *edge)
            ),
            scale < 1,
        )
        for edge in polygon.edges
        for scale in (0.999, 1.001)
    ]
    is_inside = buffers.in_spheroid_buffer(*centre, 1000, "x", "y")
    assert (
        spark.createDataFrame(near_edge_points, ["x", "y", "inside"])
        .filter(is_inside != F.col("inside"))
        .isEmpty()
    )


def test_great_circle_distance(spark):
    point_pairs = [
        (0.0, 0.0, 180.0, 0.0),
        (179.9, 10.0, -179.9, 10.0),
        (5.0, 52.0, 5.0, 52.0),
        (None, 0.0, 0.0, 0.0),
    ]
    actual_df = spark.createDataFrame(point_pairs, ["a", "b", "c", "d"]).select(
        sphere.great_circle_m("a", "b", "c", "d")
    )
    assert_same_rows(
        actual_df,
        [
            [None],
            *(
                [float(great_circle_metres(pair[:2], pair[2:]))]
                for pair in point_pairs[:3]
            ),
        ],
    )
