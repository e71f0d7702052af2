import math
import random

import pytest
from pyspark.sql import functions as F

from geoloom.functions import predicates, topology
from geoloom.functions.geometry import Box
from geoloom.operators.area_index import AreaIndex
from geoloom.operators.filters import meeting_window
from geoloom.operators.grids import HexGrid, SquareGrid
from geoloom.operators.joins import meeting_lines, spatial_join
from geoloom.runtime.settings import PAIRS_PER_TASK
from tests.support.cells import get_h3_boundaries, hexagons_around
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.support.shapes import Layer, Shape, shapes_to_df, random_shapes

NULL_AND_EMPTY_SHAPES = [None, Shape(1, []), Shape(3, [])]


def make_star_polygon(rng, centre_x, centre_y, num_vertices=90):
    """Return a valid star polygon with a star-shaped hole, with vertices snapped to a 0.5 grid."""

    def make_ring(min_radius, max_radius, count):
        polar_coords = (
            (2 * math.pi * i / count, rng.uniform(min_radius, max_radius))
            for i in range(count)
        )
        points = [
            (
                centre_x + round(2 * r * math.cos(a)) / 2,
                centre_y + round(2 * r * math.sin(a)) / 2,
            )
            for a, r in polar_coords
        ]
        return points + points[:1]

    while not (
        star := Shape(3, [[make_ring(20, 23, num_vertices), make_ring(4, 6, 12)]])
    ).java.isValid():
        pass
    return star


@pytest.fixture(scope="module")
def areas(spark):
    rng = random.Random(10)
    return [
        make_star_polygon(rng, 0, 0),
        make_star_polygon(rng, 20, 18),
        *random_shapes(rng, 12, kinds=(3, 6), spread=30),
        *NULL_AND_EMPTY_SHAPES,
    ]


@pytest.fixture(scope="module")
def shapes(spark):
    """Return mostly small shapes, plus two very large ones, duplicate points, and null and empty shapes."""
    rng = random.Random(11)
    large_shapes = [
        Shape.box(-4000, -4000, 4000, 4000),
        Shape.line([(-300, -290), (300, 310)]),
    ]
    return [
        *random_shapes(rng, 250, side=3, spread=36),
        *large_shapes,
        *[Shape.point(12, 12)] * 40,
        *NULL_AND_EMPTY_SHAPES,
    ]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_spatial_join_matches_brute_force(spark, either_scale, areas, shapes, how):
    result_df = spatial_join(
        shapes_to_df(spark, shapes, "a", "shape"),
        shapes_to_df(spark, areas, "b", "area"),
        "shape",
        "area",
        how=how,
    )
    layer = Layer(enumerate(areas))
    matches = {a: layer.meeting(shape) for a, shape in enumerate(shapes)}
    expected = {
        "inner": [(a, b) for a in matches for b in matches[a]],
        "left": [(a, b) for a in matches for b in matches[a] or [None]],
        "semi": [(a,) for a in matches if matches[a]],
        "anti": [(a,) for a in matches if not matches[a]],
    }
    assert_same_rows(result_df.drop("shape", "area"), expected[how])
    assert "NestedLoop" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)
    assert (
        "_salt" in get_physical_plan(result_df),
        "BroadcastExchange" in get_physical_plan(result_df),
    ) == (either_scale == "large", either_scale == "small")


def test_spatial_join_preserves_duplicates_and_accepts_custom_predicate(spark, shapes):
    left_df = shapes_to_df(spark, shapes, "a", "outer")
    right_df = shapes_to_df(spark, shapes, "b", "inner")
    result_df = spatial_join(
        left_df.union(left_df), right_df, "outer", "inner", topology.contains
    ).select("a", "b")
    layer = Layer(enumerate(shapes))
    assert_same_rows(
        result_df,
        2 * [(a, b) for b, shape in enumerate(shapes) for a in layer.containing(shape)],
    )


def test_spatial_join_with_points_empty_inputs_and_conflicting_columns(spark):
    points = [Shape.point(0.1, 0.2), Shape.point(0.1, math.nextafter(0.2, 1))]
    for right_shapes, expected in (
        (points, [(0, 0), (1, 1)]),
        (NULL_AND_EMPTY_SHAPES, []),
        ([], []),
    ):
        result_df = spatial_join(
            shapes_to_df(spark, points, "a", "p"),
            shapes_to_df(spark, right_shapes, "b", "q"),
            "p",
            "q",
        )
        assert_same_rows(result_df.select("a", "b"), expected)
    with pytest.raises(ValueError, match="rename"):
        spatial_join(
            shapes_to_df(spark, points),
            shapes_to_df(spark, points),
            "geometry",
            "geometry",
            predicates.intersects,
        )


def test_line_intersection_join(spark):
    lines = [*random_shapes(random.Random(12), 150, kinds=(2, 5), spread=20), None]
    layer = Layer(enumerate(lines))
    result_df = meeting_lines(
        shapes_to_df(spark, lines, "a", "p"),
        shapes_to_df(spark, lines, "b", "q"),
        "p",
        "q",
    )
    assert_same_rows(
        result_df, [(a, b) for a, line in enumerate(lines) for b in layer.meeting(line)]
    )


@pytest.mark.parametrize("largest_shape", [0, 5])
def test_area_index_joins_grid_points_to_polygons(
    spark, either_scale, areas, largest_shape
):
    positions = [(x / 2, float(y)) for x in range(-50, 90, 3) for y in range(-25, 45)]
    invalid_positions = [(None, 1.0), (math.nan, math.nan), (math.inf, 0.0)]
    points_df = spark.createDataFrame(
        [(n, *position) for n, position in enumerate(positions + invalid_positions)],
        "n int, x double, y double",
    )
    index = AreaIndex(shapes_to_df(spark, areas), largest_shape=largest_shape)
    layer = Layer(enumerate(areas))
    points = [Shape.point(*position) for position in positions]
    relations = [
        (n, key, area.relation(point))
        for n, point in enumerate(points)
        for key, area in layer.near(point)
    ]
    assert {"borders", "contains", "disjoint"} == {
        relation for *_, relation in relations
    }

    assert_same_rows(
        index.join_points(points_df, "x", "y").select("n", "id"),
        [row[:2] for row in relations if row[2] == "contains"],
    )
    intersecting = [row[:2] for row in relations if row[2] != "disjoint"]
    unmatched = [
        (n, None)
        for n in set(range(len(positions + invalid_positions)))
        - {n for n, _ in intersecting}
    ]
    assert_same_rows(
        index.join_points(points_df, "x", "y", True, "left").select("n", "id"),
        intersecting + unmatched,
    )


def test_area_index_relates_shapes_of_any_size(spark, either_scale, areas, shapes):
    index = AreaIndex(shapes_to_df(spark, areas, "area"), largest_shape=10_000)
    shapes_df = shapes_to_df(spark, shapes)
    layer = Layer(enumerate(areas))
    relations = [
        (n, key, area.relation(shape))
        for n, shape in enumerate(shapes)
        for key, area in layer.near(shape)
    ]
    intersecting = [row for row in relations if row[2] != "disjoint"]
    assert_same_rows(
        index.relate_shapes(shapes_df).select("id", "area", "relation"), intersecting
    )
    assert_same_rows(
        index.filter_shapes(shapes_df, ["id"]).select("id"),
        {row[:1] for row in intersecting},
    )


def test_area_index_rejects_oversized_shape(spark, areas):
    index = AreaIndex(shapes_to_df(spark, areas, "area"), largest_shape=1)
    with pytest.raises(Exception, match="larger than the area index"):
        index.relate_shapes(shapes_to_df(spark, [Shape.box(0, 0, 99, 99)])).collect()


def test_window_filter(spark, shapes):
    bounds = Box(5.0, 8.0, 25.0, 20.0)
    window = Shape.box(*bounds)
    result_df = meeting_window(
        shapes_to_df(spark, shapes), "geometry", bounds, "within"
    )
    expected = [
        (n, window.contains(shape))
        for n, shape in enumerate(shapes)
        if window.intersects(shape)
    ]
    assert_same_rows(result_df.select("id", "within"), expected)


def test_square_grid_includes_cells_touched_only_at_boundary(spark):
    shapes = [
        *random_shapes(random.Random(13), 8, side=9, spread=20),
        *NULL_AND_EMPTY_SHAPES,
    ]
    layer = Layer(enumerate(shapes))
    required_cells = {
        (x, y)
        for x in range(-1, 30)
        for y in range(-1, 30)
        if layer.meeting(Shape.box(x, y, x + 1, y + 1))
    }
    actual = collect_rows(
        SquareGrid(1)
        .cells_near(shapes_to_df(spark, shapes), "geometry")
        .select("cell_x", "cell_y")
    )
    assert required_cells <= set(actual) and len(actual) == len(set(actual))


def test_hex_grid_covers_pentagon_and_high_latitudes(spark):
    shapes = [
        Shape.box(10.3, 64.6, 10.8, 64.8),
        Shape.line([(-0.3, -0.2), (0.4, 0.3)]),
        Shape.line([(15, 80), (16, 80.25)]),
    ]
    candidates = (
        (shape, get_h3_boundaries(hexagons_around(shape, margin=0.3)))
        for shape in shapes
    )
    required_cells = {
        cell
        for shape, cells in candidates
        for cell, boundary in cells.items()
        if shape.intersects(boundary)
    }
    bounds_by_cell = {
        cell: Shape.from_row(geometry).bounds
        for cell, geometry in collect_rows(
            HexGrid(6).cells_near(shapes_to_df(spark, shapes), "geometry")
        )
    }
    assert required_cells <= set(bounds_by_cell)
    assert max(xmax - xmin for xmin, _, xmax, _ in bounds_by_cell.values()) < HexGrid(
        6
    ).largest_cell(80.25)


def test_cell_skewed_on_both_join_sides_is_split_across_tasks(
    spark, either_scale, configure
):
    configure({PAIRS_PER_TASK.key: 200})
    points_df = shapes_to_df(
        spark, [Shape.point(0.5, 0.5)] * 90, "spot", "at"
    ).coalesce(1)
    boxes_df = shapes_to_df(
        spark, [Shape.box(0.25, 0.25, 0.75, 0.75)] * 90, "box"
    ).coalesce(1)
    pairs_df = spatial_join(
        points_df, boxes_df, "at", "geometry", predicates.point_within
    )
    partition_sizes = [
        count
        for _, count in collect_rows(pairs_df.groupBy(F.spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) == 90 * 90
        and max(partition_sizes) <= sum(partition_sizes) / 2
    )
