import random
from fractions import Fraction

from geoloom.functions import predicates, topology
from geoloom.functions.geometry import GEOMETRY
from tests.support.compare import assert_same_rows
from tests.support.shapes import Shape, random_shapes

POLYGON_WITH_HOLE = Shape(
    3, [Shape.box(0, 0, 10, 10).rings + Shape.box(4, 4, 6, 6).rings]
)


def evaluate_predicates(spark, pairs, *predicate_fns):
    rows = [
        (pair_id, a and a.value, b and b.value) for pair_id, (a, b) in enumerate(pairs)
    ]
    pairs_df = spark.createDataFrame(rows, f"id int, a {GEOMETRY}, b {GEOMETRY}")
    return pairs_df.select("id", *(predicate("a", "b") for predicate in predicate_fns))


def test_predicate_truth_table_for_polygon_with_hole(spark):
    intersects_contains_overlaps = {
        Shape.point(2, 2): (True, True, False),
        Shape.point(0, 5): (True, False, False),
        Shape.point(10, 10): (True, False, False),
        Shape.point(5, 5): (False, False, False),
        Shape.point(4, 5): (True, False, False),
        Shape.line([(-1, 2), (11, 2)]): (True, False, False),
        Shape.line([(0, 0), (10, 0)]): (True, False, False),
        Shape.box(1, 1, 3, 3): (True, True, False),
        Shape.box(8, 8, 12, 12): (True, False, True),
        Shape.box(10, 0, 12, 2): (True, False, False),
        Shape.box(3, 3, 7, 7): (True, False, True),
        Shape.box(4, 4, 6, 6): (True, False, False),
        POLYGON_WITH_HOLE: (True, True, False),
        Shape(1, []): (False, False, False),
        Shape(3, []): (False, False, False),
        None: (None, None, None),
    }
    predicate_fns = predicates.intersects, topology.contains, topology.overlaps
    actual_df = evaluate_predicates(
        spark,
        [(POLYGON_WITH_HOLE, shape) for shape in intersects_contains_overlaps],
        *predicate_fns,
    )
    assert_same_rows(
        actual_df,
        [
            (pair_id, *expected)
            for pair_id, expected in enumerate(intersects_contains_overlaps.values())
        ],
    )


def test_relations_match_jts_for_all_geometry_types(spark):
    rng = random.Random(4)
    shapes = random_shapes(rng, 400, side=4)
    pairs = [
        *((rng.choice(shapes), rng.choice(shapes)) for _ in range(6000)),
        *zip(shapes, shapes),
    ]
    expected = []
    for pair_id, (a, b) in enumerate(pairs):
        relation = a.relation(b)
        expected.append(
            (
                pair_id,
                relation,
                relation != "disjoint",
                (relation, a.kind % 3, b.kind) == ("contains", 0, 1),
            )
        )
    assert len({row[1] for row in expected}) == 8
    assert_same_rows(
        evaluate_predicates(
            spark,
            pairs,
            topology.relation,
            predicates.intersects,
            predicates.contains_point,
        ),
        expected,
    )


def test_line_through_hole_shell_tangent_point_only_touches_polygon(spark):
    polygon = Shape(
        3, [Shape.box(0, 0, 10, 10).rings + [[(0, 5), (4, 3), (4, 7), (0, 5)]]]
    )
    assert_same_rows(
        evaluate_predicates(
            spark, [(polygon, Shape.line([(-1, 5), (2, 5)]))], topology.relation
        ),
        [(0, "touches")],
    )


def test_nearly_collinear_points_are_classified_exactly(spark):
    triangle = Shape(3, [[[(-12, -12), (24, 24), (-12, 24), (-12, -12)]]])
    ulp_offsets = [(i, j) for i in range(8) for j in range(8)]
    pairs = [
        (triangle, Shape.point(0.5 + i * 2**-53, 0.5 + j * 2**-53))
        for i, j in ulp_offsets
    ]
    expected = [
        "borders" if i == j else "contains" if i < j else "disjoint"
        for i, j in ulp_offsets
    ]
    assert_same_rows(
        evaluate_predicates(spark, pairs, topology.relation), enumerate(expected)
    )


def test_points_within_rounding_error_of_sloped_edge_are_classified_exactly(spark):
    rng, pairs, expected = random.Random(3), [], []
    for pair_id in range(2000):
        scale = rng.choice([1e-9, 1, 100])
        (x1, y1), (x2, y2) = sorted(
            (rng.uniform(-scale, scale), rng.uniform(-scale, scale)) for _ in range(2)
        )
        if pair_id % 4 == 0:
            y1, y2 = 4 * x1, 4 * x2
        t = rng.random()
        x, y = x1 + t * (x2 - x1), y1 + t * (y2 - y1)
        pairs.append(
            (
                Shape(3, [[[(x1, y1), (x2, y2), (x1, 9 * scale), (x1, y1)]]]),
                Shape.point(x, y),
            )
        )
        x1, y1, x2, y2, x, y = map(Fraction, (x1, y1, x2, y2, x, y))
        orientation = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        expected.append((pair_id, orientation >= 0, orientation > 0, orientation >= 0))
    assert len({row[1:] for row in expected}) == 3
    assert_same_rows(
        evaluate_predicates(
            spark,
            pairs,
            predicates.intersects,
            predicates.contains_point,
            topology.covers,
        ),
        expected,
    )
