"""Intersection areas between two polygon layers, computed as a sum over edge pairs.

For any vertical line, take every pair of edges it crosses, one from each polygon, and sign the vertical distance
between them by their directions. The length of the line inside both polygons is -1/2 times the sum of these distances.
Integrating over x gives the area without building any topology, so concave polygons, holes and shared boundaries need
no special handling, and the computation reduces to an equi-join on vertical strips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.functions.geometry import num_vertices, ring_edges
from geoloom.functions.measures import signed_ring_area
from geoloom.functions.predicates import bounds_meet
from geoloom.operators.joins import spatial_join, stage_shapes
from geoloom.operators.keyed import balanced_join
from geoloom.runtime.staging import (
    StagedFrame,
    run_concurrently,
    repartition_for_compute,
    stage,
)

# The strip width is chosen so that each strip contains about this many edges of a typical polygon.
_EDGES_PER_STRIP = 6


def shared_areas(
    left: DataFrame, right: DataFrame, geometry: str = "geometry"
) -> DataFrame:
    """Compute the intersection area of each pair of polygons whose bounding boxes intersect.

    Return the non-geometry columns of both sides and `shared_area`, which may be approximately 0.
    """

    def stage_side(side: DataFrame) -> StagedFrame:
        rows = side.select(
            F.struct(*side.drop(geometry).columns).alias("row"),
            F.col(geometry).alias("geometry"),
        )
        metrics = {
            "width": F.expr("sum(geometry.xmax - geometry.xmin)"),
            "vertices": F.sum(num_vertices("geometry")),
        }
        return stage_shapes(
            rows.withColumn("shape", F.monotonically_increasing_id()), **metrics
        )

    sides = run_concurrently(
        left.sparkSession, lambda: stage_side(left), lambda: stage_side(right)
    )
    total_width, total_vertices = (
        sum(side.metrics[name] or 0 for side in sides) for name in ("width", "vertices")
    )
    strip_width = (
        _EDGES_PER_STRIP * total_width / total_vertices if total_width else 1.0
    )

    a, b = (
        side.derive(
            side.frame.toDF(f"row_{suffix}", f"geometry_{suffix}", f"shape_{suffix}")
        )
        for suffix, side in zip("ab", sides)
    )
    strips_sql = _explode_strips_sql(
        "greatest(geometry_a.xmin, geometry_b.xmin)",
        "least(geometry_a.xmax, geometry_b.xmax)",
        strip_width,
    )
    pair_cols = "shape_a", "shape_b", "row_a", "row_b"
    pairs = repartition_for_compute(
        spatial_join(a, b, "geometry_a", "geometry_b", bounds_meet).selectExpr(
            *pair_cols, strips_sql
        ),
        *pair_cols,
    )
    for name, side in zip("ab", sides):
        edges = stage(
            _split_edges_by_strip(side.frame, strip_width).toDF(
                f"shape_{name}", "strip", name
            )
        )
        pairs = balanced_join(pairs, edges, [f"shape_{name}", "strip"])

    gap_template = (
        "(a.y - b.y) + ({0} - a.x) * a.slope - ({0} - b.x) * b.slope AS {0}_gap"
    )
    mean_gap = """IF(west_gap * east_gap >= 0, abs(west_gap + east_gap),
        (west_gap * west_gap + east_gap * east_gap) / abs(west_gap - east_gap)) / 2"""
    return (
        pairs.selectExpr(
            "*", "greatest(a.west, b.west) AS west", "least(a.east, b.east) AS east"
        )
        .filter("west < east")
        .selectExpr("*", gap_template.format("west"), gap_template.format("east"))
        .groupBy(*pair_cols)
        .agg(
            F.expr(
                f"-sum(a.turn * b.turn * (east - west) * {mean_gap}) / 2 AS shared_area"
            )
        )
        .select("row_a.*", "row_b.*", "shared_area")
    )


def _explode_strips_sql(west: str, east: str, width: float) -> str:
    return f"explode(sequence(floor({west} / {width!r}D), floor({east} / {width!r}D))) AS strip"


def _split_edges_by_strip(polygons: DataFrame, width: float) -> DataFrame:
    """Split non-vertical edges at strip boundaries. `turn` is 1 if the polygon lies above the edge and -1 if below."""
    edge_sql = f"""struct(greatest(least(x1, x2), strip * {width!r}D) AS west,
        least(greatest(x1, x2), (strip + 1) * {width!r}D) AS east,
        x1 AS x, y1 AS y, (y2 - y1) / (x2 - x1) AS slope, winding * sign(x2 - x1) AS turn)"""
    return (
        polygons.selectExpr("shape", "explode(geometry.parts) AS member")
        .selectExpr("shape", "posexplode(member) AS (place, ring)")
        .selectExpr(
            "shape",
            "ring",
            f"IF(place = 0, 1, -1) * sign({signed_ring_area.sql('ring')}) AS winding",
        )
        .selectExpr("shape", "winding", f"inline({ring_edges.sql('ring')})")
        .filter("x1 != x2")
        .selectExpr(
            "*", _explode_strips_sql("least(x1, x2)", "greatest(x1, x2)", width)
        )
        .selectExpr("shape", "strip", edge_sql)
    )
