"""Spatial filters against a constant geometry. Each starts with a bounding-box check for Parquet predicate pushdown."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.functions import topology
from geoloom.functions.batched import only_if
from geoloom.functions.buffers import regular_polygon
from geoloom.functions.geometry import Box, edges, rectangle
from geoloom.functions.predicates import ON_BOUNDARY, inside_box, locate, meets_box
from geoloom.runtime.tasks import with_column_once


def meeting_window(
    df: DataFrame, geometry: str, window: Box, within_col: str | None = None
) -> DataFrame:
    """Return the rows whose geometry intersects the rectangle `window`, including its boundary.

    If given, `within_col` names an added boolean column that is true when the geometry has no point outside the
    rectangle and at least one in its interior. The exact vertex-level test runs only on geometries whose bounding box
    reaches the rectangle's boundary.
    """
    reaches_boundary = f"NOT {inside_box.sql(geometry, *window)}"
    exact_relation = topology.relation(
        only_if(reaches_boundary, rectangle.sql(*window)),
        only_if(reaches_boundary, geometry),
    )
    candidates = df.filter(meets_box(geometry, *window))
    classified = with_column_once(
        candidates, "_relation", F.coalesce(exact_relation, F.lit("contains"))
    )
    flag_cols = (
        [
            F.col("_relation")
            .isin(*topology.PREDICATE_RELATIONS["contains"])
            .alias(within_col)
        ]
        if within_col
        else []
    )
    return classified.filter("_relation != 'disjoint'").select(*df.columns, *flag_cols)


def points_near(
    points: DataFrame, x: str, y: str, centre: tuple[float, float], radius: float
) -> DataFrame:
    """Return the rows whose point (x, y) is inside or on the `buffer` of `centre` (a polygon, not an exact circle)."""
    range_filters = [
        F.col(axis).between(coord - radius, coord + radius)
        for axis, coord in zip((x, y), centre)
    ]
    location = locate(edges(regular_polygon(*centre, radius)), x, y)
    return points.filter(
        range_filters[0] & range_filters[1] & (location >= ON_BOUNDARY)
    )
