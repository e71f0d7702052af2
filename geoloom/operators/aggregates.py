"""Aggregate groups of points into convex hulls, multipoints, linestrings and route legs."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoloom.functions.formula import formula, let
from geoloom.functions.geometry import (
    LINESTRING,
    MULTIPOINT,
    POINT,
    from_parts,
    has_vertices,
    segment,
    vertex,
)
from geoloom.functions.hull import convex_hull, convex_hull_indices
from geoloom.operators.keyed import with_row_number
from geoloom.runtime.staging import get_shuffle_partitions
from geoloom.runtime.tasks import Batches, map_batches

# Limits on the partial hulls merged per group in one step, and on the rows a task buffers before flushing.
_FAN_IN = 256
_MAX_BUFFERED_ROWS = 50_000


def convex_ranges(
    points: DataFrame, key: str, x: str, y: str, weight: str = "1"
) -> DataFrame:
    """Compute the total weight (`num`), distinct point count (`n_positions`) and convex hull (`geometry`) per `key`.

    Rows with a null coordinate only contribute to `num`, and a key with only such rows has null geometry. Groups are
    never collected in full: each task reduces its rows to hull vertices, which are merged by tree aggregation.
    """
    positions = (
        points.groupBy(
            F.col(key).alias("key"), F.col(x).alias("x"), F.col(y).alias("y")
        )
        .agg(F.expr(f"sum({weight}) AS num"))
        .selectExpr("*", "IF(x IS NOT NULL AND y IS NOT NULL, 1L, NULL) AS n_positions")
    )
    schema = f"key {points.schema[key].dataType.simpleString()}, x double, y double, num bigint, n_positions bigint"
    partial_hulls = map_batches(positions, _compute_partial_hulls, schema)
    num_buckets = get_shuffle_partitions(points.sparkSession)
    while num_buckets > _FAN_IN:
        num_buckets = math.ceil(num_buckets / _FAN_IN)
        bucket = F.pmod(F.xxhash64("x", "y"), F.lit(num_buckets))
        partial_hulls = map_batches(
            partial_hulls.repartition("key", bucket), _compute_partial_hulls, schema
        )
    merged = partial_hulls.groupBy("key").agg(
        F.expr("sum(num) AS num"),
        F.expr("coalesce(sum(n_positions), 0) AS n_positions"),
        F.expr("collect_list(struct(x, y)) FILTER (WHERE x IS NOT NULL) AS corners"),
    )
    hull_input = F.expr(
        f"IF(size(corners) = 0, NULL, {from_parts.sql(LINESTRING, 'array(array(corners))')})"
    )
    return merged.select(
        F.col("key").alias(key),
        "num",
        "n_positions",
        convex_hull(hull_input).alias("geometry"),
    )


def _compute_partial_hulls(batches: Batches) -> Batches:
    """Reduce a partition to each key's hull vertices (with null counts) and a totals row (with null coordinates)."""
    buffered = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = (
            table
            if buffered is None
            else pa.concat_tables([buffered, table], promote_options="default")
        )
        valid_points = table.select(["key", "x", "y"]).filter(
            pc.and_(table["x"].is_valid(), table["y"].is_valid())
        )
        group_ids = pc.dictionary_encode(
            valid_points["key"].combine_chunks(), null_encoding="encode"
        ).indices.to_numpy()
        vertices = valid_points.take(
            convex_hull_indices(
                group_ids, valid_points["x"].to_numpy(), valid_points["y"].to_numpy()
            )
        )
        totals = table.group_by("key", use_threads=False).aggregate(
            [("num", "sum"), ("n_positions", "sum")]
        )
        totals = totals.rename_columns(
            {"num_sum": "num", "n_positions_sum": "n_positions"}
        )
        buffered = pa.concat_tables([vertices, totals], promote_options="default")
        if buffered.num_rows > _MAX_BUFFERED_ROWS:
            yield from buffered.to_batches()
            buffered = None
    if buffered is not None:
        yield from buffered.to_batches()


def union_of_points(geometry: str) -> Column:
    """Aggregate a group's distinct points into a sorted multipoint. Any other geometry type raises an error.

    The result is a single value, so group by a key that limits its size, such as a grid cell.
    """
    vertex_sql = f"""CASE WHEN {geometry}.kind != {POINT} THEN raise_error('Only points can be united')
        WHEN {has_vertices.sql(geometry)} THEN {vertex.sql(f"{geometry}.xmin + 0D", f"{geometry}.ymin + 0D")} END"""
    parts_sql = f"transform(sort_array(collect_set({vertex_sql})), _vertex -> array(array(_vertex)))"
    return F.expr(let("_parts", parts_sql, from_parts.sql(MULTIPOINT, "_parts")))


def line_through(x: str, y: str, order: Sequence[str]) -> Column:
    """Aggregate a group's points into a linestring, sorted by the `order` columns; null for fewer than two points.

    The whole group is sorted in one buffer. Build long lines in chunks with `collect_path` and `paths_to_linestring`.
    """
    return _linestring_sql(collect_path(x, y, order))


def collect_path(x: str, y: str, order: Sequence[str]) -> Column:
    """Aggregate a group's points into an array of vertices, sorted by the `order` columns."""
    return F.expr(
        f"sort_array(collect_list(struct({', '.join(order)}, {vertex.sql(x, y)} AS _vertex)))._vertex"
    )


def paths_to_linestring(path: str, order: str) -> Column:
    """Aggregate a group's paths into a linestring, sorted by the `order` column; null for fewer than two vertices.

    The result is a single value. Use `route_legs` for routes too long to fit in one.
    """
    return _linestring_sql(
        F.expr(
            f"flatten(sort_array(collect_list(struct({order}, {path} AS _path)))._path)"
        )
    )


@formula
def _linestring_sql(path: str) -> str:
    return f"IF(size({path}) < 2, NULL, {from_parts.sql(LINESTRING, f'array(array({path}))')})"


def route_legs(
    stops: DataFrame, route_key: str, x: str, y: str, order: Sequence[str]
) -> DataFrame:
    """Return the route key, `leg_no` (from 1) and `leg` for each segment between consecutive stops."""
    numbered_stops = with_row_number(
        stops.select(route_key, x, y, *order), [route_key], order, "_stop"
    )
    endpoints = numbered_stops.selectExpr(
        "*", "explode(array(_stop - 1, _stop)) AS leg_no"
    )
    coordinates = [
        F.expr(f"max(IF(_stop = leg_no + {offset}, {column}, NULL)) AS _{axis}{offset}")
        for offset in (0, 1)
        for axis, column in (("x", x), ("y", y))
    ]
    legs = (
        endpoints.groupBy(route_key, "leg_no")
        .agg(F.count("*").alias("_ends"), *coordinates)
        .filter("_ends = 2")
    )
    return legs.select(
        route_key, "leg_no", segment("_x0", "_y0", "_x1", "_y1").alias("leg")
    )
