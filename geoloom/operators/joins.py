"""General-purpose spatial joins, implemented as an equi-join on grid cells followed by an exact predicate.

This is the partition-based spatial-merge join (Patel and DeWitt, 1996). With the reference point method (Dittrich and
Seeger, 2000), a pair is emitted only by the cell containing the south-west corner of its bounding-box intersection,
so no `distinct` is needed and duplicate input rows are preserved. The cell size matches the typical geometry size;
much larger geometries are assigned to a coarser grid to limit replication.

To match many rows against detailed boundaries such as countries, `AreaIndex` is faster.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoloom.functions.geometry import edges, has_vertices
from geoloom.functions.predicates import bounds_meet, edges_meet, intersects
from geoloom.functions.topology import relation
from geoloom.operators.keyed import balanced_join
from geoloom.runtime.settings import PAIRS_PER_TASK
from geoloom.runtime.staging import (
    StagedFrame,
    run_concurrently,
    measure,
    repartition_small_scan,
    stage,
)
from geoloom.runtime.tasks import with_column_once

Predicate = Callable[[str, str], Column]

# Sizes and grid levels are base-2 exponents. A geometry may be up to 2**_MAX_CELL_SPAN cells wide, and the cell sizes
# of consecutive grids differ by a factor of 2**_LEVEL_STEP.
_MIN_SIZE_EXPONENT = -24
_MAX_CELL_SPAN = 3
_LEVEL_STEP = 4
_CELL_KEY_COLUMNS = ("_level", "_column", "_row")


def spatial_join(
    left: DataFrame | StagedFrame,
    right: DataFrame | StagedFrame,
    left_geometry: str,
    right_geometry: str,
    predicate: Predicate = intersects,
    how: str = "inner",
    left_key: str | None = None,
) -> DataFrame:
    """Join rows whose geometries satisfy `predicate`, which must imply that their bounding boxes intersect.

    `how` is 'inner', 'left', 'semi' or 'anti'. The two sides must not share column names. Null and empty geometries
    never match. Neither side is persisted: each is evaluated once for statistics and again for the join, so stage
    expensive or non-deterministic inputs with `stage_shapes`. The exception is a non-inner join without a `left_key`
    (which must be unique and non-null), where the left side is assigned row IDs and checkpointed.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"Unknown join type {how!r}")
    if shared_cols := set(_to_dataframe(left).columns) & set(
        _to_dataframe(right).columns
    ):
        raise ValueError(
            f"Both sides have the columns {sorted(shared_cols)}; rename them on one side"
        )
    if how != "inner" and left_key is None:
        left_key = "_left_row"
        left = stage_shapes(
            _to_dataframe(left).withColumn(left_key, F.monotonically_increasing_id()),
            left_geometry,
        )
    left, right = _stage_join_sides(left, right, left_geometry, right_geometry)
    pairs = _join_staged_sides(left, right, left_geometry, right_geometry, predicate)
    if how == "inner":
        return pairs
    right_cols = right.frame.columns if how == "left" else []
    matches = (
        pairs.select(left_key, *right_cols)
        if right_cols
        else pairs.select(left_key).distinct()
    )
    return (
        left.frame.join(matches.hint("merge"), left_key, how)
        .select(*left.frame.columns, *right_cols)
        .drop("_left_row")
    )


def related_pairs(df: DataFrame, key: str, geometry: str = "geometry") -> DataFrame:
    """Self-join `df`, returning each intersecting pair once with its `relation` (see `topology.relation`).

    Each input column appears twice, suffixed `_a` for the row with the smaller `key` and `_b` for the other.
    """
    staged = stage_shapes(df, geometry)
    repartitioned = repartition_small_scan(staged.frame, key)
    a, b = (
        staged.derive(repartitioned.toDF(*(f"{name}_{suffix}" for name in df.columns)))
        for suffix in "ab"
    )
    pairs = spatial_join(
        a,
        b,
        f"{geometry}_a",
        f"{geometry}_b",
        lambda *_: F.col(f"{key}_a") < F.col(f"{key}_b"),
    )
    classified = with_column_once(
        pairs, "relation", relation(f"{geometry}_a", f"{geometry}_b")
    )
    return classified.filter("relation != 'disjoint'")


def meeting_lines(
    left: DataFrame, right: DataFrame, left_geometry: str, right_geometry: str
) -> DataFrame:
    """Return the distinct pairs of rows whose lines intersect, without the geometry columns.

    The join runs on individual segments, so a long line is compared only with segments close to its path.
    """

    def explode_segments(lines: DataFrame, geometry: str) -> DataFrame:
        segment = """named_struct('x1', x1, 'y1', y1, 'x2', x2, 'y2', y2, 'xmin', least(x1, x2), 'ymin', least(y1, y2),
            'xmax', greatest(x1, x2), 'ymax', greatest(y1, y2))"""
        other_cols = [name for name in lines.columns if name != geometry]
        return lines.select(*other_cols, F.inline(edges(geometry))).select(
            *other_cols, F.expr(segment).alias(geometry)
        )

    left = explode_segments(left, left_geometry)
    right = explode_segments(right, right_geometry)
    pairs = spatial_join(left, right, left_geometry, right_geometry, edges_meet)
    return pairs.drop(left_geometry, right_geometry).distinct()


def stage_shapes(
    df: DataFrame, geometry: str = "geometry", **metrics: Column
) -> StagedFrame:
    """Stage `df` and collect the geometry size metrics that a spatial join uses to choose its grid levels."""
    return stage(df, **_size_metrics(geometry), **metrics)


def get_max_extent(staged: StagedFrame) -> float:
    """Return an upper bound on the width and height of the geometries staged by `stage_shapes`."""
    return 2.0 ** max(staged.metrics["sizes"], default=_MIN_SIZE_EXPONENT)


def _to_dataframe(side: DataFrame | StagedFrame) -> DataFrame:
    return side.frame if isinstance(side, StagedFrame) else side


def _stage_join_sides(
    left, right, left_geometry: str, right_geometry: str
) -> list[StagedFrame]:
    def make_job(
        side: DataFrame | StagedFrame, geometry: str
    ) -> Callable[[], StagedFrame]:
        return lambda: (
            side
            if isinstance(side, StagedFrame)
            else measure(side, **_size_metrics(geometry))
        )

    return run_concurrently(
        _to_dataframe(left).sparkSession,
        make_job(left, left_geometry),
        make_job(right, right_geometry),
    )


def _size_metrics(geometry: str) -> dict[str, Column]:
    size = f"IF({has_vertices.sql(geometry)}, {_size_exponent_sql(geometry)}, NULL)"
    return {
        "sizes": F.expr(f"collect_set({size})"),
        "typical_size": F.expr(f"avg({size})"),
    }


def _size_exponent_sql(geom: str) -> str:
    """Return SQL for the smallest n such that the geometry's width and height are both less than 2**n."""
    return f"int(floor(log2(greatest({geom}.xmax - {geom}.xmin, {geom}.ymax - {geom}.ymin, {2.0 ** (_MIN_SIZE_EXPONENT - 1)}D)))) + 1"


def _join_staged_sides(
    left: StagedFrame,
    right: StagedFrame,
    geom_a: str,
    geom_b: str,
    predicate: Predicate,
) -> DataFrame:
    typical_sizes = [
        side.metrics["typical_size"] for side in (left, right) if side.metrics["sizes"]
    ]
    base_level = math.ceil(max(typical_sizes, default=0))
    left_cells = _explode_to_cells(left, geom_a, base_level, right)
    right_cells = _explode_to_cells(right, geom_b, base_level, left)
    is_reference_cell = f"""{bounds_meet.sql(geom_a, geom_b)} AND (_at_home_{geom_a} OR _at_home_{geom_b})
        AND floor(greatest({geom_a}.xmin, {geom_b}.xmin) / pow(2, _level)) = _column
        AND floor(greatest({geom_a}.ymin, {geom_b}.ymin) / pow(2, _level)) = _row"""
    build, probe = sorted((left_cells, right_cells), key=lambda side: side.size)
    may_be_skewed = left.rows * right.rows > PAIRS_PER_TASK.value(
        left.frame.sparkSession
    )
    pairs = balanced_join(
        probe.frame,
        build,
        _CELL_KEY_COLUMNS,
        "inner",
        F.expr(is_reference_cell) & predicate(geom_a, geom_b),
        may_be_skewed,
    )
    return pairs.select(*left.frame.columns, *right.frame.columns)


def _choose_grid_levels(sizes: Iterable[int], base_level: int) -> dict[int, int]:
    """Map each geometry size to the finest grid level at which it is at most 2**_MAX_CELL_SPAN cells wide."""
    return {
        size: base_level
        + _LEVEL_STEP
        * max(math.ceil((size - base_level - _MAX_CELL_SPAN) / _LEVEL_STEP), 0)
        for size in sizes
    }


def _explode_to_cells(
    side: StagedFrame, geom: str, base_level: int, other: StagedFrame
) -> StagedFrame:
    """Explode each row to the cells its bounding box touches, at its own level and the other side's coarser levels."""
    own_levels = _choose_grid_levels(side.metrics["sizes"] or [base_level], base_level)
    other_levels = set(_choose_grid_levels(other.metrics["sizes"], base_level).values())
    levels_by_size = {
        size: [own_level, *sorted(level for level in other_levels if level > own_level)]
        for size, own_level in own_levels.items()
    }
    map_entries = ", ".join(
        f"{size}, array({', '.join(map(str, levels))})"
        for size, levels in levels_by_size.items()
    )

    def explode_axis_sql(axis: str) -> str:
        return f"explode(sequence(floor({geom}.{axis}min / pow(2, _level)), floor({geom}.{axis}max / pow(2, _level))))"

    cells = (
        side.frame.filter(has_vertices(geom))
        .selectExpr(
            "*",
            f"posexplode(map({map_entries})[{_size_exponent_sql(geom)}]) AS (_visit, _level)",
        )
        .selectExpr("*", f"{explode_axis_sql('x')} AS _column")
        .selectExpr(
            "* EXCEPT (_visit)",
            f"_visit = 0 AS _at_home_{geom}",
            f"{explode_axis_sql('y')} AS _row",
        )
    )
    max_copies = max(
        sum((2 ** max(size - level, 0) + 1) ** 2 for level in levels)
        for size, levels in levels_by_size.items()
    )
    return side.derive(cells, max_copies)
