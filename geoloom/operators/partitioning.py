"""Spatial partitioning of the globe that adapts to the data distribution."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions.cells import grid_index
from geoloom.functions.geometry import WORLD_BOUNDS, Box
from geoloom.runtime.staging import stage

_QUANTILE_ACCURACY = 1_000


@dataclass(frozen=True)
class RectanglePartitioner:
    """Partitions the globe into vertical strips and each strip into rectangles, with IDs assigned strip by strip.

    A rectangle's west and south edges are inclusive. Its east and north edges are exclusive except at the world bounds.
    """

    x_cuts: tuple[float, ...]
    y_cuts: tuple[tuple[float, ...], ...]

    @classmethod
    def balanced(
        cls,
        points: DataFrame,
        x: str,
        y: str,
        num_strips: int,
        partitions_per_strip: int,
    ) -> RectanglePartitioner:
        """Split at quantiles, as in sort-tile-recursive (STR) packing, so partitions have roughly equal row counts."""
        x_cuts = _make_distinct_boundaries(
            points.agg(_approx_quantiles(x, num_strips)).first()[0],
            num_strips,
            WORLD_BOUNDS.xmin,
            WORLD_BOUNDS.xmax,
        )
        y_quantiles = dict(
            points.groupBy(F.expr(_bucket_index_sql(x, x_cuts)).alias("strip"))
            .agg(_approx_quantiles(y, partitions_per_strip))
            .collect()
        )
        y_cuts = (
            _make_distinct_boundaries(
                y_quantiles.get(strip),
                partitions_per_strip,
                WORLD_BOUNDS.ymin,
                WORLD_BOUNDS.ymax,
            )
            for strip in range(num_strips)
        )
        return cls(x_cuts, tuple(y_cuts))

    def number_of(self, x: str, y: str) -> Column:
        """Return the ID of the partition that contains the point (x, y)."""
        when_clauses = (
            f"WHEN {n} THEN {n * (len(cuts) + 1)} + {_bucket_index_sql(y, cuts)}"
            for n, cuts in enumerate(self.y_cuts)
        )
        return F.expr(
            f"CASE {_bucket_index_sql(x, self.x_cuts)} {' '.join(when_clauses)} END"
        )

    def to_frame(self, spark: SparkSession, id_col: str) -> DataFrame:
        """Return a DataFrame with each partition's ID (in `id_col`) and bounding box."""
        xs = WORLD_BOUNDS.xmin, *self.x_cuts, WORLD_BOUNDS.xmax
        boxes = [
            Box(west, south, east, north)
            for west, east, cuts in zip(xs, xs[1:], self.y_cuts)
            for south, north in zip(
                (WORLD_BOUNDS.ymin, *cuts), (*cuts, WORLD_BOUNDS.ymax)
            )
        ]
        table = pa.Table.from_pylist([box._asdict() for box in boxes])
        return spark.createDataFrame(
            table.add_column(0, id_col, pa.array(range(len(boxes)), pa.int32()))
        )


def build_quadtree_leaves(
    points: DataFrame, x: str, y: str, target_partitions: int, max_depth: int
) -> DataFrame:
    """Build a global quadtree, splitting cells with more than 1 / `target_partitions` of the rows, up to `max_depth`.

    Return `(quadkey, depth, num, xmin, ymin, xmax, ymax)` for each non-empty leaf. Quadkey digits 0 to 3 denote
    south-west, south-east, north-west and north-east. Counts for all depths are computed in a single scan.
    """
    finest_counts = points.groupBy(
        grid_index(x, 180, max_depth).alias("i"),
        grid_index(y, 90, max_depth).alias("j"),
    ).count()
    ancestors = finest_counts.selectExpr(
        "*", f"explode(sequence(0, {max_depth})) AS depth"
    ).selectExpr(
        "depth",
        f"shiftright(i, {max_depth} - depth) AS i",
        f"shiftright(j, {max_depth} - depth) AS j",
        "count",
    )
    cells = stage(
        ancestors.groupBy("depth", "i", "j").agg(F.sum("count").alias("num")),
        total=F.max("num"),
    )
    is_split = f"num * {target_partitions} > {cells.metrics['total'] or 0} AND depth < {max_depth}"

    # Fewer than `target_partitions` cells are split at each depth, so their children are few enough to broadcast.
    children = cells.frame.filter(is_split).selectExpr(
        "*", "explode(sequence(0, 3)) AS digit"
    )
    children = children.selectExpr(
        "depth + 1 AS depth", "2 * i + (digit & 1) AS i", "2 * j + digit div 2 AS j"
    )
    tree_nodes = cells.frame.join(
        F.broadcast(children), ["depth", "i", "j"], "semi"
    ).union(cells.frame.filter("depth = 0"))
    digits = (
        "transform(sequence(depth - 1, 0), bit -> getbit(i, bit) + 2 * getbit(j, bit))"
    )
    return tree_nodes.filter(f"NOT ({is_split})").selectExpr(
        f"IF(depth = 0, '', array_join({digits}, '')) AS quadkey",
        "depth",
        "num",
        "i * 360 / pow(2, depth) - 180 AS xmin",
        "j * 180 / pow(2, depth) - 90 AS ymin",
        "(i + 1) * 360 / pow(2, depth) - 180 AS xmax",
        "(j + 1) * 180 / pow(2, depth) - 90 AS ymax",
    )


def _approx_quantiles(column: str, num_buckets: int) -> Column:
    return F.percentile_approx(
        column, [i / num_buckets for i in range(1, num_buckets + 1)], _QUANTILE_ACCURACY
    )


def _make_distinct_boundaries(
    quantiles: list[float] | None, num_buckets: int, low: float, high: float
) -> tuple[float, ...]:
    """Return `num_buckets` - 1 distinct split points between `low` and `high`.

    If quantiles are duplicated or missing, the widest gap is bisected until there are enough.
    """
    boundaries = sorted({low, high, *(quantiles or [])[:-1]})
    while len(boundaries) <= num_buckets:
        start, end = max(
            zip(boundaries, boundaries[1:]), key=lambda gap: gap[1] - gap[0]
        )
        boundaries = sorted([*boundaries, (start + end) / 2])
    return tuple(boundaries[1:-1])


def _bucket_index_sql(column: str, cuts: tuple[float, ...]) -> str:
    return " + ".join(["0", *(f"int({column} >= {cut!r}D)" for cut in cuts)])
