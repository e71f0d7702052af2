"""Grids of analysis cells: squares and H3 hexagons."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import ClassVar, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoloom.functions import h3
from geoloom.functions.geometry import edges, is_polygonal, rectangle
from geoloom.runtime.staging import repartition_for_compute
from geoloom.runtime.tasks import Batches, map_batches, with_column_once

# H3 coverings are computed for square blocks a few cells wide, this many blocks at a time.
_BLOCKS_PER_CHUNK = 128

# A square is included in a covering if the geometry comes within this fraction of its side length.
_TOLERANCE = 1e-6


class Grid(Protocol):
    """A tessellation of the map into cells identified by the `keys` columns."""

    keys: ClassVar[tuple[str, ...]]

    def outline(self) -> Column:
        """Return the polygon of the cell identified by a row's `keys`."""

    def cell_of(self, x: str, y: str) -> list[Column]:
        """Return the `keys` of the single cell that contains the point (x, y)."""

    def cells_near(self, df: DataFrame, geometry: str) -> DataFrame:
        """Return the distinct `keys` and `outline` of all cells intersecting a geometry. May include nearby cells."""


@dataclass(frozen=True)
class SquareGrid:
    """A grid of square cells, each with its south-west corner at `(cell_x, cell_y) / cells_per_degree`."""

    cells_per_degree: int = 16
    keys: ClassVar = ("cell_x", "cell_y")

    def outline(self) -> Column:
        bounds = "cell_x", "cell_y", "(cell_x + 1)", "(cell_y + 1)"
        return rectangle(*(f"{bound} / {self.cells_per_degree}" for bound in bounds))

    def cell_of(self, x: str, y: str) -> list[Column]:
        indices = (
            F.floor(F.col(axis) * self.cells_per_degree).try_cast("int")
            for axis in (x, y)
        )
        return [index.alias(key) for index, key in zip(indices, self.keys)]

    def cells_near(self, df: DataFrame, geometry: str) -> DataFrame:
        squares = _get_covering_squares(df, geometry, 1 / self.cells_per_degree)
        return squares.selectExpr(
            "int(_column) AS cell_x", "int(_row) AS cell_y"
        ).withColumn("outline", self.outline())


@dataclass(frozen=True)
class HexGrid:
    """An H3 grid at one resolution, keyed by `h3`. Outlines connect boundary vertices with straight lon/lat lines."""

    resolution: int = 6
    keys: ClassVar = ("h3",)

    def outline(self) -> Column:
        return h3.h3_outline("h3")

    def cell_of(self, x: str, y: str) -> list[Column]:
        return [h3.h3_cell(x, y, self.resolution).alias("h3")]

    def cells_near(self, df: DataFrame, geometry: str) -> DataFrame:
        blocks = repartition_for_compute(
            _get_covering_squares(df, geometry, self._block_size), "_row", "_column"
        )
        cells = repartition_for_compute(
            map_batches(blocks, self._cells_in_blocks, "h3 bigint"), "h3"
        ).distinct()
        return with_column_once(cells, "outline", self.outline())

    def largest_cell(self, latitude: float) -> float:
        """Return an upper bound, in degrees, on the width and height of cells near geometries within +/- `latitude`."""
        spacing = h3.spacing_degrees(self.resolution)
        max_latitude = min(abs(latitude) + self._block_size + 2 * spacing, 90)
        return min(1.2 * spacing / math.cos(math.radians(max_latitude)), 360)

    @property
    def _block_size(self) -> float:
        return 2.0 ** round(math.log2(4 * h3.spacing_degrees(self.resolution)))

    def _cells_in_blocks(self, batches: Batches) -> Batches:
        size = self._block_size
        for batch in batches:
            for start in range(0, batch.num_rows, _BLOCKS_PER_CHUNK):
                x, y = (
                    indices.to_numpy() * size
                    for indices in batch.slice(start, _BLOCKS_PER_CHUNK).columns
                )
                yield pa.record_batch(
                    {
                        "h3": h3.get_covering_cells(
                            x, y, x + size, y + size, self.resolution
                        )
                    }
                )


def _get_covering_squares(df: DataFrame, geometry: str, size: float) -> DataFrame:
    """Return the closed squares `(_column, _row)` that cover points, line segments and polygon bounding boxes.

    Long segments are split into cell-sized steps so that a diagonal one does not select its entire bounding box.
    """
    shell_bounds = f"""transform(filter({geometry}.parts, _member -> size(_member) > 0), _member -> named_struct(
        'x1', array_min(_member[0].x), 'y1', array_min(_member[0].y),
        'x2', array_max(_member[0].x), 'y2', array_max(_member[0].y)))"""
    is_area = is_polygonal.sql(geometry)
    segments = df.selectExpr(
        f"{is_area} AS is_area",
        f"inline(IF({is_area}, {shell_bounds}, {edges.sql(geometry)}))",
    )
    steps = f"IF(is_area, 1, floor(least(abs(x2 - x1), abs(y2 - y1)) / {size}D) + 1) AS steps"
    squares = segments.selectExpr("*", steps).selectExpr(
        "*", "explode(sequence(1, steps)) AS step"
    )
    for axis, name in (("x", "_column"), ("y", "_row")):
        start, end = (
            f"({axis}1 + ({axis}2 - {axis}1) * {step} / steps) / {size}D"
            for step in ("(step - 1)", "step")
        )
        index_range = f"floor(least({start}, {end}) - {_TOLERANCE}D), floor(greatest({start}, {end}) + {_TOLERANCE}D)"
        squares = squares.selectExpr("*", f"explode(sequence({index_range})) AS {name}")
    return squares.select("_column", "_row").distinct()
