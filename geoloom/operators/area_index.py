"""Spatial index for joining a large table to polygons of any complexity in a single pass.

Polygons are subdivided into small pieces (see `area_pieces`), and rows are equi-joined to them by grid window. Most
matches are resolved by a bitmask in generated code; only rows near a boundary are tested against the piece's few edges.

Each row maps to exactly one window, so it needs no replication or deduplication, and no shuffle as long as the index is
small enough to broadcast. To support lines and polygons, windows overlap and come in several sizes: a shape is assigned
to the window containing its south-west corner, at a level where it fits within the overlap.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geoloom.functions.arrays import GeometryArray
from geoloom.functions.geometry import Box, has_vertices, is_polygonal
from geoloom.functions.predicates import INSIDE, ON_BOUNDARY, locate, meets_box
from geoloom.functions.topology import outline_relation
from geoloom.operators.area_pieces import WINDOW_SIZE, cut_pieces
from geoloom.operators.joins import stage_shapes
from geoloom.operators.keyed import balanced_join
from geoloom.runtime.staging import StagedFrame, stage
from geoloom.runtime.tasks import (
    Batches,
    map_batches,
    use_small_batches,
    with_column_once,
)

_KEY_COLUMNS = ("_level", "_column", "_row")
_VALUE_COLUMNS = ("_border", "_inside", "_edges")
_PIECE_SCHEMA = """_level int, _column bigint, _row bigint, _border bigint, _inside bigint,
    _edges array<struct<x1: double, y1: double, x2: double, y2: double>>"""

# The grid cell size is 2**level. For shape joins, these set the window overlap in cells and the step between levels.
_OVERLAP = 2
_LEVEL_STEP = 2

# Maximum windows per polygon along each axis, which limits task memory during subdivision.
_MAX_WINDOWS = 512


def stage_areas(areas: DataFrame, geometry: str = "geometry") -> StagedFrame:
    """Run `stage_shapes` with the extra metrics that `AreaIndex` needs, for areas that are also used elsewhere."""
    g = geometry
    width = f"({g}.xmax - {g}.xmin)"
    height = f"({g}.ymax - {g}.ymin)"
    num_vertices = f"greatest(sum(array_size(flatten(flatten({g}.parts)))), 1)"
    # Aim for a few edges per window, with no more windows than vertices.
    window_size = f"""greatest(6 * sum({width} + {height}) / {num_vertices}, sqrt(sum({width} * {height}) / {num_vertices}),
        max(greatest({width}, {height})) / {_MAX_WINDOWS})"""
    bounds = f"array(min({g}.xmin), min({g}.ymin), max({g}.xmax), max({g}.ymax))"
    return stage_shapes(
        areas, geometry, window=F.expr(window_size), bounds=F.expr(bounds)
    )


class AreaIndex:
    """A polygon index for spatial joins. Each polygon's attribute columns are added to the rows that match it.

    `largest_shape` is an upper bound on the width and height of the shapes to join; leave it at 0 to join only points.
    """

    def __init__(
        self,
        areas: DataFrame | StagedFrame,
        geometry: str = "geometry",
        largest_shape: float = 0.0,
    ):
        polygons = (
            areas if isinstance(areas, StagedFrame) else stage_areas(areas, geometry)
        )
        self._areas = polygons.rows
        self.bounds = Box(*(bound or 0.0 for bound in polygons.metrics["bounds"]))
        self._stride = WINDOW_SIZE - _OVERLAP if largest_shape else WINDOW_SIZE
        self._levels = [
            math.ceil(math.log2((polygons.metrics["window"] or 1) / WINDOW_SIZE))
        ]
        while _OVERLAP * 2.0 ** self._levels[-1] < largest_shape:
            self._levels.append(self._levels[-1] + _LEVEL_STEP)

        subdivide = functools.partial(
            _subdivide_areas,
            geometry=geometry,
            levels=self._levels,
            stride=self._stride,
        )
        attributes = [
            field for field in polygons.frame.schema if field.name != geometry
        ]
        non_empty = polygons.frame.filter(
            f"{is_polygonal.sql(geometry)} AND {has_vertices.sql(geometry)}"
        )
        self._pieces = stage(
            map_batches(
                non_empty,
                subdivide,
                StructType(attributes + StructType.fromDDL(_PIECE_SCHEMA).fields),
            )
        )

    def join_points(
        self,
        points: DataFrame,
        x: str,
        y: str,
        boundary: bool = False,
        how: str = "inner",
    ) -> DataFrame:
        """Join each point (x, y) to the areas that contain it. Boundary points match only if `boundary` is set."""
        xmin, ymin, xmax, ymax = self.bounds
        in_bounds = (
            f"{x} >= {xmin}D AND {x} <= {xmax}D AND {y} >= {ymin}D AND {y} <= {ymax}D"
        )
        cell_size = f"{2.0 ** self._levels[0]}D"
        bit_index = f"{WINDOW_SIZE} * {self._offset(y, cell_size, '_row')} + {self._offset(x, cell_size, '_column')}"
        edge_test = (
            f"{locate.sql('_edges', x, y)} >= {ON_BOUNDARY if boundary else INSIDE}"
        )
        condition = f"IF(getbit(_border, {bit_index}) = 1, {edge_test}, getbit(_inside, {bit_index}) = 1)"
        if how in ("inner", "semi"):
            points, in_bounds = points.filter(in_bounds), "true"
        window = (
            f"IF({in_bounds}, floor(floor({axis} / {cell_size}) / {self._stride}), NULL)"
            for axis in (x, y)
        )
        keyed = points.selectExpr(
            "*",
            *(
                f"{value} AS {key}"
                for key, value in zip(_KEY_COLUMNS, (self._levels[0], *window))
            ),
        )
        return balanced_join(
            keyed, self._pieces, _KEY_COLUMNS, how, F.expr(condition)
        ).drop(*_KEY_COLUMNS, *_VALUE_COLUMNS)

    def relate_shapes(self, shapes: DataFrame, geometry: str = "geometry") -> DataFrame:
        """Join each shape to the areas it intersects, adding the area's `relation` to the shape (see `topology`)."""
        g, cell_size = geometry, "pow(2, _level)"
        extent = f"greatest({g}.xmax - {g}.xmin, {g}.ymax - {g}.ymin)"
        level_cases = (
            f"WHEN {extent} < {(WINDOW_SIZE - self._stride) * 2.0**level}D THEN {level}"
            for level in self._levels
        )
        oversize_case = f"WHEN {extent} >= 0 THEN raise_error('A shape is larger than the area index was built for')"
        level = F.expr(f"CASE {' '.join(level_cases)} {oversize_case} END")
        with_level = with_column_once(
            shapes.filter(meets_box(g, *self.bounds)), "_level", level
        )
        keyed = with_level.selectExpr(
            "*",
            f"floor(floor({g}.xmin / {cell_size}) / {self._stride}) AS _column",
            f"floor(floor({g}.ymin / {cell_size}) / {self._stride}) AS _row",
        )

        west, east = (
            self._offset(f"{g}.{bound}", cell_size, "_column")
            for bound in ("xmin", "xmax")
        )
        south, north = (
            self._offset(f"{g}.{bound}", cell_size, "_row")
            for bound in ("ymin", "ymax")
        )
        one_bit_per_row = f"shiftright({0x0101010101010101}L, {WINDOW_SIZE} * ({WINDOW_SIZE - 1} - {north} + {south}))"
        bbox_mask = f"shiftleft((shiftleft(2L, {east}) - shiftleft(1L, {west})) * {one_bit_per_row}, {WINDOW_SIZE} * {south})"
        may_intersect = F.expr("_covered & (_border | _inside) != 0")
        pairs = balanced_join(
            keyed.selectExpr("*", f"{bbox_mask} AS _covered"),
            self._pieces,
            _KEY_COLUMNS,
            condition=may_intersect,
        )
        at_border = "_covered & _border != 0"
        edge_test_columns = {
            "_at_border": F.expr(at_border),
            "_edges": F.expr(f"IF({at_border}, _edges, array())"),
        }
        pairs = pairs.withColumns(edge_test_columns).drop(
            *_KEY_COLUMNS, "_border", "_inside", "_covered", "relation"
        )
        # Pass entire rows through Python. A scalar UDF would buffer them on the heap until their results arrive, and
        # with results this small Spark sends most of a partition before reading any back.
        use_small_batches(shapes.sparkSession)
        schema = StructType(list(pairs.drop(*edge_test_columns).schema)).add(
            "relation", "string"
        )
        return map_batches(
            pairs, functools.partial(_compute_relations, geometry=g), schema
        )

    def filter_shapes(
        self, shapes: DataFrame, key_columns: Sequence[str], geometry: str = "geometry"
    ) -> DataFrame:
        """Return the rows whose shape intersects any area. `key_columns` must uniquely identify a row."""
        matches = self.relate_shapes(shapes, geometry).select(*shapes.columns)
        return matches.dropDuplicates(list(key_columns)) if self._areas > 1 else matches

    def _offset(self, coordinate: str, cell_size: str, window: str) -> str:
        """Build SQL for a coordinate's cell offset within its window along one axis."""
        return f"int(floor({coordinate} / {cell_size}) - {self._stride} * {window})"


def _subdivide_areas(
    batches: Batches, geometry: str, levels: list[int], stride: int
) -> Batches:
    for batch in batches:
        polygon_edges = GeometryArray.from_arrow(batch[geometry]).edges()
        attributes = {
            name: batch[name] for name in batch.column_names if name != geometry
        }
        for level in levels:
            area_idx, pieces = cut_pieces(*polygon_edges, 2.0**level, stride)
            piece_attributes = {
                name: values.take(area_idx) for name, values in attributes.items()
            }
            yield pa.record_batch(
                {
                    **piece_attributes,
                    "_level": pa.repeat(pa.scalar(level, pa.int32()), len(area_idx)),
                    **pieces,
                }
            )


def _compute_relations(batches: Batches, geometry: str) -> Batches:
    """Yield intersecting pairs with their spatial relation. A shape that is not at a border is contained in its area."""
    for batch in batches:
        at_border = batch["_at_border"]
        border_relations = outline_relation.kernel(
            batch["_edges"].filter(at_border), batch[geometry].filter(at_border)
        )
        relation = pc.replace_with_mask(
            pa.repeat("contains", len(batch)), at_border, border_relations
        )
        with_relation = batch.drop_columns(["_at_border", "_edges"]).append_column(
            "relation", relation
        )
        yield with_relation.filter(pc.not_equal(relation, "disjoint"))
