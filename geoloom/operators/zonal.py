"""Zonal statistics for polygon, line and point zones.

Zones are matched to tiles using only the tile footprints, then grouped into per-tile bundles and joined to the pixel
data. If the bundles are small enough to broadcast, the pixel data is not shuffled. Otherwise it is repartitioned with
a fixed number of tiles per task.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.functions.arrays import edges_from_arrow, counts_to_offsets
from geoloom.functions.geometry import dimension, edges
from geoloom.functions.pixels import Tile
from geoloom.functions.predicates import bounds_meet
from geoloom.functions.raster import TILE_SIZE, lon_lat_footprint, without_pixels
from geoloom.operators.joins import Predicate, spatial_join, stage_shapes
from geoloom.operators.tiling import TILE_KEY, explode_tiles
from geoloom.runtime.settings import PIXELS_PER_TASK
from geoloom.runtime.staging import StagedFrame, stage, estimate_task_count
from geoloom.runtime.tasks import Batches, map_batches, use_small_batches

# A tile's zones are split into bundles of roughly this cost, measured in edges.
_MAX_BUNDLE_COST = 200_000
_COST_PER_ZONE = 4
_COST_PER_FULL_TILE = 4_000

# Tiles with pixel data, or a loader that takes a DataFrame of tile keys and returns at least those tiles.
Tiles = DataFrame | Callable[[DataFrame], DataFrame]

_BUNDLE_KEY = (*TILE_KEY, "bundle")
_PARTIAL_STATS_SCHEMA = (
    "n_pixels bigint, min double, max double, sum double, values array<double>"
)


def tile_footprints(rasters: DataFrame, size: int = TILE_SIZE) -> DataFrame:
    """Replace the `raster` column with each tile's key and `footprint`, without reading pixel data."""
    tiles = explode_tiles(
        rasters.withColumn("raster", without_pixels("raster")), size, size
    )
    return tiles.withColumn("footprint", lon_lat_footprint("raster")).drop("raster")


def match_tiles(
    zones: DataFrame | StagedFrame,
    geometry: str,
    footprints: DataFrame,
    predicate: Predicate = bounds_meet,
) -> DataFrame:
    """Join zones to `tile_footprints` on bounding-box intersection, or on a stricter `predicate`."""
    return spatial_join(
        zones, stage_shapes(footprints, "footprint"), geometry, "footprint", predicate
    )


def zonal_stats(
    matches: DataFrame, geometry: str, tiles: Tiles, group_columns: Sequence[str]
) -> DataFrame:
    """Compute `n_pixels`, `min`, `max` and `sum` of the valid first-band pixels selected by each group of `matches`.

    A polygon selects pixels whose centre is strictly inside it, a line selects pixels it intersects, and a point
    selects the pixel that contains it. Each pixel is counted once per group. A group with no pixels has a count of 0
    and null statistics. `tiles` must have the tile size that was used to build `matches`.
    """
    partial_stats = _aggregate_by_tile(
        matches, geometry, tiles, group_columns, keep_values=False
    )
    agg_exprs = (
        "sum(n_pixels) AS n_pixels",
        "min(min) AS min",
        "max(max) AS max",
        "sum(sum) AS sum",
    )
    return partial_stats.groupBy(*group_columns).agg(*map(F.expr, agg_exprs))


def zone_pixels(
    matches: DataFrame, geometry: str, tiles: Tiles, group_columns: Sequence[str]
) -> DataFrame:
    """Return the pixels that `zonal_stats` selects, one `value` per row, for custom aggregations."""
    return _aggregate_by_tile(
        matches, geometry, tiles, group_columns, keep_values=True
    ).select(*group_columns, F.explode("values").alias("value"))


def _aggregate_by_tile(
    matches: DataFrame,
    geometry: str,
    tiles: Tiles,
    group_columns: Sequence[str],
    keep_values: bool,
) -> DataFrame:
    edges_in_y_range = f"""filter({edges.sql(geometry)}, _edge ->
        greatest(_edge.y1, _edge.y2) >= footprint.ymin AND least(_edge.y1, _edge.y2) <= footprint.ymax)"""
    coverage = " * ".join(
        f"least(({geometry}.{axis}max - {geometry}.{axis}min) / (footprint.{axis}max - footprint.{axis}min), 1)"
        for axis in "xy"
    )
    zones = matches.selectExpr(
        *TILE_KEY,
        f"struct({', '.join(group_columns)}) AS tag",
        f"{dimension.sql(geometry)} AS dimension",
        f"{edges_in_y_range} AS edges",
        f"{coverage} AS covered",
    )
    cost = F.expr(
        f"sum(size(edges) + {_COST_PER_ZONE} + {_COST_PER_FULL_TILE} * covered)"
    )
    staged = stage(zones, work=cost)
    bundled = staged.frame.withColumn("bundle", F.lit(0))
    if (staged.metrics["work"] or 0) > _MAX_BUNDLE_COST:
        bundle_counts = staged.frame.groupBy(*TILE_KEY).agg(
            F.ceil(cost / _MAX_BUNDLE_COST).alias("bundles")
        )
        bundled = bundled.join(
            staged.derive(bundle_counts.filter("bundles > 1")).join_side(),
            list(TILE_KEY),
            "left",
        )
        bundled = bundled.withColumn(
            "bundle", F.expr("pmod(xxhash64(tag), coalesce(bundles, 1))")
        )

    use_small_batches(matches.sparkSession)
    tiles_with_zones = _join_zone_bundles(tiles, staged.derive(bundled)).select(
        "raster", "zones"
    )
    schema = (
        f"tag {zones.schema['tag'].dataType.simpleString()}, {_PARTIAL_STATS_SCHEMA}"
    )
    partial_stats = map_batches(
        tiles_with_zones,
        functools.partial(_summarise_batches, keep_values=keep_values),
        schema,
    )
    return partial_stats.selectExpr("tag.*", "* EXCEPT (tag)")


def _join_zone_bundles(tiles: Tiles, zones: StagedFrame) -> DataFrame:
    """Return one row per bundle of `zones`, joined to its tile."""
    zone_list = F.expr(
        "collect_list(struct(tag, to_json(tag) AS name, dimension, edges)) AS zones"
    )
    bundles = zones.derive(zones.frame.groupBy(*_BUNDLE_KEY).agg(zone_list), 2)
    if bundles.fits_broadcast:
        return _load_required_tiles(tiles, zones).join(
            bundles.join_side(), list(TILE_KEY)
        )
    # The keys are much smaller than the bundles, so they can still filter the tiles before pixel data is shuffled.
    keys = stage(zones.frame.select(*_BUNDLE_KEY).distinct())
    replicated_tiles = _load_required_tiles(tiles, keys).join(
        keys.join_side(), list(TILE_KEY)
    )
    num_partitions = estimate_task_count(
        replicated_tiles.sparkSession, keys.rows * TILE_SIZE**2, PIXELS_PER_TASK
    )
    replicated_tiles, shuffled_bundles = (
        side.repartition(num_partitions, *_BUNDLE_KEY)
        for side in (replicated_tiles, bundles.frame)
    )
    return replicated_tiles.join(shuffled_bundles.hint("merge"), list(_BUNDLE_KEY))


def _load_required_tiles(tiles: Tiles, required_keys: StagedFrame) -> DataFrame:
    if isinstance(tiles, DataFrame):
        return tiles
    return tiles(
        required_keys.derive(
            required_keys.frame.select(*TILE_KEY).distinct()
        ).join_side()
    )


def _summarise_batches(batches: Batches, keep_values: bool) -> Batches:
    for batch in batches:
        for raster, zones in zip(batch["raster"], batch["zones"]):
            yield _summarise_tile(Tile.from_arrow(raster), zones.values, keep_values)


def _summarise_tile(
    tile: Tile, zones: pa.StructArray, keep_values: bool
) -> pa.RecordBatch:
    group_keys, json_keys, dimensions, edge_lists = zones.flatten()
    edge_zone_indices, endpoints = edges_from_arrow(edge_lists)
    zone_indices, pixel_indices = tile.select(
        edge_zone_indices, dimensions.to_numpy()[edge_zone_indices], endpoints
    )

    first_in_group = pc.index_in(json_keys, json_keys).to_numpy().astype(np.int64)
    if (first_in_group != np.arange(len(zones))).any() or (
        np.diff(zone_indices) < 0
    ).any():
        zone_indices, pixel_indices = np.divmod(
            np.unique(first_in_group[zone_indices] * tile.values.size + pixel_indices),
            tile.values.size,
        )

    values = tile.values.ravel()[pixel_indices]
    counts = np.bincount(zone_indices, minlength=len(zones))
    offsets = counts_to_offsets(counts)
    columns = {"tag": group_keys, "n_pixels": counts}
    for name, ufunc in (("min", np.minimum), ("max", np.maximum), ("sum", np.add)):
        statistic = np.zeros(len(zones))
        statistic[counts > 0] = ufunc.reduceat(values, offsets[:-1][counts > 0])
        columns[name] = pa.array(statistic, mask=counts == 0)
    columns["values"] = pa.ListArray.from_arrays(
        pa.array(offsets * keep_values, pa.int32()), values
    )
    return pa.record_batch(columns)
