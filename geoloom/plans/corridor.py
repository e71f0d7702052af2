"""Grid cells along a country's motorways, with per-cell asset and hazard metrics."""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions.geometry import get_bounds_columns
from geoloom.functions.predicates import bounds_meet
from geoloom.functions.topology import meets, overlaps
from geoloom.functions.wkt import to_wkt
from geoloom.operators.area_index import AreaIndex, stage_areas
from geoloom.operators.grids import Grid, HexGrid
from geoloom.operators.joins import Predicate, spatial_join, stage_shapes
from geoloom.operators.zonal import match_tiles, tile_footprints, zonal_stats
from geoloom.plans import inputs
from geoloom.plans.assets import CountryFilter
from geoloom.plans.hazard_maps import HazardMaps
from geoloom.runtime.staging import StagedFrame, run_concurrently

# The return periods, in years, for which there are flood maps.
RETURN_PERIODS = (10, 20, 30, 40, 50, 75, 100, 200, 500)

# Name of the count column for each kind of asset.
ASSET_COUNTS = {
    "repair": "service_stations",
    "emergency": "emergency_services",
    "home": "res_building",
}


class Corridor:
    """Grid cells that intersect a motorway in `assets`, optionally restricted to the cells in `only`.

    `cells` has the grid keys, `outline`, `n_segments`, `top_speed` (the highest speed limit among those segments) and
    `first_speed` (the limit of the segment with the lowest ID). Metric methods return rows only for cells with matches.
    """

    def __init__(
        self,
        country: CountryFilter,
        assets: DataFrame,
        grid: Grid,
        only: StagedFrame | None = None,
    ):
        self.country = country
        self.assets = assets
        self.keys = list(grid.keys)
        motorways = assets.filter("asset = 'motorway'").select(
            "id", "speed_limit", "geometry"
        )
        candidates = only or stage_shapes(
            grid.cells_near(motorways, "geometry"), "outline"
        )
        segments_by_cell = spatial_join(
            motorways, candidates, "geometry", "outline", meets
        ).groupBy(*self.keys)
        speed_aggs = F.max("speed_limit").alias("top_speed"), F.min_by(
            "speed_limit", "id"
        ).alias("first_speed")
        cells = segments_by_cell.agg(
            F.count("*").alias("n_segments"), *speed_aggs
        ).withColumn("outline", grid.outline())
        self.cells = stage_areas(cells, "outline")

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        data_dir: str,
        country_code: str,
        grid: Grid,
        roads_only: bool = False,
    ) -> Corridor:
        """Build a country's corridor. `roads_only` skips extracting the assets that `asset_counts` needs."""
        country = CountryFilter(spark, data_dir, country_code)
        return cls(
            country,
            country.assets(["motorway"]) if roads_only else country.assets(),
            grid,
        )

    def measure(self, *metric_fns: Callable[[], DataFrame]) -> DataFrame:
        """Run the metric functions concurrently and left-join their results to `cells`, leaving nulls if unmatched."""
        results = run_concurrently(self.country.spark, *metric_fns)
        return functools.reduce(
            lambda cells, metric_df: cells.join(metric_df, self.keys, "left"),
            results,
            self.cells.frame,
        )

    def asset_counts(self) -> DataFrame:
        """Count the assets whose centroid is strictly inside each cell, as the `ASSET_COUNTS` columns."""
        centroids = inputs.to_centroids(
            self.assets.filter("asset != 'motorway'").select("asset", "id", "geometry")
        )
        matches = AreaIndex(
            self.cells.select(*self.keys, "outline"), "outline"
        ).join_points(centroids, "x", "y")
        counts = (
            F.expr(f"count_if(asset = '{kind}') AS {name}")
            for kind, name in ASSET_COUNTS.items()
        )
        return matches.groupBy(*self.keys).agg(*counts)

    def flooded_pixels(
        self, maps: HazardMaps, periods: Sequence[int], prefix: str
    ) -> DataFrame:
        """Count valid flood pixels centred in each cell per return period; null if no map for it intersects the cell."""
        floods = maps.floods(periods).near(self.country.bounds)
        counts = zonal_stats(
            self._matches(floods, meets),
            "outline",
            floods.tiles,
            [*self.keys, "return_period"],
        )
        return self._by_period(counts, "n_pixels", periods, prefix)

    def flood_tiles(
        self, maps: HazardMaps, periods: Sequence[int], prefix: str
    ) -> DataFrame:
        """Count, per return period, the flood tiles that overlap each cell with neither covering the other."""
        matches = self._matches(
            maps.floods(periods).near(self.country.bounds).in_standard_tiles(), overlaps
        )
        return self._by_period(
            matches.withColumn("one", F.lit(1)), "one", periods, prefix
        )

    def landslide_classes(self, maps: HazardMaps) -> DataFrame:
        """Return the highest landslide class among the pixels centred in each cell.

        `max_class` uses all tiles, while `max_class_overlapping` uses only tiles that partially overlap the cell.
        """
        landslides = maps.landslides().near(self.country.bounds).in_standard_tiles()
        matches = self._matches(landslides, bounds_meet).withColumn(
            "overlapping", overlaps("footprint", "outline")
        )
        class_stats = zonal_stats(
            matches, "outline", landslides.tiles, [*self.keys, "overlapping"]
        )
        agg_exprs = (
            "int(max(max)) AS max_class",
            "int(max(max) FILTER (WHERE overlapping)) AS max_class_overlapping",
        )
        return class_stats.groupBy(*self.keys).agg(*map(F.expr, agg_exprs))

    def _matches(self, maps: HazardMaps, predicate: Predicate) -> DataFrame:
        footprints = tile_footprints(
            self.country.touching_rasters(maps.headers()), maps.tile_size
        )
        return match_tiles(self.cells, "outline", footprints, predicate)

    def _by_period(
        self, df: DataFrame, value_column: str, periods: Sequence[int], prefix: str
    ) -> DataFrame:
        pivoted = (
            df.groupBy(*self.keys)
            .pivot("return_period", list(periods))
            .sum(value_column)
        )
        return pivoted.withColumnsRenamed(
            {str(period): f"{prefix}{period}" for period in periods}
        )


def motorway_hex_grid(
    spark: SparkSession, data_dir: str, country: str = "NL", resolution: int = 6
) -> DataFrame:
    """Return every H3 hexagon that intersects a country's motorways, with its boundary and segment count."""
    cells = Corridor.of(
        spark, data_dir, country, HexGrid(resolution), roads_only=True
    ).cells.frame
    return cells.select(
        "h3",
        "n_segments",
        *get_bounds_columns("outline"),
        to_wkt("outline").alias("wkt"),
    )


def hex_features(
    spark: SparkSession, data_dir: str, country: str = "NL", resolution: int = 6
) -> DataFrame:
    """Return each motorway hexagon's highest speed limit and counts of repair shops, emergency services and homes."""
    corridor = Corridor.of(spark, data_dir, country, HexGrid(resolution))
    cells = corridor.measure(corridor.asset_counts).fillna(
        0, list(ASSET_COUNTS.values())
    )
    return cells.selectExpr("h3", "top_speed AS speed_limit", *ASSET_COUNTS.values())


def hex_landslide_class(
    spark: SparkSession, data_dir: str, country: str = "NL", resolution: int = 6
) -> DataFrame:
    """Return each motorway hexagon's highest landslide class, over all tiles and over partially overlapping tiles."""
    corridor = Corridor.of(
        spark, data_dir, country, HexGrid(resolution), roads_only=True
    )
    cells = corridor.measure(
        lambda: corridor.landslide_classes(HazardMaps.stored(spark, data_dir))
    )
    return cells.select("h3", "max_class", "max_class_overlapping")


def hex_flood_pivot(
    spark: SparkSession, data_dir: str, country: str = "NL", resolution: int = 6
) -> DataFrame:
    """Return each motorway hexagon's flooded pixel count, pivoted by return period; null where there is no map."""
    corridor = Corridor.of(
        spark, data_dir, country, HexGrid(resolution), roads_only=True
    )
    cells = corridor.measure(
        lambda: corridor.flooded_pixels(
            HazardMaps.stored(spark, data_dir), RETURN_PERIODS, "rp"
        )
    )
    return cells.select("h3", *(f"rp{period}" for period in RETURN_PERIODS))
