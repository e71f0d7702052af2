"""Per-country extracts of the map features and hazard rasters used to score road risk."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions.geometry import WORLD_BOUNDS, get_bounds_columns
from geoloom.functions.raster import lon_lat_footprint
from geoloom.functions.wkb import with_geometry
from geoloom.operators.area_index import AreaIndex
from geoloom.plans import inputs
from geoloom.runtime.staging import stage
from geoloom.runtime.tasks import with_column_once

log = logging.getLogger(__name__)

FEATURE_KEY = ["layer", "id"]

# The map layer and the classes that make up each kind of asset.
ASSETS = {
    "motorway": ("road", ("motorway",)),
    "home": ("building", inputs.HOME_CLASSES),
    "repair": ("place", inputs.REPAIR_CATEGORIES),
    "emergency": ("place", inputs.EMERGENCY_CATEGORIES),
}


class CountryFilter:
    """Spatial filter for a country. Geometries that intersect it are kept whole, not clipped."""

    def __init__(self, spark: SparkSession, data_dir: str, code: str):
        self.spark = spark
        self.data_dir = data_dir
        self.code = code
        areas = inputs.table(spark, data_dir, "division_areas").filter(
            "subtype = 'country'"
        )
        boundaries = with_geometry(
            areas.filter(F.col("country") == code).select("geometry")
        )
        self._area = AreaIndex(
            boundaries, largest_shape=WORLD_BOUNDS.xmax - WORLD_BOUNDS.xmin
        )
        self.bounds = self._area.bounds

    def touching(self, features: DataFrame) -> DataFrame:
        """Return the map features whose `geometry` intersects the country."""
        return self._area.filter_shapes(features, FEATURE_KEY)

    def touching_rasters(self, rasters: DataFrame) -> DataFrame:
        """Return the rows whose `raster` footprint intersects the country."""
        with_footprints = with_column_once(
            rasters, "footprint", lon_lat_footprint("raster")
        )
        return self._area.filter_shapes(with_footprints, ["path"], "footprint").drop(
            "footprint"
        )

    def assets(
        self, kinds: Sequence[str] = tuple(ASSETS), read=inputs.table
    ) -> DataFrame:
        """Extract and checkpoint the country's assets of the given kinds, logging the count of each kind."""
        layers = list(dict.fromkeys(ASSETS[kind][0] for kind in kinds))
        features = classify_assets(
            inputs.read_map_features(
                self.spark, self.data_dir, layers, read, self.bounds
            ),
            kinds,
        )
        counts = {kind: F.count_if(F.col("asset") == kind) for kind in kinds}
        extract = stage(self.touching(inputs.decode_features(features)), **counts)
        log.info("Assets in %s: %s", self.code, extract.metrics)
        return extract.frame


def classify_assets(
    features: DataFrame, kinds: Sequence[str] = tuple(ASSETS)
) -> DataFrame:
    """Filter map features to the given asset kinds and add each feature's kind as `asset`."""
    conditions = {
        kind: f"layer = '{layer}' AND class IN ({', '.join(map(repr, classes))})"
        for kind, (layer, classes) in ASSETS.items()
        if kind in kinds
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{kind}'" for kind, condition in conditions.items()
    )
    return features.filter(" OR ".join(conditions.values())).selectExpr(
        "*", f"CASE {when_clauses} END AS asset"
    )


def country_asset_extract(
    spark: SparkSession, data_dir: str, country: str = "NL"
) -> DataFrame:
    """Return a country's motorways, homes, repair shops and emergency services, with their bounds.

    Also registers a temporary view per kind, such as `motorway_assets`, that includes the geometry.
    """
    assets = CountryFilter(spark, data_dir, country).assets(read=inputs.catalog_table)
    for kind in ASSETS:
        assets.filter(F.col("asset") == kind).drop(
            "asset", "layer"
        ).createOrReplaceTempView(f"{kind}_assets")
    return assets.selectExpr(
        "asset AS layer", "id", "class AS category", *get_bounds_columns("geometry")
    )
