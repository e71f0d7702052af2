"""Input table schemas, readers and constants shared by the jobs.

Each table is stored in the data directory as `<name>.parquet`. Delivered files are either packed into such a table or
stored in a `<name>` folder.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions.geometry import Box, has_vertices, is_position
from geoloom.functions.measures import centroid
from geoloom.functions.predicates import meets_box
from geoloom.functions.wkb import with_geometry
from geoloom.runtime import storage
from geoloom.runtime.staging import repartition_small_scan
from geoloom.runtime.tasks import with_column_once
from geoloom.sources import catalog
from geoloom.sources.files import list_files
from geoloom.sources.geotiff import catalog_rasters

_SPEED_LIMITS_SCHEMA = """speed_limits array<struct<
    max_speed: struct<value: int, unit: string>, min_speed: struct<value: int, unit: string>>>"""

SCHEMAS = {
    "observations": """observation_id bigint, anonymized_longitude double, anonymized_latitude double,
        observed_at timestamp, common_name string, scientific_name string""",
    "city_stops": "stop_id bigint, route_id bigint, stop_no int, city string, longitude double, latitude double",
    "division_areas": "id string, geometry binary, country string, subtype string, region_code string, name string",
    "places": "id string, geometry binary, categories struct<primary: string, alternate: array<string>>, name string",
    "road_segments": f"id string, geometry binary, class string, {_SPEED_LIMITS_SCHEMA}",
    "buildings": "id string, geometry binary, class string, height double",
    "feature_changes": """change_id bigint, layer string, feature_id string, op string, changed_at timestamp,
        class string, wkt string""",
    "speed_limit_changes": f"change_id bigint, feature_id string, changed_at timestamp, {_SPEED_LIMITS_SCHEMA}",
    "hazard_rasters": """path string, width int, height int, x0 double, y0 double, dx double, dy double, nodata double,
        pixels array<double>""",
}

# Conventional names of the GeoParquet bounding box covering column for `geometry`. Missing columns are read as null.
COVERING_NAMES = ("bbox", "geometry_bbox")
_COVERING_TYPE = "struct<xmin: double, ymin: double, xmax: double, ymax: double>"
_COVERING_COLUMNS = "".join(f", {name} {_COVERING_TYPE}" for name in COVERING_NAMES)

# Source table and class column for each map layer.
LAYERS = {
    "place": ("places", "categories.primary"),
    "road": ("road_segments", "class"),
    "building": ("buildings", "class"),
    "division": ("division_areas", "subtype"),
}
FEATURE_LAYERS = ("place", "road", "building")

# Primary place categories for vehicle repair services.
REPAIR_CATEGORIES = (
    "truck_repair_and_services_for_businesses",
    "truck_repair",
    "transmission_repair",
    "oil_change_station",
    "brake_service_and_repair",
    "automotive_services_and_repair",
    "automotive_repair",
    "auto_glass_service",
    "auto_body_shop",
)

# Primary place categories for emergency services.
EMERGENCY_CATEGORIES = (
    "law_enforcement",
    "police_department",
    "air_ambulance",
    "disaster_response_services",
    "emergency_medicine",
    "emergency_roadside_service",
    "emergency_room",
    "fire_department",
    "hospital",
    "towing_service",
    "urgent_care_clinic",
)

# Residential building classes.
HOME_CLASSES = ("residential", "apartments")

# Bounding box around Phoenix, used to compare storage layouts.
STUDY_WINDOW = Box(-112.473156, 33.179649, -111.502991, 33.868652)

# Default centre point (in New York) and radius (in degrees) for proximity queries.
STUDY_POINT = (-73.96969, 40.749244)
STUDY_RADIUS = 0.25

POSITION_COLUMNS = ("longitude", "latitude")

# Maximum speed limit across all of a road's rules, without unit conversion.
MAX_SPEED_SQL = "array_max(speed_limits.max_speed.value)"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table(
    spark: SparkSession, data_dir: str, name: str, more_columns: str = ""
) -> DataFrame:
    """Read a raw input table from Parquet."""
    return spark.read.schema(SCHEMAS[name] + more_columns).parquet(
        table_path(data_dir, name)
    )


def catalog_table(
    spark: SparkSession, data_dir: str, name: str, more_columns: str = ""
) -> DataFrame:
    """Read a raw input table, registering it in the catalog so that it can later be queried with SQL."""
    location = storage.qualify_path(spark, table_path(data_dir, name))
    schema = SCHEMAS[name] + more_columns
    return catalog.declare_table(
        spark, catalog.build_table_name(spark, name, location), schema, location
    )


def resolve_files_root(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path to a set of delivered files: the file table if it exists, otherwise the folder."""
    file_table_path = table_path(data_dir, name)
    return (
        file_table_path
        if storage.exists(spark, file_table_path)
        else f"{data_dir}/{name}"
    )


def files(
    spark: SparkSession, data_dir: str, name: str, folder: str, suffixes: Sequence[str]
) -> DataFrame:
    return list_files(
        spark, resolve_files_root(spark, data_dir, name), folder, suffixes
    )


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, dfs)


def rename_position_columns(df: DataFrame) -> DataFrame:
    """Rename the coordinate columns of raw observations to `longitude` and `latitude`."""
    return df.withColumnsRenamed(
        {f"anonymized_{name}": name for name in POSITION_COLUMNS}
    )


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all observations, setting both coordinates to null unless they form a valid position."""
    df = rename_position_columns(table(spark, data_dir, "observations"))
    return df.withColumns(
        {
            name: F.when(is_position(*POSITION_COLUMNS), F.col(name))
            for name in POSITION_COLUMNS
        }
    )


def read_located_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the observations that have valid coordinates."""
    return rename_position_columns(table(spark, data_dir, "observations")).filter(
        is_position(*POSITION_COLUMNS)
    )


def decode_features(features: DataFrame) -> DataFrame:
    """Decode the WKB `geometry` column into typed geometry. For best performance, filter `features` first."""
    return with_geometry(repartition_small_scan(features, "id"))


def read_divisions(spark: SparkSession, data_dir: str, subtype: str) -> DataFrame:
    """Read the division areas of one subtype as `<subtype>_id` and decoded `geometry`."""
    areas = table(spark, data_dir, "division_areas").filter(F.col("subtype") == subtype)
    return decode_features(areas).select(F.col("id").alias(f"{subtype}_id"), "geometry")


def read_map_features(
    spark: SparkSession,
    data_dir: str,
    layers: Sequence[str] = FEATURE_LAYERS,
    read=table,
    near: Box | None = None,
) -> DataFrame:
    """Union the given layers into `(layer, id, class, speed_limit, geometry)` rows, leaving the geometry as WKB.

    If a layer has a column in `COVERING_NAMES`, its scan skips features whose bounding box does not intersect `near`.
    """

    def read_layer(name: str) -> DataFrame:
        source, class_column = LAYERS[name]
        speed_limit = MAX_SPEED_SQL if name == "road" else "int(NULL)"
        columns = (
            f"'{name}' AS layer",
            "id",
            f"{class_column} AS class",
            f"{speed_limit} AS speed_limit",
            "geometry",
        )
        if near is None:
            return read(spark, data_dir, source).selectExpr(*columns)
        bbox_filters = (
            f"({covering}.xmin IS NULL OR {meets_box.sql(covering, *near)})"
            for covering in COVERING_NAMES
        )
        return (
            read(spark, data_dir, source, _COVERING_COLUMNS)
            .filter(" AND ".join(bbox_filters))
            .selectExpr(*columns)
        )

    return union(map(read_layer, layers))


def to_centroids(features: DataFrame) -> DataFrame:
    """Replace `geometry` with its centroid `(x, y)`, which is null for null or empty geometry."""
    centroids = with_column_once(features, "geometry", centroid("geometry"))
    return centroids.selectExpr(
        "* EXCEPT (geometry)", "geometry.xmin AS x", "geometry.ymin AS y"
    )


def homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read residential buildings as `(id, x, y)`, using the centroid of each footprint."""
    buildings = table(spark, data_dir, "buildings").filter(
        F.col("class").isin(*HOME_CLASSES)
    )
    return to_centroids(decode_features(buildings.select("id", "geometry")))


def read_located_places(
    spark: SparkSession, data_dir: str, categories: Sequence[str] | None = None
) -> DataFrame:
    """Read places with non-empty geometry as `(id, x, y)`, optionally filtered by primary category."""
    places = table(spark, data_dir, "places")
    if categories is not None:
        places = places.filter(F.col("categories.primary").isin(*categories))
    located_places = decode_features(places).filter(has_vertices("geometry"))
    return located_places.selectExpr("id", "geometry.xmin AS x", "geometry.ymin AS y")


def read_tiff_catalog(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Read the header metadata of every .tif file under `folder` in the raster deliveries, searching recursively."""
    return catalog_rasters(files(spark, data_dir, "raster_files", folder, [".tif"]))
