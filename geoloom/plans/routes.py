"""Jobs that build points, buffers and routes from city stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions.buffers import in_spheroid_buffer, spheroid_buffer
from geoloom.functions.geometry import is_position, num_vertices, point
from geoloom.functions.measures import area, length
from geoloom.functions.wkb import wkb_hex
from geoloom.functions.wkt import to_wkt
from geoloom.operators.aggregates import paths_to_linestring, collect_path, route_legs
from geoloom.operators.area_index import AreaIndex
from geoloom.operators.joins import get_max_extent, stage_shapes
from geoloom.operators.keyed import balanced_join
from geoloom.operators.proximity import distance_join
from geoloom.plans import inputs
from geoloom.plans.inputs import POSITION_COLUMNS
from geoloom.runtime.staging import checkpoint, repartition_small_scan, stage
from geoloom.runtime.tasks import with_column_once

STOP_ORDER = ("stop_no", "stop_id")

# Routes are sorted in chunks of this many stop numbers to distribute the work across tasks.
_STOPS_PER_CHUNK = 1024

# Beyond this latitude, a buffer is too close to a pole to be represented as a polygon in degrees.
_MAX_BUFFER_LATITUDE = 89

# Upper bound on the ratio of spherical distance to spheroidal distance.
_SPHERE_ERROR_FACTOR = 1.01


def city_buffers(
    spark: SparkSession, data_dir: str, metres: float = 1000.0
) -> DataFrame:
    """Return a spheroidal buffer around each stop as WKT, with its dimensions in degrees."""
    stops = _read_bufferable_stops(spark, data_dir).withColumn(
        "location", point(*POSITION_COLUMNS)
    )
    return with_column_once(
        stops, "buffer", spheroid_buffer("location", metres)
    ).select(
        "stop_id",
        "city",
        to_wkt("buffer").alias("wkt"),
        num_vertices("buffer").alias("n_vertices"),
        F.expr("buffer.xmax - buffer.xmin AS width_deg"),
        F.expr("buffer.ymax - buffer.ymin AS height_deg"),
        area("buffer").alias("area_deg2"),
    )


def places_in_city_buffers(
    spark: SparkSession, data_dir: str, metres: float = 1000.0
) -> DataFrame:
    """Count emergency services in each stop's buffer, boundary included. Duplicate positions are computed once."""
    stops = checkpoint(_read_bufferable_stops(spark, data_dir))
    services = (
        inputs.read_located_places(spark, data_dir, inputs.EMERGENCY_CATEGORIES)
        .groupBy("x", "y")
        .count()
    )
    centres = stops.select(*POSITION_COLUMNS).distinct()
    candidates = distance_join(
        centres, services, POSITION_COLUMNS, ("x", "y"), metres * _SPHERE_ERROR_FACTOR
    )
    count_in_buffer = F.when(
        in_spheroid_buffer(*POSITION_COLUMNS, metres, "x", "y"), F.col("count")
    )
    counts = stage(
        candidates.groupBy(*POSITION_COLUMNS).agg(
            F.sum(count_in_buffer).alias("n_emergency")
        )
    )
    return (
        balanced_join(stops, counts, POSITION_COLUMNS, "left")
        .select("stop_id", "city", "n_emergency")
        .fillna(0)
    )


def city_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a linestring for each route with at least two stops, with its first city, last city and length."""
    sort_key = F.struct(*STOP_ORDER)
    chunk_id = F.floor(F.col("stop_no") / _STOPS_PER_CHUNK).alias("stretch")
    routes = (
        _read_route_stops(spark, data_dir)
        .groupBy("route_id", chunk_id)
        .agg(
            F.count("*").alias("n_stops"),
            F.min_by("city", sort_key).alias("first_city"),
            F.max_by("city", sort_key).alias("last_city"),
            collect_path(*POSITION_COLUMNS, STOP_ORDER).alias("path"),
        )
        .groupBy("route_id")
        .agg(
            F.sum("n_stops").cast("int").alias("n_stops"),
            F.min_by("first_city", "stretch").alias("first_city"),
            F.max_by("last_city", "stretch").alias("last_city"),
            paths_to_linestring("path", "stretch").alias("line"),
        )
    )
    derived_columns = {"length_deg": length("line"), "wkb_hex": wkb_hex("line")}
    return routes.filter("n_stops > 1").withColumns(derived_columns).drop("line")


def routes_through_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the counties each route intersects, with the count of stops strictly inside and the first intersecting leg."""
    stops = checkpoint(_read_route_stops(spark, data_dir))
    legs = stage_shapes(
        route_legs(stops, "route_id", *POSITION_COLUMNS, STOP_ORDER), "leg"
    )
    county_index = AreaIndex(
        inputs.read_divisions(spark, data_dir, "county"),
        largest_shape=get_max_extent(legs),
    )
    intersections = county_index.relate_shapes(
        repartition_small_scan(legs.frame, "route_id", "leg_no"), "leg"
    )
    county_legs = intersections.select("route_id", "county_id", "leg_no")
    county_stops = county_index.join_points(stops, *POSITION_COLUMNS).select(
        "route_id", "county_id", "stop_id"
    )
    return (
        county_legs.unionByName(county_stops, allowMissingColumns=True)
        .groupBy("route_id", "county_id")
        .agg(
            F.count("stop_id").alias("n_stops"),
            F.min("leg_no").cast("int").alias("first_leg"),
        )
        .filter("first_leg IS NOT NULL")
    )


def _read_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        inputs.table(spark, data_dir, "city_stops").filter(
            is_position(*POSITION_COLUMNS)
        ),
        "stop_id",
    ).distinct()


def _read_bufferable_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_stops(spark, data_dir).filter(
        F.col("latitude").between(-_MAX_BUFFER_LATITUDE, _MAX_BUFFER_LATITUDE)
    )


def _read_route_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_stops(spark, data_dir).filter(
        "route_id IS NOT NULL AND stop_no IS NOT NULL"
    )
