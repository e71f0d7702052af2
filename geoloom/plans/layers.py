"""Spatial queries on places and buildings, and across all map layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoloom.functions.geometry import Box
from geoloom.functions.predicates import point_within
from geoloom.operators.clustering import density_clusters
from geoloom.operators.filters import meeting_window
from geoloom.operators.joins import related_pairs, spatial_join
from geoloom.operators.proximity import nearest_join
from geoloom.plans import inputs

MAP_WINDOW = Box(4.25, 51.25, 5.5, 52.5)


def feature_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid of every point, line and polygon feature, for labelling and binning."""
    features = inputs.decode_features(
        inputs.read_map_features(spark, data_dir, list(inputs.LAYERS))
    )
    return inputs.to_centroids(features).selectExpr(
        "layer", "id", "x AS centroid_x", "y AS centroid_y"
    )


def features_within_window(
    spark: SparkSession, data_dir: str, window: tuple[float, ...] = MAP_WINDOW
) -> DataFrame:
    """Return the places, roads and buildings that intersect a bounding box, flagging those within it."""
    features = inputs.decode_features(
        inputs.read_map_features(spark, data_dir, near=Box(*window))
    )
    return meeting_window(features, "geometry", Box(*window), "is_within").select(
        "layer", "id", "is_within"
    )


def building_pair_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find footprint pairs that touch, overlap, contain or equal each other. Most are mapping errors."""
    footprints = inputs.decode_features(
        inputs.table(spark, data_dir, "buildings").select("id", "geometry")
    )
    return related_pairs(footprints, "id").select("id_a", "id_b", "relation")


def places_in_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each place to every building that strictly contains it."""
    places = inputs.decode_features(inputs.table(spark, data_dir, "places"))
    buildings = inputs.decode_features(inputs.table(spark, data_dir, "buildings"))
    matches = spatial_join(
        places.selectExpr(
            "id AS place_id", "categories.primary AS category", "geometry AS location"
        ),
        buildings.selectExpr(
            "id AS building_id", "class AS building_class", "geometry AS footprint"
        ),
        "location",
        "footprint",
        point_within,
        how="left",
        left_key="place_id",
    )
    return matches.select("place_id", "building_id", "category", "building_class")


def nearest_emergency_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest emergency service to each home by straight-line distance, with no distance limit."""
    homes = inputs.homes(spark, data_dir).withColumnRenamed("id", "building_id")
    places = inputs.read_located_places(spark, data_dir, inputs.EMERGENCY_CATEGORIES)
    services = places.toDF("place_id", "place_x", "place_y")
    nearest = nearest_join(
        homes, services, ("x", "y"), ("place_x", "place_y"), "place_id"
    )
    return nearest.select("building_id", "place_id", "distance_m")


def place_density_clusters(
    spark: SparkSession, data_dir: str, metres: float = 50.0, min_places: int = 5
) -> DataFrame:
    """Find dense clusters of places, such as town centres and service strips, and each place's role in its cluster."""
    return density_clusters(
        inputs.read_located_places(spark, data_dir), metres, min_places
    )
