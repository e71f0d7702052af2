"""Extracts, samples and density maps of the observation archive."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions.cells import geohash
from geoloom.functions.geometry import known_point, point
from geoloom.functions.wkb import wkb_hex
from geoloom.operators.filters import points_near
from geoloom.operators.grids import HexGrid
from geoloom.plans import inputs
from geoloom.plans.inputs import POSITION_COLUMNS, STUDY_POINT, STUDY_RADIUS
from geoloom.runtime import storage
from geoloom.runtime.staging import repartition_small_scan
from geoloom.sql import spatial_sql

DEFAULT_QUERY = """
WITH tested AS (
    SELECT
        ST_GeoHash(location, 3) AS geohash,
        ST_Within(location, ST_PolygonFromEnvelope(-112.473156, 33.179649, -111.502991, 33.868652)) AS in_window,
        ST_Intersects(ST_Buffer(ST_Point(-73.96969, 40.749244), 0.25), location) AS in_buffer,
        ST_Contains(ST_GeomFromWKT('POLYGON ((-120 30, -80 30, -100 50, -120 30))'), location) AS in_triangle
    FROM observation_points
)
SELECT
    geohash,
    count(*) AS num,
    count_if(in_window) AS in_window,
    count_if(in_buffer) AS in_buffer,
    count_if(in_triangle) AS in_triangle
FROM tested
GROUP BY geohash
"""

# A theta sketch keeps the 2**12 smallest hashes: it is exact up to that cardinality, with about 1.6% error above it.
_SKETCH_BITS = 12


def species_extract(
    spark: SparkSession, data_dir: str, species: str = "mountain chickadee"
) -> DataFrame:
    """Return all observations of one species (exact match), with the location as hex WKB or null if missing."""
    observations = inputs.observations(spark, data_dir).filter(
        F.col("common_name") == species
    )
    return observations.select(
        "observation_id",
        "observed_at",
        "scientific_name",
        wkb_hex(point(*POSITION_COLUMNS)).alias("wkb_hex"),
    )


def observation_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.001, seed: int = 1
) -> DataFrame:
    """Return a deterministic pseudorandom sample of the observations for quick exploration.

    Sampling hashes each row's table-relative file path and row index, so the same files give the same sample
    regardless of the table's location or how Spark partitions it.
    """
    path_depth = len(
        re.findall(
            "[^/]+",
            storage.qualify_path(spark, inputs.table_path(data_dir, "observations")),
        )
    )
    relative_path_sql = (
        f"regexp_replace(_metadata.file_path, '^([^/]+/*){{{path_depth}}}', '')"
    )
    normalised_hash = F.expr(
        f"xxhash64({seed}, {relative_path_sql}, _metadata.row_index) / pow(2, 64) + 0.5D"
    )
    return inputs.table(spark, data_dir, "observations").filter(
        normalised_hash < fraction
    )


def observations_near_point(
    spark: SparkSession,
    data_dir: str,
    centre: tuple[float, ...] = STUDY_POINT,
    radius: float = STUDY_RADIUS,
) -> DataFrame:
    """Return the observations in a 32-sided buffer of `radius` degrees around a point, including its boundary."""
    return points_near(
        inputs.read_located_observations(spark, data_dir),
        *POSITION_COLUMNS,
        centre,
        radius,
    )


def observation_hex_density(
    spark: SparkSession, data_dir: str, resolution: int = 6
) -> DataFrame:
    """Return the observation count, species count and top species per H3 cell, breaking ties by ascending name."""
    observations = inputs.read_located_observations(spark, data_dir)
    binned_df = observations.select(
        *HexGrid(resolution).cell_of(*POSITION_COLUMNS), "common_name"
    )
    species_counts = binned_df.groupBy("h3", "common_name").count()
    return species_counts.groupBy("h3").agg(
        F.sum("count").alias("num"),
        F.count("common_name").alias("n_species"),
        F.expr(
            "min(IF(common_name IS NULL, NULL, struct(-count, common_name))).common_name AS top_species"
        ),
    )


def approx_sites_per_geohash(
    spark: SparkSession, data_dir: str, longest: int = 4
) -> DataFrame:
    """Count rows and estimate distinct positions and species per geohash at each precision, for a zoomable density map.

    Sketches are built once at the finest precision and merged for the coarser ones. Estimates depend only on the set
    of values, so duplicates and row order do not affect them.
    """
    # Sketches ignore empty strings, so prefix the names to make sure an empty name is counted too.
    sketch_inputs = {
        "approx_positions": F.xxhash64(*POSITION_COLUMNS),
        "approx_species": F.expr("'=' || common_name"),
    }
    sketches = (
        F.theta_sketch_agg(value, _SKETCH_BITS).alias(name)
        for name, value in sketch_inputs.items()
    )
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_BITS)).alias(name)
        for name in sketch_inputs
    )
    return (
        inputs.read_located_observations(spark, data_dir)
        .groupBy(geohash(*POSITION_COLUMNS, longest).alias("cell"))
        .agg(F.count("*").alias("num"), *sketches)
        .selectExpr("*", f"explode(sequence(1, {longest})) AS n_chars")
        .groupBy(F.expr("left(cell, n_chars) AS geohash"), "n_chars")
        .agg(F.sum("num").alias("num"), *estimates)
    )


def spatial_sql_report(
    spark: SparkSession, data_dir: str, question: str = DEFAULT_QUERY
) -> DataFrame:
    """Run the spatial SQL query in `question` against the `observation_points` view.

    The default query counts the observations in a bounding box, a buffer and a triangle per three-character geohash.
    """
    observations = repartition_small_scan(
        inputs.read_located_observations(spark, data_dir), "observation_id"
    )
    observations.withColumn(
        "location", known_point(*POSITION_COLUMNS)
    ).createOrReplaceTempView("observation_points")
    return spatial_sql(spark, question)
