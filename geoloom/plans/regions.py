"""Observations and map features by administrative area or watershed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoloom.functions.measures import area
from geoloom.functions.topology import PREDICATE_RELATIONS
from geoloom.operators.area_index import AreaIndex, stage_areas
from geoloom.operators.grids import HexGrid
from geoloom.operators.joins import get_max_extent, stage_shapes
from geoloom.operators.keyed import top_k_per_group
from geoloom.operators.overlay import shared_areas
from geoloom.plans import deliveries, formats, inputs
from geoloom.plans.inputs import POSITION_COLUMNS
from geoloom.plans.observations import observation_sample
from geoloom.runtime.settings import POINTS_PER_TASK
from geoloom.runtime.staging import (
    StagedFrame,
    checkpoint,
    repartition_small_scan,
    stage,
    estimate_task_count,
)
from geoloom.runtime.storage import resolve_output_folder
from geoloom.sources.geoparquet_writer import write_geoparquet

SUBTYPES = ("country", "region", "county")


def observations_per_country(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the delivered observations strictly inside each country of a Shapefile, ranked by descending count.

    Also writes the counts, with one geometry per country, to a single GeoParquet file for mapping.
    """
    records = formats.read_boundary_records(
        spark, data_dir, "countries", "NAME_EN", "name"
    )
    countries = stage_areas(
        records.selectExpr("struct(path, record_no) AS record", "name", "geometry")
    )
    points = deliveries.good_records(
        deliveries.parse_records(deliveries.read_delivery_lines(spark, data_dir))
    )
    matches = AreaIndex(countries).join_points(points, "location.xmin", "location.ymin")
    counts_by_record = matches.groupBy("name", "record").count()
    counts_by_country = checkpoint(
        counts_by_record.groupBy("name").agg(
            F.sum("count").alias("num"), F.min("record").alias("record")
        )
    )

    sort_cols = F.desc("num"), F.asc_nulls_last("name")
    geometries = countries.select("record", "geometry").join_side()
    output_df = counts_by_country.join(geometries, "record").select(
        "num", "geometry", "name"
    )
    write_geoparquet(
        output_df.repartition(1).sortWithinPartitions(*sort_cols),
        resolve_output_folder(spark, output, "country-counts"),
    )
    return counts_by_country.select(
        "name", "num", F.row_number().over(Window.orderBy(*sort_cols)).alias("sort_no")
    )


def read_states(spark: SparkSession, data_dir: str) -> StagedFrame:
    """Read and stage the states Shapefile, with each record's ISO code as `state`."""
    return stage_areas(
        formats.read_boundary_records(spark, data_dir, "states", "iso_3166_2", "state")
    )


def tag_with_state(observations: DataFrame, states: StagedFrame) -> DataFrame:
    """Add `state` to the observations, with one row per intersecting state record (boundaries included)."""
    index = AreaIndex(states.select("state", "geometry"))
    return index.join_points(
        repartition_small_scan(observations, "observation_id"),
        *POSITION_COLUMNS,
        boundary=True,
    )


def observations_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state record's area and the count of observations intersecting any record with its state code."""
    states = read_states(spark, data_dir)
    tagged_df = tag_with_state(
        inputs.read_located_observations(spark, data_dir), states
    )
    counts = stage(tagged_df.groupBy("state").agg(F.count("*").alias("num")))
    return states.frame.join(counts.join_side(), "state").selectExpr(
        "record_no",
        "state",
        "num",
        f"{area.sql('geometry')} AS area_deg2",
        f"{counts.rows}L AS n_states",
    )


def observations_per_watershed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observations, feeder positions and species strictly inside each watershed, defaulting to 0."""
    watersheds = stage_areas(
        formats.watersheds(spark, data_dir)
        .filter("huc6 IS NOT NULL")
        .select("huc6", "geometry")
    )
    observation_counts = (
        inputs.read_located_observations(spark, data_dir)
        .groupBy(*POSITION_COLUMNS, "common_name")
        .count()
    )
    totals = (
        AreaIndex(watersheds)
        .join_points(observation_counts, *POSITION_COLUMNS)
        .distinct()
        .groupBy("huc6")
        .agg(
            F.sum("count").alias("num"),
            F.count_distinct(*POSITION_COLUMNS).alias("n_positions"),
            F.count_distinct("common_name").alias("n_species"),
        )
    )
    return (
        watersheds.frame.select("huc6")
        .distinct()
        .join(totals, "huc6", "left")
        .fillna(0)
    )


def observation_reverse_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each observation with the country, region and county it intersects, breaking ties by lowest id."""
    areas = inputs.table(spark, data_dir, "division_areas").filter(
        F.col("subtype").isin(*SUBTYPES)
    )
    index = AreaIndex(inputs.decode_features(areas.select("id", "subtype", "geometry")))
    observations = inputs.observations(spark, data_dir).select(
        "observation_id", *POSITION_COLUMNS
    )
    # The join fans out: each task sorts one row per observation-area pair, many times its input size.
    n_partitions = estimate_task_count(spark, observations.count(), POINTS_PER_TASK)
    deduplicated_df = observations.repartition(
        n_partitions, "observation_id"
    ).dropDuplicates(["observation_id"])
    return (
        index.join_points(deduplicated_df, *POSITION_COLUMNS, boundary=True, how="left")
        .groupBy("observation_id")
        .agg(
            *(
                F.expr(f"min(id) FILTER (WHERE subtype = '{subtype}') AS {subtype}_id")
                for subtype in SUBTYPES
            ),
            F.expr("int(count_if(subtype = 'county')) AS n_counties"),
        )
    )


def top_species_per_region(
    spark: SparkSession, data_dir: str, top: int = 20
) -> DataFrame:
    """Return the most observed species strictly inside each region, with their share of its named observations."""
    named_observations = inputs.read_located_observations(spark, data_dir).filter(
        "common_name IS NOT NULL"
    )
    region_index = AreaIndex(inputs.read_divisions(spark, data_dir, "region"))
    matches = region_index.join_points(
        repartition_small_scan(named_observations, "observation_id"), *POSITION_COLUMNS
    )
    counts = checkpoint(
        matches.groupBy("region_id", "common_name").agg(F.count("*").alias("num"))
    )
    top_species = top_k_per_group(
        counts, ["region_id"], [F.desc("num"), "common_name"], top, "sort_no"
    )
    totals = counts.groupBy("region_id").agg(F.sum("num").alias("total"))
    return top_species.join(totals, "region_id").selectExpr(
        "region_id", "sort_no", "common_name", "num", "num / total AS share"
    )


def sampled_country_counts(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Estimate the number of observations strictly inside each country from a deterministic sample."""
    areas = inputs.table(spark, data_dir, "division_areas").filter(
        "subtype = 'country'"
    )
    sample_counts = (
        inputs.rename_position_columns(observation_sample(spark, data_dir, 1 / one_in))
        .groupBy(*POSITION_COLUMNS)
        .count()
    )
    matches = AreaIndex(
        inputs.decode_features(areas).select("country", "geometry")
    ).join_points(sample_counts, *POSITION_COLUMNS)
    counts = matches.distinct().groupBy("country").agg(F.sum("count").alias("sampled"))
    all_country_counts = (
        areas.select("country").distinct().join(counts, "country", "left").fillna(0)
    )
    return all_country_counts.withColumn("estimate", F.col("sampled") * one_in)


def region_hex_cover(
    spark: SparkSession, data_dir: str, resolution: int = 6
) -> DataFrame:
    """Build a lookup table of the H3 cells that intersect each region, flagging those it fully covers."""
    grid = HexGrid(resolution)
    regions = stage_areas(inputs.read_divisions(spark, data_dir, "region"))
    _, south, _, north = (bound or 0 for bound in regions.metrics["bounds"])
    index = AreaIndex(regions, largest_shape=grid.largest_cell(max(-south, north)))
    covering_cells = index.relate_shapes(
        grid.cells_near(regions.frame, "geometry"), "outline"
    )
    return covering_cells.select(
        "region_id",
        "h3",
        F.col("relation").isin(*PREDICATE_RELATIONS["covers"]).alias("is_inside"),
    )


def county_road_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's intersecting and contained road counts, motorway count, top speed limit and home count."""
    segments = inputs.table(spark, data_dir, "road_segments").withColumn(
        "speed_limit", F.expr(inputs.MAX_SPEED_SQL)
    )
    roads = stage_shapes(inputs.decode_features(segments.drop("speed_limits")))
    county_index = AreaIndex(
        inputs.read_divisions(spark, data_dir, "county"),
        largest_shape=get_max_extent(roads),
    )
    road_counts = (
        county_index.relate_shapes(roads.frame)
        .groupBy("county_id")
        .agg(
            F.count("*").alias("n_segments"),
            F.count_if(F.col("relation").isin(*PREDICATE_RELATIONS["contains"])).alias(
                "n_inside"
            ),
            F.expr("count_if(class = 'motorway') AS n_motorways"),
            F.max("speed_limit").alias("speed_limit"),
        )
    )
    matched_homes = county_index.join_points(inputs.homes(spark, data_dir), "x", "y")
    home_counts = matched_homes.groupBy("county_id").agg(F.count("*").alias("n_homes"))
    areas = inputs.table(spark, data_dir, "division_areas")
    county_names = areas.filter("subtype = 'county'").selectExpr(
        "id AS county_id", "name"
    )
    profile_df = county_names.join(road_counts, "county_id", "left").join(
        home_counts, "county_id", "left"
    )
    return profile_df.fillna(0, ["n_segments", "n_inside", "n_motorways", "n_homes"])


def parcel_land_use_by_county(
    spark: SparkSession, data_dir: str, parcels: str | None = None
) -> DataFrame:
    """Aggregate parcels from third-party GeoParquet files by land use and the county containing their centroid.

    `parcels` is an optional folder to read instead of the deliveries. Also registers the input as the `parcels` view.
    """
    parcels_df = formats.read_geoparquet_parcels(spark, data_dir, parcels)
    parcels_df.createOrReplaceTempView("parcels")
    centroids = inputs.to_centroids(
        parcels_df.select(
            "parcel_id", "land_use", "geometry", area("geometry").alias("area")
        )
    )
    return (
        AreaIndex(inputs.read_divisions(spark, data_dir, "county"))
        .join_points(centroids, "x", "y", how="left")
        .groupBy("county_id", "land_use")
        .agg(
            F.count("*").alias("n_parcels"),
            F.count_distinct("parcel_id").alias("n_ids"),
            F.expr("coalesce(sum(area), 0D) AS area_deg2"),
        )
    )


def watershed_county_overlay(
    spark: SparkSession, data_dir: str, least_area: float = 1e-8
) -> DataFrame:
    """Compute the intersection area of each watershed-county pair, with weights for areal interpolation."""
    watersheds = formats.watersheds(spark, data_dir).filter(
        "huc6 IS NOT NULL AND geometry IS NOT NULL"
    )
    watershed_area = F.sum(area("geometry")).over(Window.partitionBy("huc6"))
    watersheds = (
        watersheds.select("huc6", "geometry")
        .distinct()
        .withColumn("basin_area", watershed_area)
    )
    counties = inputs.read_divisions(spark, data_dir, "county").withColumn(
        "county_area", area("geometry")
    )
    return (
        shared_areas(watersheds, counties)
        .groupBy("huc6", "county_id")
        .agg(
            F.sum("shared_area").alias("area_deg2"),
            F.expr("sum(shared_area / basin_area) AS watershed_share"),
            F.expr("sum(shared_area / county_area) AS county_share"),
        )
        .filter(F.col("area_deg2") > least_area)
    )
