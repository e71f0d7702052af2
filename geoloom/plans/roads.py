"""Road network analysis: crossings, connectivity and network distance to emergency services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions.sphere import length_m
from geoloom.functions.wkb import with_geometry
from geoloom.operators.joins import meeting_lines, stage_shapes
from geoloom.operators.keyed import balanced_join
from geoloom.operators.network import (
    components_by_scenario,
    compute_shortest_distances,
    with_components,
    with_end_nodes,
)
from geoloom.operators.proximity import distance_join, line_distance_join
from geoloom.operators.zonal import match_tiles, tile_footprints, zonal_stats
from geoloom.plans import inputs
from geoloom.plans.hazard_maps import HazardMaps
from geoloom.plans.hazards import COMMON_PERIODS
from geoloom.runtime.staging import (
    StagedFrame,
    checkpoint,
    run_concurrently,
    repartition_small_scan,
    stage,
)
from geoloom.sql import spatial_sql

DENSITY_QUERY = """
WITH covered AS (
    SELECT class, geometry, EXPLODE(ST_H3CellIDs(geometry, 6, true)) AS h3 FROM roads
), outlined AS (
    SELECT *, EXPLODE(ST_H3ToGeom(ARRAY(h3))) AS outline FROM covered
), measured AS (
    SELECT
        h3,
        class,
        ST_Within(geometry, outline) AS is_within,
        ST_LengthSphere(ST_Intersection(geometry, outline)) AS length_m
    FROM outlined
)
SELECT h3, class, count(*) AS n_segments, count_if(is_within) AS n_within, sum(length_m) AS length_m
FROM measured
GROUP BY h3, class
"""

# ID of the baseline scenario with no flooding.
_DRY = 0


def road_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roads that intersect a motorway without sharing an endpoint, indicating bridges or missing junctions.

    Geometries are deduplicated first, so a line listed under several IDs is compared only once.
    """
    segments = inputs.table(spark, data_dir, "road_segments").selectExpr(
        "*", "class <=> 'motorway' AS is_motorway", "unhex(sha2(geometry, 256)) AS line"
    )
    distinct_lines = repartition_small_scan(
        segments.select("is_motorway", "line", "geometry"), "line"
    ).distinct()
    lines = with_end_nodes(with_geometry(distinct_lines)).selectExpr(
        "*", "array(start, end) AS ends"
    )
    side_filters = {"motorway": "is_motorway", "road": "NOT is_motorway"}
    motorways, other_roads = (
        lines.filter(condition).selectExpr(
            f"line AS {side}_line", f"ends AS {side}_ends", f"geometry AS {side}"
        )
        for side, condition in side_filters.items()
    )
    crossings = meeting_lines(motorways, other_roads, *side_filters).filter(
        "NOT arrays_overlap(motorway_ends, road_ends)"
    )
    pairs = crossings.select("motorway_line", "road_line")
    for side, condition in side_filters.items():
        side_segments = segments.filter(f"{condition} AND line IS NOT NULL")
        segment_lookup = side_segments.selectExpr(
            f"line AS {side}_line", f"id AS {side}_id", f"class AS {side}_class"
        )
        pairs = pairs.join(segment_lookup, f"{side}_line")
    return pairs.select("motorway_id", "road_id", "road_class")


def road_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each segment with its connected component's ID (the minimum segment ID) and size."""
    links = stage(
        _read_road_links(spark, data_dir).select("id", "class", "start", "a", "b")
    )
    segments = with_components(links).select("id", "class", "component")
    component_stats = segments.groupBy("component").agg(
        F.min("id").alias("component_id"),
        F.count("*").alias("n_segments"),
        F.expr("count_if(class = 'motorway') AS n_motorways"),
    )
    return balanced_join(segments, stage(component_stats), ["component"]).drop(
        "class", "component"
    )


def emergency_road_distance(
    spark: SparkSession, data_dir: str, limit_m: float = 3000.0, access_m: float = 150.0
) -> DataFrame:
    """Find the segments within a network distance of `limit_m` from an emergency service.

    A service connects to the network at every segment endpoint within `access_m` of it.
    """
    links_with_length = _read_road_links(spark, data_dir).withColumn(
        "length_m", length_m("geometry")
    )
    links = stage(links_with_length.select("id", "length_m", "start", "end", "a", "b"))
    node_distances = stage(
        compute_shortest_distances(
            links,
            "length_m",
            _find_access_nodes(spark, data_dir, links, access_m),
            limit_m,
        )
    )
    endpoints = balanced_join(
        links.frame.selectExpr("id", "length_m", "explode(array(a, b)) AS node"),
        node_distances,
        ["node"],
    )
    return endpoints.groupBy("id").agg(
        F.min("distance").alias("distance_m"), F.first("length_m").alias("length_m")
    )


def flood_cut_off_roads(
    spark: SparkSession,
    data_dir: str,
    periods: tuple[int, ...] = COMMON_PERIODS,
    access_m: float = 150.0,
) -> DataFrame:
    """Classify each segment per return period by whether it is flooded or cut off from all emergency services.

    `status` is 'flooded', 'served', 'cut_off', or 'never_served' if the segment is unreachable even without flooding.
    """
    lines = stage_shapes(_read_road_links(spark, data_dir).drop("class"))
    links = lines.select("id", "start", "end", "a", "b")
    floods = HazardMaps.stored(spark, data_dir).floods(periods)

    def find_flooded_segments() -> StagedFrame:
        footprints = tile_footprints(floods.headers(), floods.tile_size)
        matches = match_tiles(lines.select("id", "geometry"), "geometry", footprints)
        depths = zonal_stats(
            matches, "geometry", floods.tiles, ["id", "return_period"]
        ).filter("n_pixels > 0")
        return stage(
            depths.selectExpr("id", "return_period AS scenario", "max AS max_depth")
        )

    def find_access_segments() -> StagedFrame:
        nodes = stage(
            _find_access_nodes(spark, data_dir, links, access_m)
            .select("node")
            .distinct()
        )
        endpoints = links.frame.selectExpr("id", "explode(array(a, b)) AS node")
        return stage(balanced_join(endpoints, nodes, ["node"], "semi").select("id"))

    flooded_segments, access_segments = run_concurrently(
        spark, find_flooded_segments, find_access_segments
    )
    components = checkpoint(
        components_by_scenario(links, flooded_segments, (_DRY, *periods)).select(
            "id", "scenario", "component"
        )
    )
    served_components = stage(
        balanced_join(components, access_segments, ["id"], "semi")
        .selectExpr("component", "true AS served")
        .distinct()
    )
    joined = balanced_join(
        balanced_join(components, served_components, ["component"], "left"),
        flooded_segments,
        ["id", "scenario"],
        "left",
    )
    status_expr = """CASE WHEN max_depth IS NOT NULL THEN 'flooded' WHEN served THEN 'served'
        WHEN max(served) OVER (PARTITION BY id) THEN 'cut_off' ELSE 'never_served' END AS status"""
    return joined.selectExpr(
        "id", "scenario AS return_period", status_expr, "max_depth"
    ).filter(f"return_period != {_DRY}")


def motorway_corridor_homes(
    spark: SparkSession, data_dir: str, metres: float = 1000.0
) -> DataFrame:
    """Find homes within `metres` of a motorway, with the nearest segment and the number of segments in range.

    Distances within a millimetre of the minimum are treated as ties, which are broken by the lowest segment ID.
    """
    homes = checkpoint(
        inputs.homes(spark, data_dir).withColumnRenamed("id", "building_id")
    )
    segments = (
        inputs.table(spark, data_dir, "road_segments")
        .filter("class = 'motorway'")
        .select("id", "geometry")
    )
    return (
        line_distance_join(
            homes, inputs.decode_features(segments), ("x", "y"), "geometry", metres
        )
        .selectExpr("*", "min(distance_m) OVER (PARTITION BY building_id) AS least")
        .groupBy("building_id")
        .agg(
            F.expr("min(id) FILTER (WHERE distance_m <= least + 0.001) AS road_id"),
            F.min("distance_m").alias("distance_m"),
            F.count("*").alias("n_motorways"),
        )
    )


def road_density_sql(
    spark: SparkSession, data_dir: str, question: str = DENSITY_QUERY
) -> DataFrame:
    """Run the spatial SQL query `question` against the `roads` view.

    For each H3 cell and road class, the default query returns the number of intersecting segments, the number fully
    within the cell, and their total length in metres clipped to the cell.
    """
    inputs.decode_features(
        inputs.table(spark, data_dir, "road_segments")
    ).createOrReplaceTempView("roads")
    return spatial_sql(spark, question)


def _find_access_nodes(
    spark: SparkSession, data_dir: str, links: StagedFrame, metres: float
) -> DataFrame:
    """Return segment endpoints within `metres` of an emergency service, one row per `node` and service location."""
    nodes = links.frame.selectExpr(
        "inline(array(struct(a AS node, start.*), struct(b AS node, end.*)))"
    ).distinct()
    services = inputs.read_located_places(spark, data_dir, inputs.EMERGENCY_CATEGORIES)
    sites = services.selectExpr("x AS site_x", "y AS site_y").distinct()
    return distance_join(nodes, sites, ("x", "y"), ("site_x", "site_y"), metres)


def _read_road_links(spark: SparkSession, data_dir: str) -> DataFrame:
    segments = inputs.table(spark, data_dir, "road_segments").select(
        "id", "class", "geometry"
    )
    return with_end_nodes(inputs.decode_features(segments))
