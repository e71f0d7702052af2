"""Point clustering with DBSCAN and k-means."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.functions.cells import geohash
from geoloom.functions.sphere import cube_of
from geoloom.operators.components import connected_components
from geoloom.operators.keyed import balanced_join
from geoloom.operators.proximity import distance_join, weight_within
from geoloom.runtime.staging import cached, checkpoint, repartition_for_compute, stage

Centroid = tuple[float, float]

_MAX_LLOYD_ITERATIONS = 300


def density_clusters(points: DataFrame, radius_m: float, min_points: int) -> DataFrame:
    """Run DBSCAN (Ester et al., 1996) on rows `(id, x, y)` and return `(id, n_near, role, cluster_id)`.

    `n_near` counts the points within `radius_m` metres, including the point itself. A point is 'core' if that count is
    at least `min_points`, otherwise 'border' if it has a core neighbour, and otherwise 'noise'. A cluster's id is its
    minimum core point id, and a border point is assigned to the neighbouring cluster with the lowest id.

    Points are deduplicated by position. Core points are connected through grid cubes small enough that all points in a
    cube are neighbours (Gan and Tao, 2015), so the graph scales with area rather than density. Dense regions are
    searched once, in groups of points. A second search covers only core points in cubes with fewer than `min_points`.
    """
    coords = ("x", "y")
    near_coords = ("near_x", "near_y")
    points = checkpoint(points.select("id", *coords))
    positions = points.groupBy(*coords).agg(
        F.count("*").alias("weight"), F.min("id").alias("least_id")
    )
    positions = checkpoint(
        repartition_for_compute(positions, *coords).withColumn(
            "cube", cube_of(*coords, radius_m)
        )
    )

    neighbours = positions.selectExpr(
        "x AS near_x", "y AS near_y", "cube AS node", "weight"
    )
    by_position = weight_within(
        positions.drop("weight"), neighbours, coords, near_coords, radius_m
    ).groupBy(*coords, "least_id", "cube")
    neighbourhoods = by_position.agg(
        F.sum("weight").alias("n_near"), F.collect_list("node").alias("nodes")
    )
    classified = checkpoint(
        neighbourhoods.withColumn(
            "core_cube", F.when(F.col("n_near") >= min_points, F.col("cube"))
        )
    )

    core_points = classified.filter("core_cube IS NOT NULL")
    sparse_cubes = stage(
        classified.filter("core_cube IS NULL").selectExpr("cube AS node").distinct()
    )
    neighbour_cubes = classified.select(
        *coords, "core_cube", F.explode("nodes").alias("node")
    )
    dense_matches = balanced_join(neighbour_cubes, sparse_cubes, ["node"], "anti")
    sparse_cores = core_points.selectExpr(
        "x AS near_x", "y AS near_y", "cube AS node", "1 AS weight"
    )
    sparse_cores = balanced_join(sparse_cores, sparse_cubes, ["node"], "semi")
    sparse_matches = distance_join(
        classified.select(*coords, "core_cube"),
        sparse_cores,
        coords,
        near_coords,
        radius_m,
    )
    core_matches = checkpoint(
        dense_matches.union(sparse_matches.select(*dense_matches.columns))
    )
    edges = (
        core_matches.filter("core_cube IS NOT NULL")
        .selectExpr("core_cube AS a", "node AS b")
        .distinct()
    )
    components = stage(connected_components(edges))

    min_cluster_id = F.min("cluster_id").alias("cluster_id")
    core_ids = (
        core_points.selectExpr("core_cube AS node", "least_id AS cluster_id")
        .groupBy("node")
        .agg(min_cluster_id)
    )
    cluster_ids = stage(
        core_ids.join(components.join_side(), "node")
        .groupBy("component")
        .agg(min_cluster_id)
    )
    cube_clusters = stage(balanced_join(components.frame, cluster_ids, ["component"]))
    clusters = (
        balanced_join(core_matches, cube_clusters, ["node"])
        .groupBy(*coords)
        .agg(min_cluster_id)
    )
    role = "CASE WHEN core_cube IS NOT NULL THEN 'core' WHEN cluster_id IS NOT NULL THEN 'border' ELSE 'noise' END"
    labelled = classified.join(clusters, list(coords), "left").selectExpr(
        *coords, "n_near", f"{role} AS role", "cluster_id"
    )
    return balanced_join(points, stage(labelled), coords).drop(*coords)


def k_means(points: DataFrame, k: int, tolerance: float = 0.01) -> DataFrame:
    """Fit `k` planar centroids to distinct points `(x, y)`, or one per point if there are fewer than `k`.

    Returns `(cluster_no, centre_x, centre_y, n_sites, sse)`, numbered by x and then y. Lloyd's algorithm is initialised
    with the means of the most populated two-character geohash cells, so it needs no random seed. It stops once another
    iteration would reduce the total squared distance by at most the fraction `tolerance`. Only the `k` centroids are
    collected to the driver.
    """
    with cached(checkpoint(points.select("x", "y"))) as cached_points:
        return _run_lloyd(cached_points, k, tolerance)


def _run_lloyd(points: DataFrame, k: int, tolerance: float) -> DataFrame:
    count_agg, *mean_aggs = (
        F.count("*").alias("n_sites"),
        F.avg("x").alias("x"),
        F.avg("y").alias("y"),
    )
    cells = points.groupBy(geohash("x", "y", 2).alias("cell")).agg(
        count_agg, *mean_aggs
    )
    stats = cells.orderBy(F.desc("n_sites"), "cell").limit(k).collect()
    for _ in range(_MAX_LLOYD_ITERATIONS):
        centroids = _add_farthest_centroids(
            points, sorted({(row.x, row.y) for row in stats}), k
        )
        by_centroid = _assign_nearest_centroid(points, centroids).groupBy(
            "cluster_no", "centre_x", "centre_y"
        )
        clusters = by_centroid.agg(
            count_agg, F.sum("distance").alias("sse"), *mean_aggs
        )
        stats = clusters.collect()
        sse_reduction = sum(
            row.n_sites * math.dist((row.x, row.y), (row.centre_x, row.centre_y)) ** 2
            for row in stats
        )
        if len(stats) == len(centroids) and sse_reduction <= tolerance * sum(
            row.sse for row in stats
        ):
            return clusters.drop("x", "y")
    raise RuntimeError(
        f"The centres did not settle in {_MAX_LLOYD_ITERATIONS} steps; allow a larger tolerance"
    )


def _add_farthest_centroids(
    points: DataFrame, centroids: list[Centroid], k: int
) -> list[Centroid]:
    """Extend to `k` centroids using the points farthest from their own centroid, at most one per cluster per pass."""
    while 0 < len(centroids) < k:
        by_cluster = (
            _assign_nearest_centroid(points, centroids)
            .filter("distance > 0")
            .groupBy("cluster_no")
        )
        farthest = (
            by_cluster.agg(F.max(F.struct("distance", "x", "y")).alias("site"))
            .select("site.*")
            .collect()
        )
        if not farthest:
            break
        centroids = sorted(
            centroids
            + [
                (x, y)
                for _, x, y in sorted(farthest, reverse=True)[: k - len(centroids)]
            ]
        )
    return centroids


def _assign_nearest_centroid(points: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add the nearest centroid's index, coordinates and squared `distance`, breaking ties by lowest index."""

    def build_array_sql(template: str) -> str:
        return f"CAST(array({', '.join(template.format(*centroid) for centroid in centroids)}) AS array<double>)"

    return (
        points.selectExpr(
            "x",
            "y",
            f"{build_array_sql('(x - {0}D) * (x - {0}D) + (y - {1}D) * (y - {1}D)')} AS distances",
        )
        .selectExpr("*", "array_min(distances) AS distance")
        .selectExpr(
            "x",
            "y",
            "distance",
            "int(array_position(distances, distance)) - 1 AS cluster_no",
        )
        .withColumn("centre_x", F.expr(f"get({build_array_sql('{0}D')}, cluster_no)"))
        .withColumn("centre_y", F.expr(f"get({build_array_sql('{1}D')}, cluster_no)"))
    )
