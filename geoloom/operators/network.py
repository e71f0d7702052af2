"""Network analysis on lines. Two lines are connected if they share an endpoint."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.functions.arrays import counts_to_offsets
from geoloom.functions.cells import geohash
from geoloom.functions.geometry import has_vertices, vertices
from geoloom.operators.components import connected_components
from geoloom.operators.keyed import balanced_join
from geoloom.runtime.settings import LINKS_PER_TASK
from geoloom.runtime.staging import (
    StagedFrame,
    IterationStager,
    checkpoint,
    repartition_for_compute,
    stage,
)
from geoloom.runtime.tasks import ship_package

_LOCALITY_GEOHASH_LENGTH = 8

# Extra partitions make use of idle cores, but below this size the cross-partition overhead outweighs the gain.
_MIN_PARTITION_LINKS = 20_000


def with_end_nodes(lines: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Convert non-empty lines to network links, adding endpoints `start` and `end` and their node IDs `a` and `b`."""
    path = vertices.sql(geometry)
    links = lines.filter(has_vertices(geometry)).selectExpr(
        "*", f"{path}[0] AS start", f"element_at({path}, -1) AS end"
    )
    # Adding 0 normalises -0.0 to 0.0. The two are equal but would produce different ID strings.
    node_ids = (
        f"concat({point}.x + 0D, ' ', {point}.y + 0D) AS {name}"
        for point, name in (("start", "a"), ("end", "b"))
    )
    return links.selectExpr("*", *node_ids)


def with_components(links: StagedFrame) -> DataFrame:
    """Add a `component` column identifying each link's connected component."""
    components = stage(
        connected_components(_partition_by_locality(links, "a", "b")).withColumnRenamed(
            "node", "a"
        )
    )
    return balanced_join(links.frame, components, ["a"])


def components_by_scenario(
    links: StagedFrame, closures: StagedFrame, scenarios: Sequence[int]
) -> DataFrame:
    """Return each link once per `scenario`, with its `component` after removing the `(id, scenario)` in `closures`.

    Closed links have a null component. Links that are never closed are contracted once for all scenarios, so each
    scenario's graph contains only links that are closed in some other scenario.
    """
    closable_ids = closures.derive(closures.frame.select("id").distinct())
    always_open = links.derive(balanced_join(links.frame, closable_ids, ["id"], "anti"))
    base_components = stage(
        connected_components(_partition_by_locality(always_open, "a", "b"))
    )
    contracted = links.frame
    for endpoint in "ab":
        contracted = balanced_join(
            contracted,
            base_components.derive(base_components.frame.toDF(endpoint, "_island")),
            [endpoint],
            "left",
        )
        contracted = contracted.withColumn(
            endpoint, F.coalesce("_island", endpoint)
        ).drop("_island")

    scenario_links = checkpoint(contracted).withColumn(
        "scenario", F.explode(F.lit(list(scenarios)))
    )
    scenario_links = scenario_links.withColumns(
        {endpoint: F.concat_ws(" in ", endpoint, "scenario") for endpoint in "ab"}
    )
    closed_flags = closures.derive(
        closures.frame.selectExpr("id", "scenario", "true AS _closed")
    )
    scenario_links = balanced_join(
        scenario_links, closed_flags, ["id", "scenario"], "left"
    )
    open_closable_links = balanced_join(
        scenario_links.filter("_closed IS NULL"), closable_ids, ["id"], "semi"
    )
    joined = balanced_join(
        scenario_links,
        stage(connected_components(open_closable_links).toDF("a", "component")),
        ["a"],
        "left",
    )
    return joined.withColumn(
        "component", F.expr("IF(_closed, NULL, coalesce(component, a))")
    ).drop("a", "b", "_closed")


def compute_shortest_distances(
    links: StagedFrame, length_col: str, sources: DataFrame, limit: float
) -> DataFrame:
    """Return `(node, distance)` for all nodes within network distance `limit` of any `node` in `sources`.

    Links are split into spatially compact partitions (`district`) of bounded size. Dijkstra's algorithm runs on each
    partition and reruns whenever a neighbouring partition finds a shorter path to a shared node. The number of
    iterations therefore depends on how many partitions a path crosses, not on how many links it has.
    """
    ship_package(links.frame.sparkSession)
    edges = _partition_by_locality(links, "a", "b", f"{length_col} AS length")
    edges = checkpoint(edges.withColumn("district", F.spark_partition_id()))

    # One row per node and partition, holding the shortest distance found in that partition so far.
    distances = edges.selectExpr(
        "explode(array(a, b)) AS node", "district", "double(NULL) AS distance"
    ).distinct()
    seeds = distances.join(sources.select("node").distinct(), "node").withColumn(
        "distance", F.lit(0.0)
    )
    active_edges = edges
    distance_stager = IterationStager()
    frontier_stager = IterationStager()
    while True:
        grouped_seeds = repartition_for_compute(
            seeds.withColumnRenamed("district", "seeded"), "seeded"
        ).groupBy("seeded")
        cogrouped = (
            repartition_for_compute(active_edges, "district")
            .groupBy("district")
            .cogroup(grouped_seeds)
        )
        new_distances = cogrouped.applyInArrow(
            lambda left, right: _dijkstra(left, right, limit), distances.schema
        )
        shortest = (
            distances.union(new_distances)
            .groupBy("node", "district")
            .agg(F.min("distance").alias("distance"))
        )
        updated = distance_stager.stage(shortest)
        distances = updated.frame
        best = (
            distances.filter("distance IS NOT NULL")
            .groupBy("node")
            .agg(F.min("distance").alias("best"))
        )
        improved = distances.join(updated.derive(best).join_side(), "node").filter(
            "distance IS NULL OR best < distance"
        )
        frontier = frontier_stager.stage(
            improved.selectExpr("node", "district", "best AS distance")
        )
        if not frontier.rows:
            return best.withColumnRenamed("best", "distance")
        seeds = frontier.frame
        active_edges = edges.join(
            frontier.derive(seeds.select("district").distinct()).join_side(),
            "district",
            "semi",
        )


def _partition_by_locality(links: StagedFrame, *columns: str) -> DataFrame:
    """Range-partition the links by geohash so that nearby links are colocated and each partition fits in one task."""
    spark = links.frame.sparkSession
    min_partitions = math.ceil(links.rows / LINKS_PER_TASK.value(spark))
    parallelism = min(
        links.rows // _MIN_PARTITION_LINKS + 1, spark.sparkContext.defaultParallelism
    )
    num_partitions = max(min_partitions, parallelism)
    geohashed = links.frame.selectExpr(
        *columns,
        f"{geohash.sql('start.x', 'start.y', _LOCALITY_GEOHASH_LENGTH)} AS _near",
    )
    return (
        geohashed.distinct()
        .repartitionByRange(num_partitions, "_near", "a", "b")
        .drop("_near")
    )


def _dijkstra(edges: pa.Table, seeds: pa.Table, limit: float) -> pa.Table:
    edges = edges if seeds.num_rows else edges.slice(0, 0)
    endpoints = pc.dictionary_encode(
        pa.concat_arrays([edges["a"].combine_chunks(), edges["b"].combine_chunks()])
    )
    origins = endpoints.indices.to_numpy()
    sort_order = np.argsort(origins)
    offsets = counts_to_offsets(np.bincount(origins)).tolist()
    targets = np.roll(origins, edges.num_rows)[sort_order].tolist()
    lengths = np.tile(edges["length"].to_numpy(), 2)[sort_order].tolist()

    queue = sorted(
        zip(
            seeds["distance"].to_pylist(),
            pc.index_in(seeds["node"], endpoints.dictionary).to_pylist(),
        )
    )
    settled = {}
    while queue:
        distance, node = heapq.heappop(queue)
        if node in settled:
            continue
        settled[node] = distance
        for edge in range(offsets[node], offsets[node + 1]):
            if targets[edge] not in settled and distance + lengths[edge] <= limit:
                heapq.heappush(queue, (distance + lengths[edge], targets[edge]))
    return pa.table(
        {
            "node": endpoints.dictionary.take(pa.array(settled.keys(), pa.int32())),
            "district": seeds["seeded"].take(np.zeros(len(settled), np.int32)),
            "distance": pa.array(settled.values(), pa.float64()),
        }
    )
