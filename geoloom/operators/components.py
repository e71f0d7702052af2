"""Connected components of a graph given as an edge list."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.operators.keyed import balanced_join
from geoloom.runtime.settings import LINKS_PER_TASK
from geoloom.runtime.staging import StagedFrame, stage
from geoloom.runtime.tasks import Batches, map_batches


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for both endpoints of every edge `(a, b)`. A component's ID is one of its nodes.

    Each task first merges the nodes connected within its partition, so better locality in `edges` leaves less work.
    The remaining graph is reduced by randomised contraction (Bögeholz, Brand and Todor, 2020) until its edge count
    fits in one task. The number of iterations is independent of the graph's diameter.
    """
    local_labels = stage(_merge_within_partitions(edges.select("a", "b")))
    labels = local_labels.frame.groupBy("node").agg(
        F.min("component").alias("component"), F.count("*").alias("tasks")
    )
    shared_nodes = local_labels.derive(
        labels.filter("tasks > 1").selectExpr("node", "component AS b")
    )
    boundary_edges = balanced_join(
        local_labels.frame.selectExpr("node", "component AS a"), shared_nodes, ["node"]
    )
    return _relabel_components(
        labels.drop("tasks"),
        _contract_graph(_deduplicate_edges(boundary_edges), seed=0),
    )


def label_local_components(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node 0, 1, ... with the smallest node ID reachable through the edges `(a, b)`. Runs within a task."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[a] != labels[b]).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(
            labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b])
        )
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels


def _deduplicate_edges(edges: DataFrame) -> StagedFrame:
    return stage(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _contract_graph(edges: StagedFrame, seed: int) -> StagedFrame:
    if edges.rows <= LINKS_PER_TASK.value(edges.frame.sparkSession):
        return edges.derive(_merge_within_partitions(edges.frame.coalesce(1)), 2)

    # Map each node to a representative: the node with the smallest hash among itself and its neighbours.
    candidates = edges.frame.selectExpr(
        "explode(array(a, b)) AS node",
        f"IF(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS choice",
    )
    labels = stage(
        candidates.groupBy("node").agg(
            F.expr(f"min_by(choice, xxhash64({seed}, choice)) AS component")
        )
    )
    contracted = edges.frame
    for endpoint in "ab":
        contracted = balanced_join(
            contracted.withColumnRenamed(endpoint, "node"), labels, ["node"]
        )
        contracted = contracted.drop("node").withColumnRenamed("component", endpoint)
    return stage(
        _relabel_components(
            labels.frame, _contract_graph(_deduplicate_edges(contracted), seed + 1)
        )
    )


def _relabel_components(labels: DataFrame, merged: StagedFrame) -> DataFrame:
    """Update the component IDs in `labels` for components that have since been merged."""
    mapping = merged.derive(
        merged.frame.selectExpr("node AS component", "component AS merged")
    )
    joined = balanced_join(labels, mapping, ["component"], "left")
    return joined.selectExpr("node", "coalesce(merged, component) AS component")


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    merge_fn = functools.partial(
        _merge_batches, limit=LINKS_PER_TASK.value(edges.sparkSession)
    )
    return map_batches(edges, merge_fn, f"node {node_type}, component {node_type}")


def _merge_batches(batches: Batches, limit: int) -> Batches:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > limit:
            yield _merge(buffer)
            buffer = []
    if buffer:
        yield _merge(buffer)


def _merge(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = pc.dictionary_encode(
        pa.concat_arrays([batch[endpoint] for endpoint in "ab" for batch in batches])
    )
    labels = label_local_components(
        len(endpoints.dictionary), *np.split(endpoints.indices.to_numpy(), 2)
    )
    return pa.record_batch(
        {"node": endpoints.dictionary, "component": endpoints.dictionary.take(labels)}
    )
