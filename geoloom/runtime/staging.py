"""Checkpointing with row count and size metrics.

An intermediate result that is reused, or whose size determines a join strategy, is *staged*: written once to the
shared checkpoint directory, where it survives executor loss, with its metrics collected in the same pass.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from geoloom.runtime.settings import BROADCAST_BYTES, Setting
from geoloom.runtime.storage import (
    resolve_hadoop_path,
    is_local,
    get_shared_folder,
    unique_token,
)

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StagedFrame:
    """A DataFrame with its row count, estimated in-memory size in bytes and any additional metrics."""

    frame: DataFrame
    rows: int
    size: int
    metrics: Mapping[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= BROADCAST_BYTES.value(self.frame.sparkSession)

    def derive(self, frame: DataFrame, copies: int = 1) -> StagedFrame:
        """Wrap a derived DataFrame with at most `copies` rows per input row, scaling the row count and size."""
        return StagedFrame(frame, self.rows * copies, self.size * copies, self.metrics)

    def select(self, *columns: str) -> StagedFrame:
        return self.derive(self.frame.select(*columns))

    def join_side(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it fits the threshold, or a sort-merge hint otherwise."""
        return (
            F.broadcast(self.frame) if self.fits_broadcast else self.frame.hint("merge")
        )


def stage(frame: DataFrame, **metrics: Column) -> StagedFrame:
    """Checkpoint `frame`, computing its row count, size and the named aggregates in the same pass."""
    observation_name = f"stage-{unique_token()}"
    observed_df = frame.observe(
        observation_name, *_build_metric_columns(frame, metrics)
    )
    checkpointed_df = checkpoint(observed_df)
    # An `Observation` would wait for a listener event, which a busy application may drop, and in Spark 4.1 it
    # leaves the session unserialisable, which breaks MLlib models.
    values = json.loads(
        observed_df._jdf.queryExecution()
        .observedMetrics()
        .apply(observation_name)
        .json()
    )
    return StagedFrame(
        checkpointed_df, values.pop("_rows"), values.pop("_size"), values
    )


def measure(frame: DataFrame, **metrics: Column) -> StagedFrame:
    """Collect metrics without checkpointing, for a deterministic DataFrame that is cheaper to recompute than store."""
    values = frame.agg(*_build_metric_columns(frame, metrics)).first().asDict()
    return StagedFrame(frame, values.pop("_rows"), values.pop("_size"), values)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` to the shared directory to truncate its lineage, without collecting metrics."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` for the duration of a `with` block. An already persisted DataFrame is left as is."""
    if frame.storageLevel.useMemory or frame.storageLevel.useDisk:
        yield frame
        return
    try:
        yield frame.cache()
    finally:
        frame.unpersist()


class IterationStager:
    """Stages the result of each loop iteration, retaining only the latest checkpoint in shared storage."""

    def __init__(self):
        self._folder: str | None = None

    def stage(self, frame: DataFrame) -> StagedFrame:
        """Stage `frame`, then delete the previous call's checkpoint, which must not be read again."""
        staged = stage(frame)
        if self._folder is not None:
            filesystem, hadoop_path = resolve_hadoop_path(
                frame.sparkSession, self._folder
            )
            filesystem.delete(hadoop_path, True)
        self._folder = (
            staged.frame._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        return staged


def repartition_small_scan(scan: DataFrame, *keys: str) -> DataFrame:
    """Repartition a compute-heavy scan across all cores if it has few partitions. Larger scans are unchanged."""
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism, *keys)
        if 2 * scan.rdd.getNumPartitions() <= parallelism
        else scan
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, defaulting to one per core instead of 200 in local mode."""
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def estimate_task_count(
    spark: SparkSession, workload_size: int, per_task: Setting
) -> int:
    """Estimate the task count for a measured workload. Spark uses compressed bytes, a poor proxy for memory use."""
    return max(
        math.ceil(workload_size / per_task.value(spark)),
        spark.sparkContext.defaultParallelism,
    )


def repartition_for_compute(frame: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition small, compute-heavy rows, for which size-based partitioning would create too few tasks."""
    return frame.repartition(get_shuffle_partitions(frame.sparkSession), *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _build_metric_columns(
    frame: DataFrame, metrics: Mapping[str, Column]
) -> list[Column]:
    row_size = " + ".join(
        _size_sql(f"`{field.name}`", field.dataType) for field in frame.schema
    )
    size_metrics = F.expr("count(1) AS _rows"), F.expr(
        f"coalesce(sum(8L + {row_size}), 0) AS _size"
    )
    return [*size_metrics, *(metric.alias(name) for name, metric in metrics.items())]


def _fixed_size(data_type: DataType) -> int | None:
    if isinstance(data_type, StructType):
        sizes = [_fixed_size(field.dataType) for field in data_type]
        return None if None in sizes else 16 + sum(sizes)
    return (
        None
        if isinstance(data_type, (StringType, BinaryType, ArrayType, MapType))
        else 8
    )


def _size_sql(value: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's size in bytes within a Spark row."""
    if size := _fixed_size(data_type):
        return str(size)
    if isinstance(data_type, StructType):
        return "16 + " + " + ".join(
            _size_sql(f"{value}.`{field.name}`", field.dataType) for field in data_type
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _size_sql(f"map_entries({value})", ArrayType(entry_type))
    if not isinstance(data_type, ArrayType):
        payload_size = f"octet_length({value})"
    elif size := _fixed_size(data_type.elementType):
        payload_size = f"{size}L * array_size({value})"
    else:
        payload_size = f"aggregate({value}, 0L, (_sum, _item) -> _sum + {_size_sql('_item', data_type.elementType)})"
    return f"16 + coalesce({payload_size}, 0)"
