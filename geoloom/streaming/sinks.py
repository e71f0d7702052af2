"""Exactly-once sinks for writing streams to tables.

On restart, Spark replays the in-flight micro-batch. Every sink here commits a batch under its batch ID and skips IDs
that are already committed, so replays are idempotent.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.operators.keyed import get_latest_records
from geoloom.runtime.session import STATE_SETTINGS
from geoloom.runtime.settings import session_defaults
from geoloom.runtime.staging import (
    SHUFFLE_PARTITIONS,
    StagedFrame,
    get_shuffle_partitions,
    stage,
)
from geoloom.sources.snapshots import Snapshots, load_table


def process_available_batches(
    stream_df: DataFrame,
    root: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call `on_batch` for each micro-batch available since the last checkpoint under `root`, then stop."""
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{root}/_progress"
    )
    # Streaming queries open one state store per shuffle partition and never coalesce small partitions.
    partition_conf = {
        SHUFFLE_PARTITIONS: get_shuffle_partitions(stream_df.sparkSession)
    }
    with session_defaults(stream_df.sparkSession, STATE_SETTINGS | partition_conf):
        query = writer.trigger(availableNow=True).foreachBatch(on_batch).start()
    query.awaitTermination()


class UpsertTable:
    """A merge-on-read table with one current row per key and a write cost proportional to the batch size.

    Each version stores only the changed rows, and reads resolve the latest row per key. The table is compacted every
    `compact_every` versions, which caps the number of versions a read must merge. Versions must be consecutive from 0.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        compact_every: int = 16,
    ):
        self._versions = Snapshots(spark, root)
        self._keys = list(keys)
        self._compact_every = compact_every

    def has(self, version: int) -> bool:
        return version in self._versions.folders()

    def upsert(self, batch_df: DataFrame, version: int) -> None:
        """Update or insert the rows of `batch_df`, which must have at most one row per key."""
        if self.has(version):
            # Upstream stateful operators only commit their state if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        changes_df = batch_df.withColumn("_version", F.lit(version).cast("bigint"))
        if version and version % self._compact_every == 0:
            changes_df = get_latest_records(
                changes_df.unionByName(self._changes(version - 1)),
                self._keys,
                ["_version"],
            )
        self._versions.save(changes_df, version)

    def newer(
        self, changes_df: DataFrame, order_by: Sequence[str], version: int | None = None
    ) -> DataFrame:
        """Return each key's latest change by `order_by`, unless the row stored as of `version` is at least as recent."""
        latest_changes = stage(get_latest_records(changes_df, self._keys, order_by))
        stored_df = self.read(version, only=latest_changes).withColumn(
            "_stored", F.lit(True)
        )
        candidates_df = stored_df.unionByName(
            latest_changes.frame.withColumn("_stored", F.lit(False)).select(
                *stored_df.columns
            )
        )
        return (
            get_latest_records(candidates_df, self._keys, [*order_by, "_stored"])
            .filter("NOT _stored")
            .drop("_stored")
        )

    def merge(self, changes_df: DataFrame, order_by: Sequence[str]) -> None:
        """Commit the `newer` changes as the next version. Stale, duplicate or reordered changes have no effect."""
        self.upsert(self.newer(changes_df, order_by), len(self._versions.folders()))

    def read(
        self, version: int | None = None, only: StagedFrame | None = None
    ) -> DataFrame:
        """Read the table as of `version` (default: latest), optionally semi-joined to `only` on its key columns."""
        version = max(self._versions.folders()) if version is None else version
        if only is not None:
            join_keys = [key for key in self._keys if key in only.frame.columns]
            matched_df = self._changes(version).join(
                only.select(*join_keys).join_side(), join_keys, "semi"
            )
            return get_latest_records(matched_df, self._keys, ["_version"]).drop(
                "_version"
            )

        # Rows unchanged since the last compaction skip deduplication.
        base_df, *delta_dfs = (
            load_table(self._versions.spark, folder)
            for folder in self._since_compaction(version)
        )
        if not delta_dfs:
            return base_df.drop("_version")
        changes_df = functools.reduce(DataFrame.unionByName, delta_dfs)
        changed_keys_df = changes_df.select(F.struct(*self._keys).alias("_key"))
        unchanged_df = base_df.join(
            changed_keys_df, F.struct(*self._keys) == F.col("_key"), "anti"
        )
        return unchanged_df.unionByName(
            get_latest_records(changes_df, self._keys, ["_version"])
        ).drop("_version")

    def _changes(self, version: int) -> DataFrame:
        return load_table(self._versions.spark, *self._since_compaction(version))

    def _since_compaction(self, version: int) -> list[str]:
        folders = self._versions.folders()
        return [
            folders[v]
            for v in range(version - version % self._compact_every, version + 1)
        ]


def upsert_aggregate(
    aggregate_df: DataFrame, root: str, keys: Sequence[str]
) -> DataFrame:
    """Write all available batches of a streaming aggregation to an `UpsertTable` and return its current rows."""
    table = UpsertTable(aggregate_df.sparkSession, f"{root}/table", keys)
    process_available_batches(aggregate_df, root, table.upsert, "update")
    return table.read()
