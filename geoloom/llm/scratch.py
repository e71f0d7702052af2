"""Temporary tables for corpus-sized intermediate results, which must be deleted when the step using them ends."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from geoloom.runtime import storage
from geoloom.runtime.settings import session_defaults

# Settings for steps that materialize to shared storage. Their shuffle files are not needed afterwards, a skewed join is
# worth splitting even at the cost of an extra shuffle, and text is processed a few megabytes at a time anyway.
MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
}


class Tables:
    """Writes uniquely named Parquet tables to a folder. An instance only deletes tables that it wrote."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = storage.qualify_path(spark, folder)
        self._own: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(self, df: DataFrame, prefix: str, *partition_by: str) -> str:
        """Write `df` and return the generated table name."""
        name = f"{prefix}-{storage.unique_token()}"
        self._own.add(name)
        with session_defaults(self.spark, MATERIALIZE_CONF):
            df.write.options(**_PARQUET_WRITE_OPTIONS).partitionBy(
                *partition_by
            ).parquet(self.path(name))
        return name

    def store(self, df: DataFrame, prefix: str) -> DataFrame:
        """Write `df` and read it back to truncate its lineage."""
        return self.spark.read.schema(df.schema).parquet(
            self.path(self.write(df, prefix))
        )

    def discard(self, *names: str) -> None:
        """Delete the named tables, skipping any that this instance did not write."""
        for name in self._own.intersection(names):
            filesystem, location = storage.resolve_hadoop_path(
                self.spark, self.path(name)
            )
            filesystem.delete(location, True)
            self._own.remove(name)

    def discard_all(self) -> None:
        self.discard(*self._own)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Tables]:
    """Yield a store in the shared folder and delete its tables on exit. Checkpoint any results needed afterwards."""
    tables = Tables(spark, storage.get_shared_folder(spark))
    try:
        with session_defaults(spark, MATERIALIZE_CONF):
            yield tables
    finally:
        tables.discard_all()
