"""Versioned outputs with atomic commits, so readers never see a partial overwrite or append.

Each write goes to a new folder and is committed by creating an empty marker of the same name in `_commits`. An
interrupted job leaves an uncommitted folder, which readers ignore. Earlier versions stay readable until they are
expired externally: this library never deletes data. Each root supports only one writer at a time.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from geoloom.runtime import storage
from geoloom.runtime.staging import run_concurrently

_SCHEMA_FILE = "_schema.json"


class Snapshots:
    """Versioned snapshots stored under a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = storage.qualify_path(spark, root)

    def folders(self) -> dict[int, str]:
        """Return the folder of each committed version, oldest first."""
        markers = storage.list_names(self.spark, f"{self.root}/_commits")
        return {
            int(name[1:].partition("-")[0]): f"{self.root}/{name}"
            for name in markers
            if name.startswith("v")
        }

    def folder(self, version: int | None = None) -> str:
        """Return the folder of `version`, which defaults to the latest."""
        folders = self.folders()
        version = max(folders, default=0) if version is None else version
        if version not in folders:
            raise FileNotFoundError(f"{self.root} has no version {version}")
        return folders[version]

    def publish(
        self, write_fn: Callable[[str], object], version: int | None = None
    ) -> str:
        """Call `write_fn` with a new folder path and commit it, by default as the next version.

        An already committed version is left unchanged, so retrying that version after a restart is idempotent.
        """
        folders = self.folders()
        version = max(folders, default=-1) + 1 if version is None else version
        if version in folders:
            return folders[version]
        name = f"v{version:010d}-{storage.unique_token()}"
        write_fn(f"{self.root}/{name}")
        storage.write_bytes(self.spark, f"{self.root}/_commits/{name}", b"")
        return f"{self.root}/{name}"

    def save(
        self, frame: DataFrame, version: int | None = None, **options: str | int
    ) -> str:
        """Publish a DataFrame as Parquet, passing `options` to the Spark writer."""
        return self.publish(
            lambda folder: save_table(frame, folder, **options), version
        )

    def save_together(
        self, tables: Mapping[str, DataFrame], version: int | None = None
    ) -> str:
        """Atomically publish several named tables as a single version."""

        def write_tables(folder: str) -> None:
            write_tasks = (
                functools.partial(save_table, df, f"{folder}/{name}")
                for name, df in tables.items()
            )
            run_concurrently(self.spark, *write_tasks)

        return self.publish(write_tables, version)

    def read(self, version: int | None = None, table_name: str = "") -> DataFrame:
        """Read a version, by default the latest. `table_name` selects a table from a multi-table version."""
        return load_table(self.spark, f"{self.folder(version)}/{table_name}")


def save_table(frame: DataFrame, folder: str, **options: str | int) -> None:
    """Write Parquet to a new folder, with a schema sidecar file so that reads skip the schema inference job."""
    frame.write.options(**options).parquet(folder)
    save_schema(frame, folder)


def load_table(spark: SparkSession, *folders: str) -> DataFrame:
    """Read folders written by `save_table`, using the last folder's schema."""
    return spark.read.schema(load_schema(spark, folders[-1])).parquet(*folders)


def save_schema(frame: DataFrame, folder: str) -> None:
    storage.write_bytes(
        frame.sparkSession, f"{folder}/{_SCHEMA_FILE}", frame.schema.json().encode()
    )


def load_schema(spark: SparkSession, folder: str) -> StructType | None:
    """Return the schema written to `folder` by `save_schema`, or None if it is missing."""
    schema_path = f"{folder}/{_SCHEMA_FILE}"
    if not storage.exists(spark, schema_path):
        return None
    return StructType.fromJson(json.loads(storage.read_bytes(spark, schema_path)))
