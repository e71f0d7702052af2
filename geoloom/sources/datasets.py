"""Output directories that expose only the current data files to any reader.

Files are written to a staging directory, committed with a manifest, and only then moved to the dataset root. An
overwrite first archives the files in earlier manifests by moving them back to their commit directories. Nothing is
deleted, and files that this library did not write are not touched. An aborted write leaves the old files visible,
and interrupted moves are completed by the next write.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from geoloom.runtime import storage
from geoloom.runtime.tasks import Batches, map_batches
from geoloom.sources.snapshots import (
    Snapshots,
    load_schema,
    load_table,
    save_schema,
    save_table,
)


class Dataset:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = storage.qualify_path(spark, root)
        self._writes = Snapshots(spark, f"{self.root}/_writes")

    def publish(
        self,
        template_df: DataFrame,
        write: Callable[[str], DataFrame],
        batch: int | None = None,
    ) -> None:
        """Overwrite the dataset, or append to it if a `batch` ID is given. Appends are idempotent per batch ID.

        `write` writes rows with the schema of `template_df` to a directory and returns one manifest row per `file`.
        """

        def write_snapshot(folder: str) -> None:
            save_table(write(f"{folder}/data"), f"{folder}/files")
            save_schema(template_df, folder)
            if batch is None:
                storage.write_bytes(self.spark, f"{folder}/_REPLACES", b"")

        folder = self._writes.publish(write_snapshot, batch)
        old_folders = (
            list(self._writes.folders().values())[:-1] if batch is None else []
        )
        for old_folder in old_folders:
            if not storage.exists(self.spark, f"{old_folder}/_RETIRED"):
                self._move(old_folder, self.root, f"{old_folder}/data")
                storage.write_bytes(self.spark, f"{old_folder}/_RETIRED", b"")
        self._move(folder, f"{folder}/data", self.root)

    def save(
        self,
        frame: DataFrame,
        batch: int | None = None,
        format: str = "parquet",
        **options,
    ) -> DataFrame:
        """Publish a DataFrame using Spark's built-in writer and return the reloaded dataset."""

        def write(folder: str) -> DataFrame:
            frame.write.save(folder, format, **options)
            part_files = [
                name
                for name in storage.list_names(self.spark, folder)
                if name.startswith("part-")
            ]
            return self.spark.createDataFrame(
                pa.table({"file": pa.array(part_files, pa.string())})
            ).coalesce(1)

        self.publish(frame, write, batch)
        return self.spark.read.load(self.root, format, frame.schema, **options)

    def batches(self) -> list[int]:
        """Return the batch IDs of all committed writes."""
        return list(self._writes.folders())

    def schema(self) -> StructType | None:
        """Return the schema of the latest write, or None if this library did not write the directory."""
        return (
            load_schema(self.spark, self._writes.folder()) if self.batches() else None
        )

    def files(self) -> DataFrame:
        """Return the manifest entries of the current data files."""
        return load_table(
            self.spark, *(f"{folder}/files" for folder in self._current())
        )

    def _current(self) -> Sequence[str]:
        folders = list(self._writes.folders().values())
        overwrite_indices = (
            i
            for i in reversed(range(len(folders)))
            if storage.exists(self.spark, f"{folders[i]}/_REPLACES")
        )
        return folders[next(overwrite_indices, 0) :]

    def _move(self, commit_folder: str, source: str, target: str) -> None:
        manifest_df = load_table(self.spark, f"{commit_folder}/files").select("file")
        moved_df = map_batches(
            manifest_df,
            functools.partial(_move_files, source=source, target=target),
            "file string",
        )
        moved_df.write.format("noop").mode("append").save()


def _move_files(batches: Batches, source: str, target: str) -> Batches:
    (filesystem, source), (_, target) = storage.get_arrow_filesystem(
        source
    ), storage.get_arrow_filesystem(target)
    for batch in batches:
        for file in batch["file"].to_pylist():
            if (
                filesystem.get_file_info(f"{source}/{file}").type
                != fs.FileType.NotFound
            ):
                filesystem.create_dir(f"{target}/{file}".rpartition("/")[0])
                filesystem.move(f"{source}/{file}", f"{target}/{file}")
        yield batch
