"""Arrow UDF and `mapInArrow` helpers that ship this package to the executors."""

from __future__ import annotations

import functools
import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geoloom.runtime import storage

Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_to = weakref.WeakSet()
_ship_lock = threading.Lock()

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per application.

    If the package was imported from an archive, it was already distributed with `--py-files`.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_to or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        archive_path = f"{storage.get_shared_folder(spark)}/{_PACKAGE_DIR.name}-{storage.unique_token()}.zip"
        storage.write_bytes(spark, archive_path, buffer.getvalue())
        sc.addPyFile(archive_path)
        _shipped_to.add(sc)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MiB, for steps whose rows contain pixels, boundaries or entire files.

    Spark reads the limit at execution time, so it remains set on the session. A user-configured limit is preserved.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


class BatchFunction:
    """A scalar Arrow UDF that can be called like any Column function."""

    def __init__(self, kernel: Callable[..., pa.Array], return_type: str):
        functools.update_wrapper(self, kernel)
        self.kernel = kernel
        self.return_type = return_type

    def udf(self, spark: SparkSession):
        ship_package(spark)
        return F.arrow_udf(self.kernel, self.return_type)

    def __call__(self, *args: Column | str | float) -> Column:
        columns = (
            arg if isinstance(arg, (Column, str)) else F.lit(arg) for arg in args
        )
        return self.udf(SparkSession.active())(*columns).alias(self.__name__)


def batch_function(
    return_type: str,
) -> Callable[[Callable[..., pa.Array]], BatchFunction]:
    """Decorator form of `BatchFunction`. Unlike `arrow_udf` it needs no session at import time."""
    return lambda kernel: BatchFunction(kernel, return_type)


def map_batches(
    frame: DataFrame, task: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this package to the executors and apply `task` with `mapInArrow`."""
    ship_package(frame.sparkSession)
    return frame.mapInArrow(task, schema)


def with_column_once(frame: DataFrame, name: str, column: Column) -> DataFrame:
    """Add a column while preventing repeated evaluation of an expensive parser or Python UDF.

    Catalyst inlines a column's expression into every downstream filter on it. A generator prevents this, while
    filters on other columns are still pushed down to the scan.
    """
    return frame.withColumn(name, F.explode(F.array(column)))
