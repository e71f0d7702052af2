"""Parquet scans for tables whose rows contain full pixel arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_SCAN_SETTINGS = {
    # The default batch size of 4,096 rows would need gigabytes of memory per task for rasters.
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    # Pixel data can be hundreds of times larger in memory than on disk.
    "spark.sql.files.maxPartitionBytes": "4m",
}


def scan_pixels(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table, decoding one row at a time regardless of row group size.

    A scan uses the config of the session that created it, so a separate session avoids affecting other scans.
    """
    scan_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | _SCAN_SETTINGS
    ).items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    # A union inherits the session of its left side. The optimizer removes the empty DataFrame from the plan.
    return (
        spark.createDataFrame([], schema)
        .limit(0)
        .union(scan_session.read.schema(schema).parquet(path))
    )
