"""Size thresholds used to select execution strategies. They never affect results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting whose default can be overridden with `spark.conf.set(key, ...)`."""

    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size in bytes for broadcasting a join side. Larger sides are shuffled.
BROADCAST_BYTES = Setting("spark.geoloom.broadcastBytes", 64 << 20)

# In a shuffle join, a key with more rows than this is salted into buckets of this size.
HOT_KEY_ROWS = Setting("spark.geoloom.hotKeyRows", 100_000)

# A join key that produces more row pairs than this is also salted.
PAIRS_PER_TASK = Setting("spark.geoloom.pairsPerTask", 50_000_000)

# Maximum input bytes per streaming micro-batch, unless a single file is larger.
BATCH_BYTES = Setting("spark.geoloom.batchBytes", 32 << 30)

# Target input bytes per output file when writing a clustered copy.
FILE_BYTES = Setting("spark.geoloom.fileBytes", 256 << 20)

# Maximum number of graph edges that one task holds in memory.
LINKS_PER_TASK = Setting("spark.geoloom.linksPerTask", 200_000)

# Target number of pixels per task when shuffling rasters.
PIXELS_PER_TASK = Setting("spark.geoloom.pixelsPerTask", 8_000_000)

# Target number of observations per task when assigning them to areas.
POINTS_PER_TASK = Setting("spark.geoloom.pointsPerTask", 250_000)


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply `defaults` to the Spark config keys that the user has not set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
