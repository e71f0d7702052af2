"""Observation table maintenance: initial load, incremental append, upsert and schema evolution."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions.geometry import BOUNDS, GEOMETRY, point
from geoloom.operators.keyed import balanced_join
from geoloom.plans import inputs
from geoloom.plans.deliveries import (
    ATTRIBUTES,
    FLAT_COLUMNS,
    get_quarantine_records,
    read_delivery_lines,
    good_records,
    parse_records,
)
from geoloom.plans.inputs import POSITION_COLUMNS
from geoloom.runtime.staging import stage
from geoloom.runtime.storage import resolve_output_folder
from geoloom.sources import catalog
from geoloom.sources.snapshots import Snapshots, load_table
from geoloom.sql import spatial_sql
from geoloom.streaming.sinks import UpsertTable

log = logging.getLogger(__name__)

ARCHIVE = "archive"

# Null for archive rows, so any delivered record takes precedence in a merge.
_DELIVERY_ONLY_COLUMNS = ("modified_at", "line_order")

# A manually entered sighting: (WKT location, common name, scientific name).
MANUAL_SIGHTING = (
    "POINT (-73.96969 40.749244)",
    "purple finch",
    "haemorhous purpureus",
)


def observation_table_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sighting: tuple[str, ...] = MANUAL_SIGHTING,
) -> DataFrame:
    """Create a catalog table with geometry, insert a sighting, append the archive, and summarise it by species."""
    schema = f"location {GEOMETRY}, timestamp string, common_name string, scientific_name string"
    table_name = catalog.create_empty_table(
        spark,
        "observations",
        schema,
        resolve_output_folder(spark, output, "observation-table"),
    )
    log.info("Created %s: %s", table_name, catalog.describe_catalog(spark, table_name))

    select_sql = "SELECT ST_GeomFromText(:place), string(current_timestamp()), :common, :scientific"
    spatial_sql(
        spark,
        f"INSERT INTO {table_name} {select_sql}",
        **dict(zip(("place", "common", "scientific"), sighting)),
    )
    derived_cols = {
        "location": point(*POSITION_COLUMNS),
        "timestamp": F.col("observed_at").cast("string"),
    }
    catalog.append(
        inputs.observations(spark, data_dir).withColumns(derived_cols), table_name
    )
    return (
        spark.table(table_name)
        .groupBy("common_name", "scientific_name")
        .agg(
            F.count("*").alias("num"),
            F.count("location.kind").alias("with_location"),
            F.count("timestamp").alias("with_time"),
            *(F.expr(f"{bound[1:]}(location.{bound}) AS {bound}") for bound in BOUNDS),
        )
    )


def observation_schema_evolution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the v1 deliveries, add the `confidence` column introduced in v2, load the v2 deliveries, and query both.

    Adding the column is a metadata-only change: it reads as null from files written without it.
    """
    schema = f"""location {GEOMETRY}, observation_id bigint, observed_at timestamp,
        common_name string, scientific_name string"""
    table_name = catalog.create_empty_table(
        spark,
        "deliveries",
        schema,
        resolve_output_folder(spark, output, "delivery-table"),
    )
    records = good_records(parse_records(read_delivery_lines(spark, data_dir)))
    catalog.append(records.filter(F.col("path").startswith("v1/")), table_name)
    spark.sql(f"ALTER TABLE {table_name} ADD COLUMNS (confidence double)")
    catalog.append(records.filter(F.col("path").startswith("v2/")), table_name)
    return (
        spark.table(table_name)
        .groupBy("common_name")
        .agg(
            F.count("*").alias("num"),
            F.count("confidence").alias("with_confidence"),
            F.avg("confidence").alias("mean_confidence"),
        )
    )


class ObservationLog:
    """An append-only table that loads each source (the archive or a delivered file) exactly once.

    Each load commits its rows, quarantined lines and source list atomically, so partial loads are never visible.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._loads = Snapshots(spark, root)

    def start_from(self, archive_df: DataFrame) -> None:
        """Load the archive, unless the table is already initialised."""
        initial_df = archive_df.select(
            point(*POSITION_COLUMNS).alias("location"),
            *ATTRIBUTES,
            F.lit(ARCHIVE).alias("source"),
        )
        self._loads.save_together(
            {"rows": initial_df, "sources": initial_df.select("source").distinct()},
            version=0,
        )

    def append(self, lines: DataFrame) -> None:
        """Load CSV lines, skipping files that have already been loaded."""
        loaded_paths = stage(self.read("sources").withColumnRenamed("source", "path"))
        new_records = stage(
            parse_records(balanced_join(lines, loaded_paths, ["path"], "anti")).drop(
                "header"
            )
        )
        if new_records.rows:
            valid_df = good_records(new_records.frame).selectExpr(
                "location", *ATTRIBUTES, "path AS source"
            )
            sources = new_records.frame.selectExpr("path AS source").distinct()
            self._loads.save_together(
                {
                    "rows": valid_df,
                    "sources": sources,
                    "quarantine": get_quarantine_records(new_records.frame),
                }
            )

    def read(self, dataset_name: str = "rows") -> DataFrame:
        """Read the 'rows' or 'sources' dataset across all loads."""
        return load_table(
            self._loads.spark,
            *(f"{folder}/{dataset_name}" for folder in self._loads.folders().values()),
        )


def observation_incremental_append(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_run_before: str = "2025-05-05 00:00:00Z",
) -> DataFrame:
    """Append the deliveries to the archive in two batches, the second containing all files, and summarise by source."""
    output = resolve_output_folder(spark, output, "observation-log")
    lines = read_delivery_lines(spark, data_dir)
    ObservationLog(spark, output).start_from(inputs.observations(spark, data_dir))
    for batch_df in (
        lines.filter(F.col("modified_at") < F.lit(first_run_before).cast("timestamp")),
        lines,
    ):
        ObservationLog(spark, output).append(batch_df)
    return (
        ObservationLog(spark, output)
        .read()
        .groupBy("source")
        .agg(
            F.count("*").alias("num"),
            F.min("observation_id").alias("min_id"),
            F.max("observation_id").alias("max_id"),
            F.min("observed_at").alias("first_at"),
            F.max("observed_at").alias("last_at"),
        )
    )


def observation_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert delivered records and corrections, keeping the latest delivered record for each observation id.

    The table is initialised from the archive. A merge writes only the changed rows, as a new version, so readers see
    the previous version until the merge commits.
    """
    table = UpsertTable(
        spark,
        resolve_output_folder(spark, output, "current-observations"),
        ["observation_id"],
    )
    records = good_records(
        parse_records(read_delivery_lines(spark, data_dir))
    ).withColumnRenamed("path", "source")
    if not table.has(0):
        archive_df = (
            inputs.observations(spark, data_dir)
            .distinct()
            .select(
                point(*POSITION_COLUMNS).alias("location"),
                *ATTRIBUTES,
                F.lit(ARCHIVE).alias("source"),
            )
            .withColumns(
                {
                    name: F.lit(None).cast(records.schema[name].dataType)
                    for name in _DELIVERY_ONLY_COLUMNS
                }
            )
        )
        table.upsert(archive_df, 0)
    changes = records.select("location", *ATTRIBUTES, "source", *_DELIVERY_ONLY_COLUMNS)
    table.merge(changes, ["modified_at", "source", "line_order"])
    return table.read().selectExpr(*FLAT_COLUMNS, "source")
