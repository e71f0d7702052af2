"""Ingestion jobs for observations delivered as CSV files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions.geometry import is_position, point
from geoloom.functions.predicates import inside_box
from geoloom.plans import inputs
from geoloom.plans.inputs import POSITION_COLUMNS, STUDY_WINDOW
from geoloom.runtime.staging import checkpoint
from geoloom.runtime.storage import resolve_output_folder
from geoloom.runtime.tasks import with_column_once
from geoloom.sources.csv_inference import infer_csv
from geoloom.sources.csv_records import (
    parse_finite_decimal,
    read_lines,
    split_fields,
    utc_time,
    whole_number,
)
from geoloom.sources.datasets import Dataset
from geoloom.sources.geoparquet import read_geoparquet
from geoloom.sources.geoparquet_writer import POINTS_ONLY_METADATA, write_geoparquet

# Expected CSV header for each version of the delivery format.
HEADER_V1 = (
    "observation_id",
    "anonymized_latitude",
    "anonymized_longitude",
    "timestamp",
    "common_name",
    "scientific_name",
)
HEADER_V2 = (*HEADER_V1, "confidence")

# Non-spatial columns stored for each observation.
ATTRIBUTES = ("observation_id", "observed_at", "common_name", "scientific_name")

# Select expressions that flatten a stored observation.
FLAT_COLUMNS = (
    "observation_id",
    "location.xmin AS longitude",
    "location.ymin AS latitude",
    *ATTRIBUTES[1:],
)


def read_delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(
        spark, inputs.resolve_files_root(spark, data_dir, "observation_files")
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse and validate each non-empty line, adding `status`, the point `location`, `confidence` and `ATTRIBUTES`.

    The status is 'ok' or the first failed check: 'bad_header', 'bad_shape', 'bad_id', 'bad_position' or 'bad_time'.
    Parsed columns are null unless the status is 'ok'.
    """
    parsed_fields = F.struct(
        whole_number("fields.observation_id").alias("observation_id"),
        utc_time("fields.timestamp").alias("observed_at"),
        "fields.common_name",
        "fields.scientific_name",
        parse_finite_decimal("fields.confidence").alias("confidence"),
        *(
            parse_finite_decimal(f"fields.anonymized_{name}").alias(name)
            for name in POSITION_COLUMNS
        ),
    )
    parsed = with_column_once(
        split_fields(lines, [HEADER_V1, HEADER_V2]), "typed", parsed_fields
    )
    coordinates = [f"typed.{name}" for name in POSITION_COLUMNS]
    status_sql = f"""CASE WHEN fields IS NULL THEN 'bad_header'
        WHEN fields._corrupt IS NOT NULL THEN 'bad_shape'
        WHEN typed.observation_id IS NULL THEN 'bad_id'
        WHEN {is_position.sql(*coordinates)} IS NOT TRUE THEN 'bad_position'
        WHEN typed.observed_at IS NULL THEN 'bad_time'
        ELSE 'ok' END"""
    columns = {
        "location": point.sql(*coordinates),
        **{name: f"typed.{name}" for name in (*ATTRIBUTES, "confidence")},
    }
    return parsed.withColumn("status", F.expr(status_sql)).selectExpr(
        *lines.columns,
        "status",
        *(
            f"IF(status = 'ok', {expr}, NULL) AS {name}"
            for name, expr in columns.items()
        ),
    )


def good_records(records: DataFrame) -> DataFrame:
    return records.filter("status = 'ok'")


def get_quarantine_records(records: DataFrame) -> DataFrame:
    """Return the file path, rejection reason and raw line of each invalid record."""
    return records.filter("status != 'ok'").selectExpr(
        "path", "status AS reason", "line"
    )


def observation_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each CSV line's status and, if valid, its parsed values. Invalid lines are written to `quarantine`."""
    records = checkpoint(
        parse_records(read_delivery_lines(spark, data_dir)).drop("header")
    )
    Dataset(
        spark, f"{resolve_output_folder(spark, output, 'csv-ingest')}/quarantine"
    ).save(get_quarantine_records(records))
    return records.selectExpr("path", "status", *FLAT_COLUMNS)


def observation_geoparquet_etl(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Write the valid records to GeoParquet, read them back, and flag the points inside the study window.

    Coordinates are downcast to 32-bit floats, precise to about a metre. `files` sets the number of output files.
    """
    output = resolve_output_folder(spark, output, "observations")
    valid_records = good_records(parse_records(read_delivery_lines(spark, data_dir)))
    location = point("float(location.xmin)", "float(location.ymin)").alias(
        "location", metadata=POINTS_ONLY_METADATA
    )
    write_geoparquet(valid_records.select(location, *ATTRIBUTES), output, files=files)
    in_window_sql = f"{inside_box.sql('location', *STUDY_WINDOW)} AS in_window"
    return read_geoparquet(spark, output).selectExpr(*FLAT_COLUMNS, in_window_sql)


def csv_inferred_schema(
    spark: SparkSession,
    data_dir: str,
    x: str = "anonymized_longitude",
    y: str = "anonymized_latitude",
) -> DataFrame:
    """Infer the schema of each delivery folder from its data, and return each column's type and value counts.

    Each folder's typed records, with a point `location`, are also registered as a temp view such as `v1_records`.
    """
    files = inputs.files(spark, data_dir, "observation_files", "", [""])
    folders = (
        files.filter(F.col("path").contains("/"))
        .select(F.substring_index("path", "/", 1))
        .distinct()
    )
    report_rows = []
    for (folder,) in folders.toLocalIterator():
        inferred = infer_csv(files.filter(F.col("path").startswith(f"{folder}/")), x, y)
        inferred.records.createOrReplaceTempView(
            re.sub(r"\W", "_", f"{folder}_records", flags=re.ASCII)
        )
        report_rows += [
            (folder, *column, inferred.n_records, inferred.n_points)
            for column in inferred.columns
        ]
    report_schema = """folder string, column_name string, position int, inferred_type string, n_values bigint,
        n_numbers bigint, n_times bigint, n_records bigint, n_points bigint"""
    return spark.createDataFrame(report_rows, report_schema)
