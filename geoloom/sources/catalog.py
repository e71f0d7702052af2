"""Catalog tables with geometry columns. These are external Parquet tables, so dropping one preserves its files."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from geoloom.runtime import storage

SCHEMA = "geoloom"


def build_table_name(spark: SparkSession, prefix: str, location: str) -> str:
    """Return a deterministic, qualified table name for `location`, creating the schema if needed."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {SCHEMA} LOCATION {_quote_literal(f'{storage.get_shared_folder(spark)}/catalog')}"
    )
    return f"{SCHEMA}.{prefix}_{hashlib.sha256(location.encode()).hexdigest()[:12]}"


def declare_table(
    spark: SparkSession, name: str, columns: str, location: str
) -> DataFrame:
    """Register and return an external Parquet table at `location`, replacing any existing definition of `name`."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION {_quote_literal(location)}"
    )
    return spark.table(name)


def create_empty_table(
    spark: SparkSession, prefix: str, columns: str, root: str
) -> str:
    """Create or replace the table for `root` in a new directory and return its name. Supports `GEOMETRY` columns."""
    name = build_table_name(spark, prefix, root)
    location = f"{storage.qualify_path(spark, root)}/data-{storage.unique_token()}"
    storage.write_bytes(spark, f"{location}/_CREATED", b"")
    declare_table(spark, name, columns, location)
    return name


def append(frame: DataFrame, name: str) -> None:
    """Append rows to a table, matching columns by name."""
    frame.select(*frame.sparkSession.table(name).columns).write.insertInto(name)


def describe_catalog(spark: SparkSession, name: str) -> dict[str, list]:
    """List the available catalogs and schemas, the tables in the given table's schema, and its columns and types."""
    schema = name.rpartition(".")[0] or spark.catalog.currentDatabase()
    return {
        "catalogs": [row.catalog for row in spark.sql("SHOW CATALOGS").collect()],
        "schemas": [row.namespace for row in spark.sql("SHOW SCHEMAS").collect()],
        "tables": [
            row.tableName
            for row in spark.sql(f"SHOW TABLES IN {schema}").collect()
            if not row.isTemporary
        ],
        "columns": [
            (row.col_name, row.data_type)
            for row in spark.sql(f"DESCRIBE TABLE {name}").collect()
        ],
    }


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
