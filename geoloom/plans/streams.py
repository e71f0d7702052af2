"""Streaming jobs that incrementally update a stored result.

Each run uses micro-batches to process the data that has arrived since the last run with the same `output`, then returns
the stored result. The result is independent of arrival order, batch sizes and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions.cells import geohash
from geoloom.functions.geometry import (
    POINT,
    POLYGON,
    get_bounds_columns,
    is_position,
    num_vertices,
    vertices,
)
from geoloom.functions.measures import area
from geoloom.operators.aggregates import convex_ranges
from geoloom.operators.area_index import AreaIndex
from geoloom.operators.grids import SquareGrid
from geoloom.operators.keyed import get_latest_records
from geoloom.plans import deliveries, edits, inputs
from geoloom.plans.inputs import POSITION_COLUMNS
from geoloom.plans.layouts import GEOHASH_LENGTH
from geoloom.runtime.staging import checkpoint, run_concurrently, stage
from geoloom.runtime.storage import resolve_output_folder
from geoloom.sources.csv_records import read_file_lines
from geoloom.sources.geoparquet import read_geoparquet
from geoloom.sources.geoparquet_writer import append_geoparquet
from geoloom.sources.snapshots import Snapshots
from geoloom.streaming.sessions import sessionize_stream
from geoloom.streaming.sinks import (
    UpsertTable,
    process_available_batches,
    upsert_aggregate,
)
from geoloom.streaming.sources import stream_files, stream_table

BATCHES = 3

# The UTC date of an observation, independent of the session time zone.
_UTC_DAY_SQL = (
    "date_from_unix_date(int(floor(unix_seconds(observed_at) / 86400))) AS day"
)

_SERVICE_COUNTS = {
    "service_stations": inputs.REPAIR_CATEGORIES,
    "emergency_services": inputs.EMERGENCY_CATEGORIES,
}


def stream_csv_to_geoparquet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append incoming CSV records to geohash-partitioned GeoParquet and return its row counts per cell and day.

    Valid records are written to `observations` under the output directory, and invalid lines to `quarantine`.
    """
    root = resolve_output_folder(spark, output, "csv-stream")
    dataset_path = f"{root}/observations"
    quarantine = Snapshots(spark, f"{root}/quarantine")

    def ingest_batch(files: DataFrame, batch_id: int) -> None:
        records = checkpoint(
            deliveries.parse_records(read_file_lines(files)).drop("header")
        )
        geohash_column = geohash(
            "location.xmin", "location.ymin", GEOHASH_LENGTH
        ).alias("geohash")
        valid_records = deliveries.good_records(records).select(
            "location", *deliveries.ATTRIBUTES, "confidence", geohash_column
        )
        run_concurrently(
            spark,
            lambda: append_geoparquet(
                valid_records, dataset_path, batch_id, partition_by="geohash"
            ),
            lambda: quarantine.save(
                deliveries.get_quarantine_records(records), batch_id
            ),
        )

    source_dir = inputs.resolve_files_root(spark, data_dir, "observation_files")
    process_available_batches(
        stream_files(spark, source_dir, f"{root}/inbox", BATCHES), root, ingest_batch
    )
    by_day = read_geoparquet(spark, dataset_path).groupBy(
        "geohash", F.expr(_UTC_DAY_SQL)
    )
    return by_day.agg(
        F.count("*").alias("num"), F.count_distinct("observation_id").alias("n_ids")
    )


def stream_region_daily_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain observation counts per region and UTC day, deduplicating by observation ID."""
    root = resolve_output_folder(spark, output, "region-daily-counts")
    observations = _stream_observations(
        spark, data_dir, root, "observed_at"
    ).dropDuplicates(["observation_id"])
    region_index = AreaIndex(inputs.read_divisions(spark, data_dir, "region"))
    with_region = region_index.join_points(
        observations, *POSITION_COLUMNS, boundary=True, how="left"
    )
    by_day = with_region.groupBy("region_id", F.expr(_UTC_DAY_SQL))
    counts = by_day.agg(
        F.count("*").alias("num"), F.max("observed_at").alias("last_at")
    )
    return upsert_aggregate(counts, root, ["region_id", "day"])


def stream_first_sightings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the earliest sighting of each species strictly inside each county, accounting for late-arriving data."""
    root = resolve_output_folder(spark, output, "first-sightings")
    keys = ["county_id", "common_name"]
    observations = _stream_observations(
        spark, data_dir, root, "observed_at", "common_name"
    )
    with_county = AreaIndex(
        inputs.read_divisions(spark, data_dir, "county")
    ).join_points(observations, *POSITION_COLUMNS)
    earliest = with_county.groupBy(*keys).agg(
        F.min(F.struct("observed_at", "observation_id")).alias("first")
    )
    return upsert_aggregate(
        earliest.select(*keys, "first.observation_id", "first.observed_at"), root, keys
    )


def stream_feeder_visits(
    spark: SparkSession, data_dir: str, output: str | None = None, gap_s: int = 300
) -> DataFrame:
    """Sessionize observations into visits per species and feeder. A gap longer than `gap_s` seconds ends a visit."""
    root = resolve_output_folder(spark, output, "feeder-visits")
    observations = _stream_observations(
        spark, data_dir, root, "observed_at", "common_name"
    ).dropDuplicates(["observation_id"])
    return sessionize_stream(
        observations, root, [*POSITION_COLUMNS, "common_name"], "observed_at", gap_s
    )


def stream_species_ranges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each species' count and convex hull. The stored hull's vertices summarise all earlier observations."""
    root = resolve_output_folder(spark, output, "species-ranges")
    ranges = Snapshots(spark, f"{root}/table")

    def update_ranges(batch_df: DataFrame, batch_id: int) -> None:
        points = batch_df.selectExpr("common_name", *POSITION_COLUMNS, "1L AS weight")
        if batch_id:
            explode_expr = f"posexplode({vertices.sql('geometry')}) AS (place, corner)"
            hull_vertices = ranges.read(batch_id - 1).selectExpr("*", explode_expr)
            points = points.union(
                hull_vertices.selectExpr(
                    "common_name", "corner.x", "corner.y", "IF(place = 0, num, 0)"
                )
            )
        ranges.save(
            convex_ranges(
                points, "common_name", *POSITION_COLUMNS, weight="weight"
            ).drop("n_positions"),
            batch_id,
        )

    process_available_batches(
        _stream_observations(spark, data_dir, root, "common_name"), root, update_ranges
    )
    n_corners = F.expr(
        f"{num_vertices.sql('geometry')} - int(geometry.kind = {POLYGON}) AS n_corners"
    )
    range_area = area("geometry").alias("area_deg2")
    return ranges.read().select(
        "common_name", "num", n_corners, range_area, *get_bounds_columns("geometry")
    )


def stream_service_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain repair shop and emergency service counts per grid cell from a stream of place edits.

    For each edited place, its previous contribution to the counts is subtracted and its new contribution is added.
    """
    root = resolve_output_folder(spark, output, "service-counts")
    grid = SquareGrid()
    places = UpsertTable(spark, f"{root}/places", ["feature_id"])
    counts = UpsertTable(spark, f"{root}/table", grid.keys)

    def sum_by_cell(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in _SERVICE_COUNTS)
        return df.dropna(subset=list(grid.keys)).groupBy(*grid.keys).agg(*sums)

    def apply_changes(changes: DataFrame, batch_id: int) -> None:
        contributions = _compute_count_contributions(
            edits.filter_valid_edits(edits.parse_edits(changes)), grid
        )
        latest_edits = stage(
            get_latest_records(contributions, ["feature_id"], edits.EDIT_ORDER_COLUMNS)
        )
        before = checkpoint(places.read(batch_id, only=latest_edits))
        after = checkpoint(
            get_latest_records(
                latest_edits.frame.unionByName(before),
                ["feature_id"],
                edits.EDIT_ORDER_COLUMNS,
            )
        )
        deltas = stage(
            sum_by_cell(
                after.unionByName(
                    before.withColumns({name: -F.col(name) for name in _SERVICE_COUNTS})
                )
            )
        )
        updated_counts = sum_by_cell(
            deltas.frame.unionByName(counts.read(batch_id, only=deltas))
        )
        run_concurrently(
            spark,
            lambda: places.upsert(after, batch_id + 1),
            lambda: counts.upsert(updated_counts, batch_id + 1),
        )

    if not counts.has(0):
        places.upsert(
            _compute_count_contributions(
                edits.read_base_layers(spark, data_dir, "place"), grid
            ),
            0,
        )
        counts.upsert(sum_by_cell(places.read(0)), 0)
    process_available_batches(
        _read_stream(spark, data_dir, "feature_changes", root).filter(
            "layer = 'place'"
        ),
        root,
        apply_changes,
    )
    return counts.read().filter(" OR ".join(f"{name} > 0" for name in _SERVICE_COUNTS))


def _compute_count_contributions(places: DataFrame, grid: SquareGrid) -> DataFrame:
    """Return each place's grid cell (null if deleted or not a point) and a 0/1 indicator for each service count."""
    is_active_point = F.expr(f"NOT deleted AND geometry.kind = {POINT}")
    with_location = places.withColumn(
        "location", F.when(is_active_point, F.col("geometry"))
    )
    indicators = (
        F.when(F.col("class").isin(*categories), 1).otherwise(0).alias(name)
        for name, categories in _SERVICE_COUNTS.items()
    )
    return with_location.select(
        "feature_id",
        *edits.EDIT_ORDER_COLUMNS,
        *grid.cell_of("location.xmin", "location.ymin"),
        *indicators,
    )


def _read_stream(
    spark: SparkSession, data_dir: str, table_name: str, root: str
) -> DataFrame:
    return stream_table(
        spark,
        inputs.table_path(data_dir, table_name),
        inputs.SCHEMAS[table_name],
        f"{root}/inbox",
        BATCHES,
    )


def _stream_observations(
    spark: SparkSession, data_dir: str, root: str, *required_columns: str
) -> DataFrame:
    """Stream the observations that have a valid position and no nulls in `required_columns`."""
    observations = inputs.rename_position_columns(
        _read_stream(spark, data_dir, "observations", root)
    )
    return observations.filter(is_position(*POSITION_COLUMNS)).dropna(
        subset=list(required_columns)
    )
