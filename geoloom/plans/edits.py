"""Change data capture (CDC) jobs for the place, road and building layers.

The latest edit of a feature takes precedence, regardless of arrival order. Deleted features remain in the stored layer
as tombstones, marked `deleted`, so that an older, late-arriving upsert cannot restore them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions.geometry import get_bounds_columns, num_vertices
from geoloom.functions.wkt import from_wkt
from geoloom.operators.keyed import get_latest_records, upsert
from geoloom.plans import inputs
from geoloom.runtime.staging import checkpoint, repartition_small_scan
from geoloom.runtime.storage import resolve_output_folder
from geoloom.runtime.tasks import with_column_once
from geoloom.sources.datasets import Dataset
from geoloom.sources.snapshots import Snapshots
from geoloom.streaming.sinks import UpsertTable

FEATURE_KEY = ("layer", "feature_id")
EDIT_ORDER_COLUMNS = ("changed_at", "change_id")


def parse_edits(changes: DataFrame) -> DataFrame:
    """Add a `deleted` flag and parse `geometry` for each upsert with well-formed WKT."""
    flagged = changes.withColumn("deleted", F.col("op") == "delete")
    return with_column_once(flagged, "geometry", from_wkt("wkt"))


def filter_valid_edits(parsed_edits: DataFrame) -> DataFrame:
    """Keep all deletes and any upserts with a non-null geometry."""
    return parsed_edits.filter(
        "deleted OR (op = 'upsert' AND geometry IS NOT NULL)"
    ).drop("op", "wkt")


def read_base_layers(spark: SparkSession, data_dir: str, *layers: str) -> DataFrame:
    """Read the base map layers in the schema used to store edited layers."""
    features = inputs.decode_features(inputs.read_map_features(spark, data_dir, layers))
    edit_defaults = (
        "timestamp(NULL) AS changed_at",
        "bigint(NULL) AS change_id",
        "false AS deleted",
    )
    return features.selectExpr(
        "layer", "id AS feature_id", "class", "geometry", *edit_defaults
    )


def feature_change_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored layers and return a summary of each non-deleted feature.

    The first run initialises `layers` from the base map; the merge writes only changed features. Upserts without
    well-formed WKT are written to `ignored`.
    """
    root = resolve_output_folder(spark, output, "edited-layers")
    changes = _read_change_feed(spark, data_dir)
    layers_table = UpsertTable(spark, f"{root}/layers", FEATURE_KEY)
    if not layers_table.has(0):
        layers_table.upsert(
            read_base_layers(spark, data_dir, *inputs.FEATURE_LAYERS), 0
        )
    Dataset(spark, f"{root}/ignored").save(
        changes.filter("op = 'upsert' AND geometry IS NULL").drop("deleted", "geometry")
    )
    layers_table.merge(filter_valid_edits(changes), EDIT_ORDER_COLUMNS)
    geometry_columns = num_vertices("geometry").alias(
        "n_vertices"
    ), *get_bounds_columns("geometry")
    return (
        layers_table.read()
        .filter("NOT deleted")
        .select(*FEATURE_KEY, "class", "change_id", *geometry_columns)
    )


def place_time_travel(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: str = "2025-03-03 00:00:00Z",
    days: int = 14,
    periods: int = 4,
) -> DataFrame:
    """Commit a snapshot of the place layer after each period of edits, then count places by version and category.

    Version 0 is the unedited layer. `n_new` counts the places that were absent from the previous version.
    """
    snapshots = Snapshots(spark, resolve_output_folder(spark, output, "place-versions"))
    changes = filter_valid_edits(_read_change_feed(spark, data_dir, "layer = 'place'"))
    period = F.floor(
        (F.unix_micros("changed_at") - F.unix_micros(F.lit(start).cast("timestamp")))
        / (days * 86_400e6)
    )
    target_version = F.greatest(period, F.lit(0)) + 1
    snapshots.save(read_base_layers(spark, data_dir, "place"), 0)
    for version in range(max(snapshots.folders()) + 1, periods + 1):
        merged = upsert(
            snapshots.read(version - 1),
            changes.filter(target_version == version),
            FEATURE_KEY,
            EDIT_ORDER_COLUMNS,
        )
        snapshots.save(merged, version)

    history = inputs.union(
        snapshots.read(n).withColumn("version", F.lit(n)) for n in range(periods + 1)
    )
    in_previous_version = F.expr(
        "lag(version, 1, -1) OVER (PARTITION BY feature_id ORDER BY version) = version - 1"
    )
    return (
        history.filter("NOT deleted")
        .withColumn("was_there", in_previous_version)
        .groupBy("version", F.col("class").alias("category"))
        .agg(F.count("*").alias("n_places"), F.expr("count_if(NOT was_there) AS n_new"))
    )


def road_speed_limit_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge speed limit changes into the rules table and return the maximum limit of each non-deleted road.

    The latest list of rules replaces a road's entire list. Rules for roads that do not exist, or do not exist yet, are
    stored but excluded from the result. `change_id` is null if a road's rules have never been edited.
    """
    rules_table = UpsertTable(
        spark, resolve_output_folder(spark, output, "speed-rules"), ["feature_id"]
    )
    edit_defaults = "timestamp(NULL) AS changed_at", "bigint(NULL) AS change_id"
    base_roads = inputs.table(spark, data_dir, "road_segments").selectExpr(
        "id AS feature_id", "speed_limits", *edit_defaults
    )
    if not rules_table.has(0):
        rules_table.upsert(base_roads, 0)
    rules_table.merge(
        inputs.table(spark, data_dir, "speed_limit_changes"), EDIT_ORDER_COLUMNS
    )

    changes = filter_valid_edits(
        _read_change_feed(spark, data_dir, "layer = 'road'")
    ).select("feature_id", *EDIT_ORDER_COLUMNS, "deleted")
    history = changes.unionByName(
        base_roads.select(
            "feature_id", *EDIT_ORDER_COLUMNS, F.lit(False).alias("deleted")
        )
    )
    active_roads = (
        get_latest_records(history, ["feature_id"], EDIT_ORDER_COLUMNS)
        .filter("NOT deleted")
        .select("feature_id")
    )
    roads_with_rules = active_roads.join(rules_table.read(), "feature_id", "left")
    return roads_with_rules.selectExpr(
        "feature_id", f"{inputs.MAX_SPEED_SQL} AS speed_limit", "change_id"
    )


def _read_change_feed(
    spark: SparkSession, data_dir: str, condition: str = "true"
) -> DataFrame:
    changes = inputs.table(spark, data_dir, "feature_changes").filter(condition)
    return checkpoint(parse_edits(repartition_small_scan(changes, "change_id")))
