"""Incrementally refresh a stored table of road-risk scores from map edits.

Each run saves the unseen `edits` as a new batch, then upserts only the affected `features` and `scores` under that
batch ID. A batch that was saved but not completed is resumed by the next run. The classic scoring rules are used
because they make each score depend only on data within its own cell.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions.geometry import WORLD_BOUNDS
from geoloom.functions.measures import centroid
from geoloom.functions.topology import meets
from geoloom.operators.area_index import AreaIndex, stage_areas
from geoloom.operators.grids import Grid
from geoloom.operators.joins import spatial_join, stage_shapes
from geoloom.operators.keyed import get_latest_records
from geoloom.plans import edits, inputs
from geoloom.plans.assets import FEATURE_KEY, CountryFilter, classify_assets
from geoloom.plans.corridor import Corridor
from geoloom.plans.hazard_maps import HazardMaps
from geoloom.plans.road_risk import GRIDS, SCORED_PERIODS, compute_classic_scores
from geoloom.runtime.staging import (
    StagedFrame,
    checkpoint,
    repartition_small_scan,
    stage,
)
from geoloom.runtime.storage import resolve_output_folder
from geoloom.sources.snapshots import Snapshots, load_table
from geoloom.streaming.sinks import UpsertTable

log = logging.getLogger(__name__)

_ASSET_COLUMNS = (*FEATURE_KEY, "asset", "speed_limit", "geometry")


def road_risk_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    country: str = "NL",
    grid: str = "hexagons",
) -> DataFrame:
    """Apply map edits to the stored score table, rescoring only the affected motorway cells.

    The first run bootstraps the table from the unedited map. `rescored` flags the cells recomputed in this run.
    """
    root = resolve_output_folder(spark, output, "road-risk-table")
    change_feed = inputs.table(spark, data_dir, "feature_changes")
    country_filter = CountryFilter(spark, data_dir, country)
    cell_grid = GRIDS[grid]
    hazard_maps = HazardMaps.stored(spark, data_dir)
    batches = Snapshots(spark, f"{root}/edits")
    features = UpsertTable(spark, f"{root}/features", FEATURE_KEY)
    scores = UpsertTable(spark, f"{root}/scores", cell_grid.keys)

    def compute_scores(assets: DataFrame, only: StagedFrame | None = None) -> DataFrame:
        return compute_classic_scores(
            Corridor(country_filter, assets, cell_grid, only),
            hazard_maps,
            SCORED_PERIODS,
        ).drop("outline")

    if not scores.has(0):
        batches.save(change_feed.filter("false"), 0)
        null_edit_columns = "timestamp(NULL) AS changed_at", "bigint(NULL) AS change_id"
        features.upsert(
            _to_scoring_inputs(country_filter.assets()).selectExpr(
                *_ASSET_COLUMNS, *null_edit_columns
            ),
            0,
        )
        scores.upsert(compute_scores(features.read(0)).withColumn("batch", F.lit(0)), 0)
    batches.save(
        change_feed.join(
            load_table(spark, *batches.folders().values()).select("change_id"),
            "change_id",
            "anti",
        )
    )

    pending_batch_ids = [
        batch_id for batch_id in batches.folders() if not scores.has(batch_id)
    ]
    for batch_id in pending_batch_ids:
        updates = stage(
            features.newer(
                _build_edited_features(batches.read(batch_id), country_filter),
                edits.EDIT_ORDER_COLUMNS,
                batch_id - 1,
            )
        )
        features.upsert(updates.frame, batch_id)
        changed_features = features.read(batch_id - 1, only=updates).unionByName(
            updates.frame
        )
        affected_cells = _find_affected_cells(
            changed_features.filter("asset IS NOT NULL"), cell_grid
        )
        log.info("%d edited features touch %d cells", updates.rows, affected_cells.rows)

        affected_index = AreaIndex(
            affected_cells.select("outline"),
            "outline",
            WORLD_BOUNDS.xmax - WORLD_BOUNDS.xmin,
        )
        rescored = compute_scores(
            checkpoint(
                affected_index.filter_shapes(features.read(batch_id), FEATURE_KEY)
            ),
            only=affected_cells,
        )
        # A cell with no remaining motorways stays in the table with a null score.
        score_updates = affected_cells.frame.select(*cell_grid.keys).join(
            rescored, list(cell_grid.keys), "left"
        )
        scores.upsert(score_updates.withColumn("batch", F.lit(batch_id)), batch_id)
    current_scores = scores.read().filter("risk_score IS NOT NULL")
    return current_scores.withColumn(
        "rescored", F.col("batch") >= pending_batch_ids[0]
    ).drop("batch")


def _build_edited_features(
    changes: DataFrame, country_filter: CountryFilter
) -> DataFrame:
    """Build each feature from its latest valid edit. Asset columns are null unless it is an asset in the country."""
    valid_edits = edits.filter_valid_edits(
        edits.parse_edits(repartition_small_scan(changes, "change_id"))
    ).withColumnRenamed("feature_id", "id")
    latest_edits = stage(
        get_latest_records(valid_edits, FEATURE_KEY, edits.EDIT_ORDER_COLUMNS)
    )
    # Edits do not include speed limits, so an edited road keeps its limit from the base map.
    roads = inputs.read_map_features(
        country_filter.spark, country_filter.data_dir, ["road"]
    ).select(*FEATURE_KEY, "speed_limit")
    speed_limits = roads.join(
        latest_edits.select(*FEATURE_KEY).join_side(), FEATURE_KEY, "semi"
    )
    upserts = classify_assets(latest_edits.frame.filter("NOT deleted")).join(
        speed_limits, FEATURE_KEY, "left"
    )
    assets = _to_scoring_inputs(country_filter.touching(upserts)).select(
        *_ASSET_COLUMNS
    )
    return latest_edits.frame.select(*FEATURE_KEY, *edits.EDIT_ORDER_COLUMNS).join(
        assets, FEATURE_KEY, "left"
    )


def _find_affected_cells(changed_features: DataFrame, grid: Grid) -> StagedFrame:
    shapes = stage_shapes(changed_features.select("geometry"))
    intersecting_cells = spatial_join(
        grid.cells_near(shapes.frame, "geometry"), shapes, "outline", "geometry", meets
    )
    return stage_areas(
        intersecting_cells.select(*grid.keys)
        .distinct()
        .withColumn("outline", grid.outline()),
        "outline",
    )


def _to_scoring_inputs(assets: DataFrame) -> DataFrame:
    """Reduce geometries to what scoring needs: the full line for motorways and the centroid for other assets."""
    scoring_geometry = F.when(
        F.col("asset") == "motorway", F.col("geometry")
    ).otherwise(centroid("geometry"))
    return assets.withColumn("geometry", scoring_geometry)
