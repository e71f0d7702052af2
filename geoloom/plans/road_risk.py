"""Risk index for the grid cells along a country's motorways.

Homes, speed, floods and landslides raise a cell's score; emergency services and repair shops lower it. There are two
sets of scoring rules. The *classic* rules keep scores comparable with those already published: they use the speed limit
of a single segment, count flood tiles instead of flooded pixels, give every cell the full landslide weight, and scale
by fixed bounds. The *corrected* rules remove these approximations and derive their scaling bounds from the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.operators.grids import HexGrid, SquareGrid
from geoloom.operators.scoring import Term, feature_ranges, with_score
from geoloom.plans.corridor import ASSET_COUNTS, RETURN_PERIODS, Corridor
from geoloom.plans.hazard_maps import HazardMaps
from geoloom.runtime.staging import stage
from geoloom.runtime.storage import resolve_output_folder
from geoloom.sources.geoparquet_writer import write_geoparquet

GRIDS = {"hexagons": HexGrid(6), "squares": SquareGrid(16)}
SCORED_PERIODS = (10, 50, 100)

# Each feature's weight and its scaling bounds under the classic rules.
FEATURE_TERMS = (
    Term("res_building", 0.3, (0, 21042)),
    Term("emergency_services", -0.5, (0, 113)),
    Term("service_stations", -0.5, (0, 59)),
    Term("speed_limit", 0.3, (30, 130)),
)
LANDSLIDE_TERM = Term("landslide_class", 0.6, (1, 5))

# Flood weights by return period, and the classic scaling bounds for a cell's flood tile count.
FLOOD_WEIGHTS = {
    10: 0.4,
    20: 0.3,
    30: 0.2,
    40: 0.1,
    50: 0.09,
    75: 0.08,
    100: 0.07,
    200: 0.06,
    500: 0.05,
}
CLASSIC_FLOOD_BOUNDS = (0, 4)

# The baseline score of a cell with no emergency services or repair shops, and the classic normalisation constants.
BASE_SCORE = 2.0
CLASSIC_OFFSET, CLASSIC_SPAN = 2.191, 4.25 - 1.337


def road_risk_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    country: str = "NL",
    grid: str = "hexagons",
    periods: tuple[int, ...] = SCORED_PERIODS,
) -> DataFrame:
    """Score the motorway hexagons using the classic rules and write them with their cell boundaries for mapping."""
    corridor = _build_corridor(spark, data_dir, country, grid, periods)
    return _publish_scores(
        corridor,
        compute_classic_scores(corridor, HazardMaps.stored(spark, data_dir), periods),
        output,
    )


def road_risk_index_squares(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    country: str = "NL",
    grid: str = "squares",
    periods: tuple[int, ...] = SCORED_PERIODS,
) -> DataFrame:
    """Run `road_risk_index` on a 1/16-degree square grid."""
    return road_risk_index(spark, data_dir, output, country, grid, periods)


def road_risk_index_corrected(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    country: str = "NL",
    grid: str = "squares",
    periods: tuple[int, ...] = SCORED_PERIODS,
) -> DataFrame:
    """Score the motorway squares using the corrected rules and write them with their cell boundaries for mapping."""
    corridor = _build_corridor(spark, data_dir, country, grid, periods)
    return _publish_scores(
        corridor,
        compute_corrected_scores(corridor, HazardMaps.stored(spark, data_dir), periods),
        output,
    )


def road_risk_from_geotiffs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    country: str = "NL",
    grid: str = "hexagons",
    periods: tuple[int, ...] = SCORED_PERIODS,
) -> DataFrame:
    """Score the motorway hexagons using the corrected rules, directly from the raw flood and landslide GeoTIFFs.

    Where two flood studies overlap, flooded pixels from both are counted.
    """
    corridor = _build_corridor(spark, data_dir, country, grid, periods)
    hazard_maps = HazardMaps.delivered(spark, data_dir).without_class_zero()
    return _publish_scores(
        corridor, compute_corrected_scores(corridor, hazard_maps, periods), output
    )


def compute_classic_scores(
    corridor: Corridor, hazard_maps: HazardMaps, periods: Sequence[int]
) -> DataFrame:
    """Compute features and classic scores per cell. Each score depends only on data within its own cell."""
    count_columns = [*ASSET_COUNTS.values(), *(f"f{period}" for period in periods)]
    cells = corridor.measure(
        corridor.asset_counts, lambda: corridor.flood_tiles(hazard_maps, periods, "f")
    ).fillna(0, count_columns)
    features = cells.selectExpr(
        *corridor.keys, "outline", "first_speed AS speed_limit", *count_columns
    )
    flood_terms = (
        Term(f"f{period}", FLOOD_WEIGHTS[period], CLASSIC_FLOOD_BOUNDS)
        for period in periods
    )
    scored = with_score(
        features,
        "risk_score",
        [*FEATURE_TERMS, *flood_terms],
        BASE_SCORE + LANDSLIDE_TERM.weight,
    )
    return scored.withColumn(
        "norm_risk_score", (F.col("risk_score") - CLASSIC_OFFSET) / CLASSIC_SPAN
    )


def compute_corrected_scores(
    corridor: Corridor, hazard_maps: HazardMaps, periods: Sequence[int]
) -> DataFrame:
    """Compute features and corrected scores per cell, min-max normalised from 0 (lowest risk) to 1 (highest)."""
    terms = [Term(term.feature, term.weight) for term in FEATURE_TERMS]
    terms += [
        LANDSLIDE_TERM,
        *(Term(f"f{period}", FLOOD_WEIGHTS[period]) for period in periods),
    ]
    scored = with_score(
        _compute_corrected_features(corridor, hazard_maps, periods, "f"),
        "risk_score",
        terms,
        BASE_SCORE,
    )
    return with_score(scored, "norm_risk_score", [Term("risk_score", 1.0)])


def risk_feature_ranges(
    spark: SparkSession, data_dir: str, country: str = "NL", grid: str = "squares"
) -> DataFrame:
    """Return the range of each of the 14 features across the motorway cells, used to set scaling bounds."""
    corridor = _build_corridor(spark, data_dir, country, grid, RETURN_PERIODS)
    hazard_maps = HazardMaps.stored(spark, data_dir)
    features = _compute_corrected_features(
        corridor, hazard_maps, RETURN_PERIODS, "rp"
    ).drop(*corridor.keys, "outline")
    return feature_ranges(features, features.columns).withColumnRenamed(
        "n_values", "n_cells"
    )


def _build_corridor(
    spark: SparkSession, data_dir: str, country: str, grid: str, periods: Sequence[int]
) -> Corridor:
    if grid not in GRIDS or not set(periods) <= set(FLOOD_WEIGHTS):
        raise ValueError(
            f"The grid must be one of {list(GRIDS)} and the periods among {list(FLOOD_WEIGHTS)}"
        )
    return Corridor.of(spark, data_dir, country, GRIDS[grid])


def _compute_corrected_features(
    corridor: Corridor, hazard_maps: HazardMaps, periods: Sequence[int], prefix: str
) -> DataFrame:
    cells = corridor.measure(
        corridor.asset_counts,
        lambda: corridor.landslide_classes(hazard_maps),
        lambda: corridor.flooded_pixels(hazard_maps, periods, prefix),
    )
    count_columns = [
        *ASSET_COUNTS.values(),
        *(f"{prefix}{period}" for period in periods),
    ]
    columns = (
        "outline",
        "top_speed AS speed_limit",
        *count_columns,
        "max_class AS landslide_class",
    )
    return cells.fillna(0, count_columns).selectExpr(*corridor.keys, *columns)


def _publish_scores(
    corridor: Corridor, scores: DataFrame, output: str | None
) -> DataFrame:
    """Validate that the score count matches the cell count, then write the scores and cell boundaries as GeoParquet."""
    staged_scores = stage(scores)
    if staged_scores.rows != corridor.cells.rows:
        raise RuntimeError(
            f"{corridor.cells.rows} cells gave {staged_scores.rows} scores"
        )
    output = resolve_output_folder(scores.sparkSession, output, "road-risk")
    write_geoparquet(
        staged_scores.frame.withColumnRenamed("outline", "geometry"), output
    )
    return staged_scores.frame.drop("outline")
