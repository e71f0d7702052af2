"""Species range and distribution jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoloom.functions.cells import geohash
from geoloom.functions.geometry import POLYGON, kind_name, num_vertices, point
from geoloom.functions.measures import area
from geoloom.functions.wkb import wkb_hex
from geoloom.functions.wkt import to_wkt
from geoloom.operators.aggregates import convex_ranges, union_of_points
from geoloom.operators.grids import SquareGrid
from geoloom.operators.joins import related_pairs
from geoloom.operators.keyed import with_row_number
from geoloom.plans import inputs
from geoloom.plans.inputs import POSITION_COLUMNS
from geoloom.runtime.staging import checkpoint

# The species whose ranges are mapped by default. Note the typographic apostrophe (U+2019).
MAPPED_SPECIES = (
    "california towhee",
    "steller’s jay",
    "mountain chickadee",
    "eastern bluebird",
)

# The range model's block width in cells, and the weight of the block-level prior as a pseudo-count of feeders.
_BLOCK_CELLS = 4
_PRIOR_SITES = 16


def species_ranges(
    spark: SparkSession, data_dir: str, species: tuple[str, ...] = MAPPED_SPECIES
) -> DataFrame:
    """Return each species' observation count and range (the convex hull of its positions), by descending count."""
    observations = inputs.observations(spark, data_dir).filter(
        F.col("common_name").isin(*species)
    )
    ranges = checkpoint(convex_ranges(observations, "common_name", *POSITION_COLUMNS))
    return ranges.orderBy(F.desc("num"), "common_name").select(
        "common_name",
        "num",
        "n_positions",
        kind_name("geometry").alias("kind"),
        area("geometry").alias("area_deg2"),
        wkb_hex("geometry").alias("wkb_hex"),
    )


def species_range_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spatial relation of each pair of intersecting species ranges. Zero-area ranges are excluded."""
    observations = inputs.read_located_observations(spark, data_dir).filter(
        "scientific_name IS NOT NULL"
    )
    ranges = convex_ranges(observations, "scientific_name", *POSITION_COLUMNS).filter(
        F.col("geometry.kind") == POLYGON
    )
    ranges_with_area = ranges.select(
        F.col("scientific_name").alias("species"),
        area("geometry").alias("area"),
        "geometry",
    )
    return related_pairs(ranges_with_area, "species").select(
        "species_a", "species_b", "area_a", "area_b", "relation"
    )


def species_sites(
    spark: SparkSession,
    data_dir: str,
    geohash_length: int = 5,
    most_sites: int = 50_000,
) -> DataFrame:
    """Build a tiled dot map: a multipoint of the visited feeders for each species and geohash cell.

    A cell with more than `most_sites` feeders is split into strips ordered from west to east, one row per strip.
    """
    observations = inputs.read_located_observations(spark, data_dir)
    keys = ["common_name", "geohash"]
    sites = (
        observations.filter("common_name IS NOT NULL")
        .select("common_name", *POSITION_COLUMNS)
        .distinct()
    )
    tiles = (
        with_row_number(
            sites.withColumn("geohash", geohash(*POSITION_COLUMNS, geohash_length)),
            keys,
            POSITION_COLUMNS,
            "site_no",
        )
        .withColumn("location", point(*POSITION_COLUMNS))
        .groupBy(*keys, F.ceil(F.col("site_no") / most_sites))
        .agg(union_of_points("location").alias("sites"))
    )
    return tiles.select(
        "common_name",
        "geohash",
        num_vertices("sites").alias("n_sites"),
        to_wkt("sites").alias("wkt"),
    )


def species_range_model(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 1
) -> DataFrame:
    """Estimate where each species visits feeders, giving a tighter range than the outlier-sensitive convex hull."""
    return fit_occurrence_model(
        inputs.read_located_observations(spark, data_dir), SquareGrid(cells_per_degree)
    )


def fit_occurrence_model(
    observations: DataFrame, grid: SquareGrid, coverage: float = 0.95
) -> DataFrame:
    """Estimate the `probability` that a feeder records each species in each cell, using smoothing at two scales.

    The estimate is the distance-weighted fraction of feeders in the cell and its neighbours that recorded the species.
    Where feeders are sparse, it shrinks towards a prior: the same fraction over blocks of cells. Counting feeders
    instead of observations avoids bias from high-traffic feeders. `in_range` flags the highest-probability cells that
    together contain the `coverage` fraction of the species' feeders.
    """
    cell_keys = list(grid.keys)
    occurrences = checkpoint(
        observations.select(
            "common_name", *POSITION_COLUMNS, *grid.cell_of(*POSITION_COLUMNS)
        ).distinct()
    )
    site_counts = occurrences.drop("common_name").distinct().groupBy(*cell_keys).count()
    presence_counts = (
        occurrences.filter("common_name IS NOT NULL")
        .groupBy("common_name", *cell_keys)
        .count()
    )

    def smooth_by_block(counts: DataFrame, keys: list[str], suffix: str) -> DataFrame:
        blocks = counts.withColumns(
            {axis: F.floor(F.col(axis) / _BLOCK_CELLS) for axis in cell_keys}
        )
        return _smooth_counts(blocks, keys, suffix).selectExpr(
            *keys, "array(cell_x, cell_y) AS block", f"near_{suffix}"
        )

    block_counts = smooth_by_block(presence_counts, ["common_name"], "present").join(
        smooth_by_block(site_counts, [], "sites"), "block"
    )
    priors = block_counts.selectExpr(
        "common_name", "block", "near_present / (near_sites + 1) AS prior"
    )
    block_key = F.array(*(F.floor(F.col(axis) / _BLOCK_CELLS) for axis in cell_keys))
    estimates = (
        priors.join(
            _smooth_counts(site_counts, [], "sites").withColumn("block", block_key),
            "block",
        )
        .join(
            _smooth_counts(presence_counts, ["common_name"], "present"),
            ["common_name", *cell_keys],
            "left",
        )
        .fillna(0, ["n_present", "near_present"])
        .withColumn(
            "probability",
            F.expr(
                f"(near_present + {_PRIOR_SITES} * prior) / (near_sites + {_PRIOR_SITES})"
            ),
        )
    )

    # Window partitions are bounded: a species has at most one row per grid cell, regardless of its observation count.
    species_window = Window.partitionBy("common_name")
    preceding_window = species_window.orderBy(
        F.desc("probability"), *cell_keys
    ).rowsBetween(Window.unboundedPreceding, -1)
    in_range = F.coalesce(
        F.sum("n_present").over(preceding_window), F.lit(0)
    ) < coverage * F.sum("n_present").over(species_window)
    return estimates.select(
        "common_name",
        *cell_keys,
        "n_sites",
        "n_present",
        "probability",
        in_range.alias("in_range"),
    )


def _smooth_counts(counts: DataFrame, keys: list[str], suffix: str) -> DataFrame:
    """Return each cell's count as `n_<suffix>` and its weighted 3x3 neighbourhood sum as `near_<suffix>`.

    Weights are 1 for the cell itself, 1/2 for edge neighbours and 1/4 for diagonal neighbours.
    """
    for offset_column in ("east", "north"):
        counts = counts.selectExpr("*", f"explode(array(-1, 0, 1)) AS {offset_column}")
    return counts.groupBy(
        *keys, F.expr("cell_x + east AS cell_x"), F.expr("cell_y + north AS cell_y")
    ).agg(
        F.expr(f"sum(IF(east = 0 AND north = 0, count, 0)) AS n_{suffix}"),
        F.expr(f"sum(count / pow(2, abs(east) + abs(north))) AS near_{suffix}"),
    )
