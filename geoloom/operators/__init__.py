"""DataFrame operators: joins, aggregates, grids, rasters, graphs and partitioning."""

from geoloom.operators.aggregates import (
    convex_ranges,
    line_through,
    route_legs,
    union_of_points,
)
from geoloom.operators.area_index import AreaIndex
from geoloom.operators.clustering import density_clusters, k_means
from geoloom.operators.components import connected_components
from geoloom.operators.filters import meeting_window, points_near
from geoloom.operators.grids import HexGrid, SquareGrid
from geoloom.operators.joins import meeting_lines, related_pairs, spatial_join
from geoloom.operators.overlay import shared_areas
from geoloom.operators.patches import connected_patches
from geoloom.operators.proximity import (
    distance_join,
    line_distance_join,
    nearest_join,
    weight_within,
)
from geoloom.operators.scoring import Term, with_score
from geoloom.operators.tiling import explode_tiles, overviews, stack_rasters
from geoloom.operators.zonal import (
    match_tiles,
    tile_footprints,
    zonal_stats,
    zone_pixels,
)

__all__ = [
    "AreaIndex",
    "HexGrid",
    "SquareGrid",
    "Term",
    "connected_components",
    "connected_patches",
    "convex_ranges",
    "density_clusters",
    "distance_join",
    "explode_tiles",
    "k_means",
    "line_distance_join",
    "line_through",
    "match_tiles",
    "meeting_lines",
    "meeting_window",
    "nearest_join",
    "overviews",
    "points_near",
    "related_pairs",
    "route_legs",
    "shared_areas",
    "spatial_join",
    "stack_rasters",
    "tile_footprints",
    "union_of_points",
    "weight_within",
    "with_score",
    "zonal_stats",
    "zone_pixels",
]
