"""Great-circle distance joins: radius search and unbounded nearest-neighbour search."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoloom.functions.geometry import edges, is_position, known_point, rectangle
from geoloom.functions.predicates import bounds_meet
from geoloom.functions.sphere import (
    EARTH_RADIUS_M,
    arc_to_chord_length,
    cube_of,
    great_circle_m,
    squared_chord,
    unit_vector,
)
from geoloom.operators.joins import spatial_join
from geoloom.operators.keyed import balanced_join
from geoloom.runtime.staging import (
    StagedFrame,
    run_concurrently,
    repartition_for_compute,
    stage,
)
from geoloom.runtime.tasks import with_column_once

# The names of a longitude and a latitude column.
LonLat = tuple[str, str]

# Tolerance for comparing lengths on the unit sphere, equivalent to a few micrometres on Earth.
_TOLERANCE = 1e-12

# Ratio of the search radius to the initial microcluster width, and the minimum rows needed to form a microcluster.
_MICROCLUSTERS_PER_RADIUS = 7
_MIN_MICROCLUSTER_SIZE = 5

# Each pass halves the cube width this many times, until no microcluster with a radius over 1 mm exceeds the size limit.
_MICROCLUSTER_SPLIT_LEVELS = 2
_MAX_MICROCLUSTER_SIZE = 100
_LARGEST_MICROCLUSTER_SQL = "max(IF(_radius > 0.001, _n, 0))"

# Each Newton step towards an edge's nearest point gains about three digits of precision at a few kilometres' distance.
_NEWTON_STEPS = 3

# The nearest-neighbour search splits cells 2**_SPLIT_BITS ways per axis, until rows average about
# _CANDIDATE_THRESHOLD candidates.
_SPLIT_BITS = 3
_GRID_BITS = 30
_CANDIDATE_THRESHOLD = 16


def distance_join(
    left: DataFrame,
    right: DataFrame,
    left_coords: LonLat,
    right_coords: LonLat,
    radius_m: float,
) -> DataFrame:
    """Return all pairs of rows at most `radius_m` apart, with their `distance_m`. Put the smaller table on the right.

    The join key is a cube of a 3D grid. Cubes are twice as wide as the radius, so each right row is replicated to
    eight of them, anywhere on the globe.
    """
    max_chord = arc_to_chord_length(radius_m) + _TOLERANCE
    probes = _with_unit_vector(left, left_coords, "_left").selectExpr(
        "*",
        *(f"floor(_left.{axis} / {2 * max_chord}D) AS _cube_{axis}" for axis in "uvw"),
    )
    staged_right = stage(_with_unit_vector(right, right_coords, "_right"))
    replicated = staged_right.frame
    for axis in "uvw":
        first_cube = f"floor(_right.{axis} / {2 * max_chord}D - 0.5D)"
        replicated = replicated.selectExpr(
            "*", f"explode(array({first_cube}, {first_cube} + 1)) AS _cube_{axis}"
        )
    # Comparing chord lengths first avoids trigonometry for nearly every pair.
    chord_sq = squared_chord.sql("_left", "_right")
    distance = great_circle_m.sql(*left_coords, *right_coords)
    safe_chord = max(arc_to_chord_length(radius_m) - _TOLERANCE, 0.0)
    in_range = F.expr(
        f"{chord_sq} <= {max_chord**2}D AND ({chord_sq} <= {safe_chord**2}D OR {distance} <= {radius_m}D)"
    )
    join_keys = [f"_cube_{axis}" for axis in "uvw"]
    pairs = balanced_join(
        probes,
        staged_right.derive(replicated, 8),
        join_keys,
        condition=in_range,
        many_to_many=True,
    )
    return pairs.select(
        *left.columns, *right.columns, F.expr(distance).alias("distance_m")
    )


def line_distance_join(
    points: DataFrame, lines: DataFrame, coords: LonLat, geometry: str, radius_m: float
) -> DataFrame:
    """Return distinct point-line pairs at most `radius_m` apart, with `distance_m` and without the line geometry.

    Lines are interpolated linearly in degrees between vertices. The join uses individual edges rather than whole
    lines, with each edge's bounding box buffered by the radius. The nearest point on an edge is first estimated in a
    local planar projection, and then refined with Newton's method on the haversine.
    """
    (x, y), lat_buffer = coords, math.degrees(radius_m / EARTH_RADIUS_M) * (1 + 1e-9)
    line_columns = [name for name in lines.columns if name != geometry]
    lon_buffer = f"least({lat_buffer}D / cos(radians(least(greatest(abs(y1), abs(y2)) + {lat_buffer}D, 90))), 360)"
    south_west = f"least(x1, x2) - {lon_buffer}", f"least(y1, y2) - {lat_buffer}D"
    search_box = rectangle(
        *south_west,
        f"greatest(x1, x2) + {lon_buffer}",
        f"greatest(y1, y2) + {lat_buffer}D",
    )
    edge = F.expr("struct(x1, y1, x2 - x1 AS dx, y2 - y1 AS dy) AS _e")
    line_edges = lines.select(*line_columns, F.inline(edges(geometry))).select(
        *line_columns, edge, search_box.alias("_reach")
    )
    valid_points = points.filter(is_position(x, y)).withColumn(
        "_point", known_point(x, y)
    )
    pairs = spatial_join(valid_points, line_edges, "_point", "_reach", bounds_meet)

    def clamp_fraction(fraction: str) -> Column:
        return F.expr(f"least(greatest({fraction}, 0D), 1D)")

    cos_lat_sq = f"pow(cos(radians({y})), 2)"
    dot_product = f"{cos_lat_sq} * ({x} - _e.x1) * _e.dx + ({y} - _e.y1) * _e.dy"
    pairs = pairs.withColumn(
        "_share",
        clamp_fraction(
            f"try_divide({dot_product}, {cos_lat_sq} * pow(_e.dx, 2) + pow(_e.dy, 2))"
        ),
    )
    nearest = "(_e.x1 + _share * _e.dx)", "(_e.y1 + _share * _e.dy)"
    dlon = f"radians({nearest[0]} - {x})"
    dlat = f"radians({nearest[1]} - {y})"
    latitude = f"radians({nearest[1]})"
    cos_lat_product = f"cos(radians({y})) * cos({latitude})"
    gradient = f"""(sin({dlat}) - 2 * cos(radians({y})) * sin({latitude}) * pow(sin({dlon} / 2), 2)) * _e.dy
        + {cos_lat_product} * sin({dlon}) * _e.dx"""
    for _ in range(_NEWTON_STEPS):
        step = f"try_divide(degrees({gradient}), {cos_lat_product} * pow(_e.dx, 2) + pow(_e.dy, 2))"
        pairs = pairs.withColumn("_share", clamp_fraction(f"_share - {step}"))
    matches = with_column_once(
        pairs, "distance_m", great_circle_m(x, y, *nearest)
    ).filter(F.col("distance_m") <= radius_m)
    return matches.groupBy(*points.columns, *line_columns).agg(
        F.min("distance_m").alias("distance_m")
    )


def weight_within(
    left: DataFrame,
    right: DataFrame,
    left_coords: LonLat,
    right_coords: LonLat,
    radius_m: float,
) -> DataFrame:
    """For each distinct left row, sum the `weight` of right rows within `radius_m`, grouped by their other columns.

    Dense right rows are pre-aggregated into *microclusters* to avoid enumerating a quadratic number of pairs. A cluster
    entirely in range contributes its total weight. Clusters that cross the search boundary are subdivided until they
    are small, and only those still crossing it are checked row by row, so the cost per left row grows with the square
    root of the density.
    """
    group_columns = [
        name for name in right.columns if name not in (*right_coords, "weight")
    ]
    matches = _find_matches_in_range(
        left,
        right.withColumn("_clump", F.struct(*group_columns)),
        left_coords,
        right_coords,
        radius_m,
    )
    columns = (
        *left.columns,
        *(F.col("_clump")[name].alias(name) for name in group_columns),
        "weight",
    )
    weights = functools.reduce(
        DataFrame.union, (pairs.select(*columns) for pairs in matches)
    )
    return weights.groupBy(*left.columns, *group_columns).agg(
        F.sum("weight").alias("weight")
    )


def _find_matches_in_range(
    left: DataFrame,
    right: DataFrame,
    left_coords: LonLat,
    right_coords: LonLat,
    radius_m: float,
) -> Iterator[DataFrame]:
    """Yield joins of left rows to clusters or single rows that together cover each in-range right row exactly once."""
    width = radius_m / _MICROCLUSTERS_PER_RADIUS
    level = 0
    parent = F.col("_clump")
    members = _assign_clusters(right, right_coords, width, level)
    clusters = stage(
        _aggregate_clusters(members, right_coords).filter(
            f"_n >= {_MIN_MICROCLUSTER_SIZE}"
        ),
        largest=F.expr(_LARGEST_MICROCLUSTER_SQL),
    )
    if not clusters.rows:
        yield distance_join(left, right, left_coords, right_coords, radius_m)
        return
    unclustered, clustered = (
        balanced_join(members, clusters, ["_clump"], how) for how in ("anti", "semi")
    )
    yield distance_join(left, unclustered, left_coords, right_coords, radius_m)

    clustered = stage(
        clustered.groupBy("_clump", *right_coords).agg(F.sum("weight").alias("weight"))
    )
    candidates = distance_join(
        left, clusters.frame, left_coords, right_coords, radius_m + width
    )
    while True:
        yield candidates.filter(f"distance_m - {radius_m}D <= -_radius")
        boundary_pairs = candidates.filter(
            f"abs(distance_m - {radius_m}D) < _radius"
        ).select(*left.columns, parent.alias("_parent"))
        members = clustered.frame.withColumn("_parent", parent)
        if clusters.metrics["largest"] <= _MAX_MICROCLUSTER_SIZE:
            break
        level += _MICROCLUSTER_SPLIT_LEVELS
        clustered = stage(_assign_clusters(members, right_coords, width, level))
        clusters = stage(
            _aggregate_clusters(clustered.frame, right_coords, "_parent"),
            largest=F.expr(_LARGEST_MICROCLUSTER_SQL),
        )
        candidates = balanced_join(boundary_pairs, clusters, ["_parent"]).withColumn(
            "distance_m", great_circle_m(*left_coords, *right_coords)
        )
    in_range = great_circle_m(*left_coords, *right_coords) <= radius_m
    yield balanced_join(
        boundary_pairs,
        clustered.derive(members, 2),
        ["_parent"],
        condition=in_range,
        many_to_many=True,
    )


def _assign_clusters(
    rows: DataFrame, coords: LonLat, width: float, level: int
) -> DataFrame:
    return rows.withColumn(
        "_clump", F.col("_clump").withField("_cube", cube_of(*coords, width, level))
    )


def _aggregate_clusters(
    members: DataFrame, coords: LonLat, *extra_keys: str
) -> DataFrame:
    """Compute each cluster's total `weight` and a centre within `_radius` metres of all its `_n` members."""
    u, v, w = (f"(min(_at.{axis}) + max(_at.{axis})) / 2" for axis in "uvw")
    half_diagonal = f"sqrt({' + '.join(f'pow(max(_at.{axis}) - min(_at.{axis}), 2)' for axis in 'uvw')}) / 2 + {_TOLERANCE}D"
    agg_exprs = (
        "count(1) AS _n",
        "sum(weight) AS weight",
        f"degrees(atan2({v}, {u})) AS {coords[0]}",
        f"degrees(atan2({w}, hypot({u}, {v}))) AS {coords[1]}",
        f"{EARTH_RADIUS_M}D * asin(({half_diagonal}) / hypot({w}, hypot({u}, {v}))) AS _radius",
    )
    return (
        _with_unit_vector(members, coords, "_at")
        .groupBy("_clump", *extra_keys)
        .agg(*map(F.expr, agg_exprs))
    )


def nearest_join(
    rows: DataFrame,
    targets: DataFrame,
    row_coords: LonLat,
    target_coords: LonLat,
    target_id: str,
) -> DataFrame:
    """Add the nearest target's `target_id` and `distance_m` to each row with valid coordinates.

    Ties are broken by the lowest ID. Rows are assigned to progressively finer grid cells. Each cell inherits its
    parent's candidates and prunes those that are farther than another candidate everywhere in the cell, so the result
    is exact without a search radius. Both columns are null if there are no targets.
    """
    x, y = row_coords
    rows_with_id = _with_unit_vector(rows, row_coords, "_from").withColumn(
        "_id", F.monotonically_increasing_id()
    )
    extent = F.expr(
        f"array(min({x}), min({y}), greatest(max({x}) - min({x}), max({y}) - min({y})))"
    )
    distinct_targets = targets.groupBy(*target_coords).agg(
        F.min(target_id).alias(target_id)
    )
    target_vectors = _with_unit_vector(
        repartition_for_compute(distinct_targets, target_id), target_coords, "_to"
    )
    probes, candidates = run_concurrently(
        rows.sparkSession,
        lambda: stage(rows_with_id, extent=extent),
        lambda: stage(target_vectors.selectExpr("*", "0L AS _cell")),
    )
    west, south, side_length = (value or 0.0 for value in probes.metrics["extent"])

    def build_cell_sql(bits: int) -> str:
        column, row = (
            f"least(floor(({axis} - {origin!r}D) / {side_length or 1.0!r}D * {2**bits}), {2**bits - 1})"
            for axis, origin in ((x, west), (y, south))
        )
        return f"shiftleft({column}, {_GRID_BITS}) + {row}"

    bits, comparisons = 0, probes.rows * candidates.rows
    max_comparisons = _CANDIDATE_THRESHOLD * (probes.rows + candidates.rows)
    while comparisons > max_comparisons and bits < _GRID_BITS:
        probe_cells = probes.frame.selectExpr(
            "_from",
            f"{build_cell_sql(bits)} AS _cell",
            f"{build_cell_sql(bits + _SPLIT_BITS)} AS _child",
        )
        candidates = _prune_candidates(candidates, probe_cells)
        bits, comparisons = bits + _SPLIT_BITS, candidates.metrics["comparisons"]

    pairs = balanced_join(
        probes.frame.selectExpr("*", f"{build_cell_sql(bits)} AS _cell"),
        candidates,
        ["_cell"],
        "left",
    )
    best_match = F.min(
        F.struct(
            great_circle_m(*row_coords, *target_coords).alias("distance_m"), target_id
        )
    )
    nearest = pairs.groupBy("_id").agg(
        F.first(F.struct(*rows.columns)).alias("_row"), best_match.alias("_nearest")
    )
    return nearest.select("_row.*", f"_nearest.{target_id}", "_nearest.distance_m")


def _prune_candidates(candidates: StagedFrame, probe_cells: DataFrame) -> StagedFrame:
    """Propagate candidates to non-empty child cells, dropping those that cannot be nearest to any row in the child."""

    def build_vector_sql(template: str) -> str:
        return f"named_struct({', '.join(f'{axis!r}, {template.format(axis)}' for axis in 'uvw')})"

    diagonal_sq = " + ".join(
        f"pow(max(_from.{axis}) - min(_from.{axis}), 2)" for axis in "uvw"
    )
    bounding_spheres = stage(
        probe_cells.groupBy("_cell", "_child").agg(
            F.expr(build_vector_sql("(min(_from.{0}) + max(_from.{0})) / 2")).alias(
                "_centre"
            ),
            F.expr(f"sqrt({diagonal_sq}) + {_TOLERANCE}D AS _width"),
            F.expr("count(1) AS _rows"),
        )
    )
    child_candidates = balanced_join(
        candidates.frame.drop("_rows"), bounding_spheres, ["_cell"]
    )
    centre_distance_sq = squared_chord.sql("_centre", "_to")
    nearest_to_centre = child_candidates.groupBy("_child").agg(
        F.expr(build_vector_sql(f"min_by(_to.{{0}}, {centre_distance_sq})")).alias(
            "_best"
        )
    )

    # Keep a candidate if the bisector plane between it and `_best` intersects the bounding sphere of the cell's rows.
    distance_sq_diff = f"{centre_distance_sq} * {1 - _TOLERANCE}D - {squared_chord.sql('_centre', '_best')}"
    may_be_nearest = F.expr(
        f"{distance_sq_diff} <= _width * sqrt({squared_chord.sql('_to', '_best')})"
    )
    remaining_candidates = balanced_join(
        child_candidates,
        bounding_spheres.derive(nearest_to_centre),
        ["_child"],
        condition=may_be_nearest,
    )
    remaining_candidates = remaining_candidates.drop(
        "_cell", "_centre", "_width", "_best"
    ).withColumnRenamed("_child", "_cell")
    return stage(remaining_candidates, comparisons=F.sum("_rows"))


def _with_unit_vector(df: DataFrame, coords: LonLat, name: str) -> DataFrame:
    return df.filter(is_position(*coords)).withColumn(name, unit_vector(*coords))
