"""Expected output of each streaming job after it has processed the full sample, computed in plain Python."""

import math
from datetime import timedelta

from geoloom.plans import inputs
from tests.support.cells import geohash_of
from tests.support.compare import group_by_key
from tests.support.sample import make_cached_point_lookup
from tests.support.shapes import compute_convex_hull


def _deduplicate_detections(sample):
    return [
        row
        for row in {row.observation_id: row for row in sample.located}.values()
        if row.observed_at
    ]


def stream_csv_to_geoparquet(sample):
    ids = group_by_key(
        ((geohash_of(r.x, r.y, 2), r.observed_at.date()), r.observation_id)
        for r in sample.good_records
    )
    return [(*key, len(group), len(set(group))) for key, group in ids.items()]


def stream_region_daily_counts(sample):
    find_regions = make_cached_point_lookup(sample.areas("region").meeting)
    times_by_key = group_by_key(
        ((key, r.observed_at.date()), r.observed_at)
        for r in _deduplicate_detections(sample)
        for key in find_regions(r.at) or [None]
    )
    return [(*key, len(times), max(times)) for key, times in times_by_key.items()]


def stream_first_sightings(sample):
    find_counties = make_cached_point_lookup(sample.areas("county").containing)
    sightings = group_by_key(
        ((county, row.common_name), (row.observed_at, row.observation_id))
        for row in _deduplicate_detections(sample)
        for county in find_counties(row.at)
        if row.common_name is not None
    )
    return [(*key, *min(group)[::-1]) for key, group in sightings.items()]


def stream_feeder_visits(sample):
    identified_rows = (
        row for row in _deduplicate_detections(sample) if row.common_name is not None
    )
    visits = []
    for key, times in group_by_key(
        ((*row.at, row.common_name), row.observed_at) for row in identified_rows
    ).items():
        for event_time in sorted(times):
            if (
                not visits
                or visits[-1][0] != key
                or event_time - visits[-1][1][-1] > timedelta(seconds=300)
            ):
                visits.append((key, []))
            visits[-1][1].append(event_time)
    return [
        (*key, visit_times[0], visit_times[-1], len(visit_times))
        for key, visit_times in visits
    ]


def stream_species_ranges(sample):
    points = group_by_key(
        (row.common_name, row.at)
        for row in sample.located
        if row.common_name is not None
    )
    hulls = {name: compute_convex_hull(set(group)) for name, group in points.items()}
    return [
        (name, len(points[name]), len(set(hull.vertices)), hull.area, *hull.bounds)
        for name, hull in hulls.items()
    ]


def stream_service_counts(sample):
    points = (
        row
        for row in sample.edited("place").values()
        if row.shape and row.shape.kind == 1 and row.shape.vertices
    )
    cells = group_by_key(
        (tuple(math.floor(16 * coord) for coord in row.shape.vertices[0]), row.kind)
        for row in points
    )
    counts_by_cell = {
        cell: [
            sum(kind in categories for kind in kinds)
            for categories in (inputs.REPAIR_CATEGORIES, inputs.EMERGENCY_CATEGORIES)
        ]
        for cell, kinds in cells.items()
    }
    return [(*cell, *counts) for cell, counts in counts_by_cell.items() if any(counts)]
