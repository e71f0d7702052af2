"""Size thresholds select the execution plan and must never change the result."""

import pytest

from geoloom.plans import JOBS
from tests.support.compare import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    "job",
    [
        "observations_per_state",
        "places_in_buildings",
        "building_pair_relations",
        "road_crossings",
        "place_density_clusters",
        "road_risk_index_corrected",
        "stream_first_sightings",
    ],
)
def test_shuffled_and_salted_plans_return_same_rows(run, as_if_large, job):
    expected = collect_rows(run(JOBS[job]))
    as_if_large()
    assert_same_rows(run(JOBS[job]), expected)
