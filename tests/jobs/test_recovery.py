"""Iterative, join and export jobs must return the same rows despite repeated loss of shuffle files."""

import pytest

from geoloom.plans import JOBS
from geoloom.runtime.settings import LINKS_PER_TASK
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.faults import losing_workers


@pytest.mark.parametrize(
    "name",
    [
        "emergency_road_distance",
        "observations_per_country",
        "geohash_partitioned_export",
    ],
)
def test_worker_loss_does_not_change_results(spark, run, configure, name):
    configure({LINKS_PER_TASK.key: 500})
    baseline = collect_rows(run(JOBS[name]))
    with losing_workers(spark) as losses:
        recovered = collect_rows(run(JOBS[name]))
    assert losses
    assert_same_rows(recovered, baseline)
