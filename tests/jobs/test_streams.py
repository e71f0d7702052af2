"""Streaming recovery tests: fail each query between the write and commit of its second batch, then restart it."""

import pytest
from pyspark.errors import StreamingQueryException

from geoloom.plans import JOBS
from geoloom.sources.snapshots import Snapshots, load_table
from tests.support import streams
from tests.support.compare import assert_same_rows
from tests.support.faults import failing_commit


@pytest.fixture
def resumed(run, tmp_path):
    def fail_and_restart(job, under="table"):
        with failing_commit(1, under), pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            run(JOBS[job], output=str(tmp_path))
        return run(JOBS[job], output=str(tmp_path))

    return fail_and_restart


def test_csv_to_geoparquet(spark, resumed, sample, tmp_path):
    actual = resumed("stream_csv_to_geoparquet", under="observations/_writes")
    assert_same_rows(actual, streams.stream_csv_to_geoparquet(sample))
    quarantine_df = load_table(
        spark, *Snapshots(spark, f"{tmp_path}/quarantine").folders().values()
    )
    assert_same_rows(
        quarantine_df.select("path", "reason"),
        [(r.path, r.status) for r in sample.records if r.status != "ok"],
    )


@pytest.mark.parametrize(
    "job",
    [
        "stream_region_daily_counts",
        "stream_first_sightings",
        "stream_feeder_visits",
        "stream_species_ranges",
        "stream_service_counts",
    ],
)
def test_stream_recovers_from_failed_commit(resumed, sample, job):
    assert_same_rows(resumed(job), getattr(streams, job)(sample))
