"""Shared fixtures: a session-scoped SparkSession and the sample tables as plain Python values."""

import os

import pytest

from geoloom.runtime import settings
from geoloom.runtime.session import build_session
from tests.support.sample import Sample


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that the jobs are checked on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    local_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Test inputs are too small to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("geoloom-tests", "local[*]", local_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample(request, spark):
    return Sample(
        os.path.join(
            os.environ["TEST_DATA_DIR"], request.config.getoption("--sample", "sf0.01")
        )
    )


@pytest.fixture
def run(spark, sample):
    """Return a function that runs a job on the sample tables."""
    return lambda job, **options: job(spark, sample.folder, **options)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config for the duration of a test."""
    original_conf = {}

    def set_conf(options):
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Return a function that lowers size thresholds to force the large-input code paths for the rest of the test."""
    thresholds = {
        settings.BROADCAST_BYTES.key: 0,
        settings.HOT_KEY_ROWS.key: 10,
        settings.PAIRS_PER_TASK.key: 200,
        settings.LINKS_PER_TASK.key: 40,
    }
    return lambda: configure({"spark.sql.autoBroadcastJoinThreshold": -1, **thresholds})


@pytest.fixture(params=["small", "large"])
def either_scale(request, as_if_large):
    """Run a test twice: with the default thresholds and with the large-input code paths forced."""
    if request.param == "large":
        as_if_large()
    return request.param
