from unittest import mock

import pytest
from pyspark.sql import functions as F

from geoloom import cli
from geoloom.plans import JOBS
from geoloom.runtime import storage
from geoloom.runtime.settings import BROADCAST_BYTES
from geoloom.runtime.staging import IterationStager, cached, stage
from tests.support.compare import assert_same_rows


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.conf.get.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared"
    storage.get_shared_folder(mock_spark)
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_stage_estimates_size_of_nested_columns(spark, configure):
    df = spark.range(10).selectExpr(
        "array(struct(sequence(1, 1000))) AS a", "map(id, repeat('x', 2000)) AS m", "id"
    )
    staged = stage(df, top=F.max("id"))
    assert (staged.rows, staged.metrics) == (10, {"top": 9})
    assert staged.size == pytest.approx(10 * (8000 + 2000), rel=0.02)
    assert staged.fits_broadcast
    configure({BROADCAST_BYTES.key: staged.size})
    assert (
        staged.fits_broadcast
        and not staged.derive(staged.frame, copies=2).fits_broadcast
    )


def test_cached_unpersists_only_when_outermost_context_exits(spark):
    df = spark.range(7)
    with pytest.raises(ZeroDivisionError), cached(df):
        with cached(df) as cached_df:
            assert cached_df.count() == 7
        assert df.storageLevel.useMemory
        raise ZeroDivisionError
    assert not df.storageLevel.useMemory


def test_iteration_stager_keeps_only_latest_checkpoint(spark):
    checkpoint_dir = storage.get_shared_folder(spark)
    stager = IterationStager()
    initial = stage(spark.range(3))
    existing_names = set(storage.list_names(spark, checkpoint_dir))
    staged = [initial]
    for _ in range(3):
        staged.append(stager.stage(staged[-1].frame.selectExpr("id + 1 AS id")))
    assert len(set(storage.list_names(spark, checkpoint_dir)) - existing_names) == 1
    assert_same_rows(initial.frame.union(staged[-1].frame), spark.range(6))


def test_cli_options_match_job_signatures():
    options = cli.build_parser().parse_args(
        "road_risk_index data --country BE --grid squares --periods 20 500".split()
    )
    assert (options.country, options.grid, options.periods, options.output) == (
        "BE",
        "squares",
        [20, 500],
        None,
    )
    assert all(name in cli.build_parser().format_help() for name in JOBS)


def test_cli_runs_job_on_input_directories(spark, run, sample, tmp_path):
    for name in ("observation_files", "boundary_files"):
        for path, content in sample.files(name).items():
            (tmp_path / name / path).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / name / path).write_bytes(content)
    cli.main(
        [
            "observations_per_country",
            str(tmp_path),
            "--output",
            f"{tmp_path}/map",
            "--result",
            f"{tmp_path}/rows",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rows"), run(JOBS["observations_per_country"])
    )
    assert len(list(tmp_path.glob("map/*.parquet"))) == 1
