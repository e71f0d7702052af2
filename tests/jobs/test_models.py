import logging
import math
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from geoloom.plans import inputs, models
from tests.support.cells import geohash_of
from tests.support.compare import assert_same_rows, group_by_key, collect_rows


def split(row, label):
    return "unknown" if label is None else "test" if row.id[-1] in "012" else "train"


def test_site_clusters(run, sample):
    sites = np.array(sorted({row.at for row in sample.located}))
    actual = np.array(sorted(collect_rows(run(models.observation_site_clusters))))

    def assign_clusters(centroids):
        pairwise_sq_dists = ((sites[:, None] - np.array(centroids)) ** 2).sum(axis=2)
        return pairwise_sq_dists.argmin(axis=1), pairwise_sq_dists.min(axis=1)

    labels, sq_dists = assign_clusters(actual[:, 1:3])
    assert actual[:, 0].tolist() == list(range(32)) and actual[
        :, 1:3
    ].tolist() == sorted(actual[:, 1:3].tolist())
    assert actual[:, 3].tolist() == np.bincount(labels).tolist()
    assert actual[:, 4] == pytest.approx(np.bincount(labels, sq_dists))
    densest_cells = sorted(
        group_by_key((geohash_of(*xy, 2), xy) for xy in sites.tolist()).items(),
        key=lambda c: (-len(c[1]), c[0]),
    )
    assert (
        sq_dists.sum()
        <= assign_clusters(
            [np.mean(points, axis=0) for _, points in densest_cells[:32]]
        )[1].sum()
    )
    assert (
        sum(
            sites[labels == n].var(axis=0).sum() * (labels == n).sum()
            for n in range(32)
        )
        >= 0.98 * sq_dists.sum()
    )


def test_speed_limits_on_held_out_roads(run, sample, caplog):
    with caplog.at_level(logging.INFO, "geoloom"):
        actual = collect_rows(run(models.speed_limit_imputation))
    assert_same_rows(
        [row[:3] for row in actual],
        [(r.id, r.speed, split(r, r.speed)) for r in sample.layer("road")],
    )
    predicted = {row[0]: row[3] for row in actual}
    splits = group_by_key((split(r, r.speed), r) for r in sample.layer("road"))
    class_means = {
        kind: fmean(speeds)
        for kind, speeds in group_by_key(
            (road.kind, road.speed) for road in splits["train"]
        ).items()
    }
    global_mean = fmean(road.speed for road in splits["train"])

    def rmse(predict):
        return math.sqrt(
            fmean((predict(road) - road.speed) ** 2 for road in splits["test"])
        )

    assert all(map(math.isfinite, predicted.values()))
    assert float(caplog.messages[-1].split()[-1]) == pytest.approx(
        rmse(lambda road: predicted[road.id])
    )
    assert rmse(lambda road: predicted[road.id]) <= 1 + 1.1 * rmse(
        lambda road: class_means.get(road.kind, global_mean)
    )


def test_residential_classifier_on_held_out_buildings(run, sample):
    buildings = sample.drawn("building")
    is_home = {
        row.id: None if row.kind is None else row.kind in inputs.HOME_CLASSES
        for row in buildings
    }
    actual = collect_rows(run(models.residential_building_classifier))
    assert_same_rows(
        [row[:3] for row in actual],
        [(row.id, is_home[row.id], split(row, row.kind)) for row in buildings],
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in actual
    )

    splits = group_by_key(
        (split(row, row.kind), (row.shape.area, is_home[row.id])) for row in buildings
    )
    areas, labels = np.array(sorted(splits["train"])).T
    cumulative_gain = np.concatenate([[0], np.cumsum(2 * labels - 1)])
    end = np.argmax(cumulative_gain - np.minimum.accumulate(cumulative_gain))
    min_area = areas[np.argmin(cumulative_gain[:end])]
    max_area = areas[end - 1]
    baseline_accuracy = fmean(
        (min_area <= area <= max_area) == label for area, label in splits["test"]
    )
    assert (
        fmean(row[4] == row[1] for row in actual if row[2] == "test")
        >= baseline_accuracy - 0.03
    )


@pytest.mark.parametrize(
    "job, table, label, estimate",
    [
        (
            models.speed_limit_imputation,
            "road_segments",
            "speed_limits",
            "predicted_limit",
        ),
        (models.residential_building_classifier, "buildings", "class", "home_score"),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, run, sample, tmp_path, job, table, label, estimate
):
    rows = pq.read_table(f"{sample.folder}/{table}.parquet")
    masked = pc.if_else(
        pc.match_substring_regex(rows["id"], "[012]$"),
        pa.scalar(None, rows[label].type),
        rows[label],
    )
    pq.write_table(
        rows.set_column(rows.column_names.index(label), label, masked),
        tmp_path / f"{table}.parquet",
    )
    assert_same_rows(
        job(spark, str(tmp_path)).select("id", estimate),
        run(job).select("id", estimate),
    )
