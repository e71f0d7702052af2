import re
from pathlib import Path

import numpy as np

from geoloom.plans import JOBS
from geoloom.sources import read_geoparquet
from tests.support.compare import assert_same_rows
from tests.support.shapes import Shape
from tests.support.writers import build_shapefile_set, encode_geotiff

ROOT = Path(__file__).resolve().parents[1]


def test_docs_list_all_jobs():
    assert re.findall(
        r"^\| `(\w+)`", (ROOT / "docs/jobs.md").read_text("utf-8"), re.MULTILINE
    ) == list(JOBS)


def test_readme_library_example_runs(spark, tmp_path, capsys):
    state_files = build_shapefile_set(
        5,
        [[Shape.box(4, 51, 6, 53).vertices[::-1]]],
        [("name", "C", 5, 0)],
        [["North"]],
    )
    files = {
        "sightings/a.csv": b"longitude,latitude\n5.125,52.0\n9.0,9.0\n",
        "photos/a.tif": encode_geotiff(
            np.array([np.full((4, 6), pixel_value) for pixel_value in (1, 3)], "u1")
        ),
        **{f"states/all{suffix}": content for suffix, content in state_files.items()},
    }
    for path, content in files.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_bytes(content)

    example = re.search(
        r"## Using the library\s+```python(.*?)```",
        (ROOT / "README.md").read_text("utf-8"),
        re.DOTALL,
    )
    exec(
        example.group(1),
        {"spark": spark, "data": str(tmp_path), "out": f"{tmp_path}/out"},
    )
    assert_same_rows(
        read_geoparquet(spark, f"{tmp_path}/out/sightings").select("name", "cell"),
        [("North", "u1")],
    )
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|North|16|0.5|0.5|8.0|" in stdout and "|5.125|52.0|" in stdout
