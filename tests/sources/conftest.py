from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest


@pytest.fixture(params=["tree", "file table"])
def deliver(request, tmp_path):
    """Provide a function that writes {path: content} as a directory tree or Parquet table and returns its root path."""

    def write_directory_tree(files):
        for path, content in files.items():
            target = tmp_path / "in box+%20" / path
            target.parent.mkdir(parents=True, exist_ok=True)
            target.write_bytes(content)
        return str(tmp_path / "in box+%20")

    def write_file_table(files):
        rows = [
            {
                "path": path,
                "modified_at": datetime(2025, 5, 1, tzinfo=UTC),
                "content": files[path],
            }
            for path in files
        ]
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / "files.parquet")
        return str(tmp_path / "files.parquet")

    return write_directory_tree if request.param == "tree" else write_file_table
