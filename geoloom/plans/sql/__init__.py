"""Reference DuckDB queries that define the results of some jobs. Input tables are read as views of the same names.

Each `<job>.sql` is a single SELECT, which may reference the CTEs defined in files prefixed with `_`.
"""

from __future__ import annotations

import re
from importlib import resources


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return [name for name in _load_sql_files() if not name.startswith("_")]


def build_statement(job_name: str) -> str:
    """Build the SQL statement for a job, including the CTEs it depends on."""
    queries, ctes = _load_sql_files(), {}

    def collect_ctes(query: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (_\w+)", query):
            collect_ctes(queries[name])
            ctes.setdefault(name, f"{name} AS MATERIALIZED (\n{queries[name]})")

    collect_ctes(queries[job_name])
    return (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{queries[job_name]})"
        if ctes
        else queries[job_name]
    )


def _load_sql_files() -> dict[str, str]:
    files = sorted(resources.files(__name__).iterdir(), key=lambda file: file.name)
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in files
        if file.name.endswith(".sql")
    }
