from pathlib import Path

import duckdb
import pytest

from geoloom.plans import JOBS, inputs, sql
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("job", sql.list_sql_jobs())
def test_job_matches_duckdb_sql_result(run, sample, job):
    with duckdb.connect() as connection:
        for table in inputs.SCHEMAS:
            connection.read_parquet(
                str(Path(sample.folder, f"{table}.parquet"))
            ).create_view(table)
        expected = connection.sql(sql.build_statement(job)).to_arrow_table()
    actual_df = run(JOBS[job])
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, expected)
