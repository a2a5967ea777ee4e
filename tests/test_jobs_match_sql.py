"""Tests that each job with a reference SQL query matches it on small, edge-case and empty inputs."""

import pytest

from rankflow.cli import discover_jobs
from tests.support import assert_same_rows, run_sql, sql_file

JOBS = {name: job for name, job in discover_jobs().items() if sql_file(job).exists()}


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables", "empty_tables"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, request, name, tables):
    source_dir = request.getfixturevalue(tables)
    job = JOBS[name]
    assert_same_rows(
        job(spark, source_dir).toArrow(), run_sql(sql_file(job).read_text(), source_dir)
    )
