"""Every job with a DuckDB twin gives the same rows as the twin on the shared tables."""

import pytest

from railtally.duckdb_sql import twin_sql
from railtally.plans import jobs
from railtally.streaming import jobs as streams
from twins import diff, duck_connection

TWINS = twin_sql()
JOBS = {name: getattr(streams if hasattr(streams, name) else jobs, name) for name in sorted(TWINS)}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, duck_connection(folder)


@pytest.mark.parametrize("name", JOBS)
def test_job_equals_twin(spark, tables, name):
    folder, con = tables
    problem = diff(JOBS[name](spark, folder), con, TWINS[name])
    assert problem is None, problem
