"""Tests that each job with a reference SQL query matches it on generated and edge-case tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from hamsift.plans import all_jobs, sql
from tests.helpers import assert_same_rows, run_duckdb_query

JOBS = {
    name: job
    for name, job in all_jobs().items()
    if (files(sql) / f"{name}.sql").is_file()
}


@pytest.fixture(scope="module", params=["odd_dir", "data_dir"])
def results(request, spark):
    """Yield the input directory and a future per job; small jobs finish faster when run concurrently."""
    input_dir = request.getfixturevalue(request.param)
    with ThreadPoolExecutor(4) as pool:
        yield input_dir, {
            name: pool.submit(lambda job: job(spark, input_dir).toArrow(), job)
            for name, job in JOBS.items()
        }


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(results, name):
    input_dir, futures = results
    expected = run_duckdb_query(input_dir, name)
    assert expected.num_rows > 0
    assert_same_rows(futures[name].result(), expected)
