"""Tests that every job with a reference SQL query matches that query's result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from riskframe import statements
from riskframe.cli import discover_jobs
from riskframe.session import temporary_settings
from tests.support import LARGE_TABLE_SETTINGS, assert_matches_reference_sql

JOBS_WITH_REFERENCE_SQL = {
    name: job for name, job in discover_jobs().items() if name in statements.names()
}


def run_selected_jobs(request, spark, folder):
    """Run the jobs for the selected tests concurrently, since a single job leaves cores idle."""
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    job_names = [test.callspec.params["name"] for test in tests]

    def run_job(name):
        return JOBS_WITH_REFERENCE_SQL[name](spark, folder).toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.fixture(scope="module")
def generated_results(request, spark, tiny):
    return run_selected_jobs(request, spark, tiny)


@pytest.fixture(scope="module")
def odd_results(request, spark, odd):
    with temporary_settings(spark, LARGE_TABLE_SETTINGS):
        return run_selected_jobs(request, spark, odd)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_generated_tables(generated_results, tiny, name):
    assert_matches_reference_sql(generated_results[name].result(), name, tiny)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_edge_cases_with_hot_keys(odd_results, odd, name):
    assert_matches_reference_sql(odd_results[name].result(), name, odd)
