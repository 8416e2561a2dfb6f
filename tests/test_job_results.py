"""Compare each job that has a reference SQL query with that query's result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from portalworks import statements
from portalworks.jobs import JOBS
from tests.support import assert_same_rows, query


@pytest.fixture(scope="module")
def started(request, spark, data_dir):
    """Submit the selected jobs to a thread pool and yield their futures by job name.

    At this data size each job uses only about one core, so several run concurrently.
    """
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(JOBS[name], spark, data_dir) for name in job_names}


@pytest.mark.parametrize("name", [name for name in statements.names() if name in JOBS])
def test_job_matches_reference_sql(started, data_dir, name):
    expected = query(data_dir, statements.load_sql(name))
    assert expected
    assert_same_rows(started[name].result(), expected)
