"""Compare each job that parses provider files with a brute-force reference built on Python's own parsers."""

import pytest

from groovelake.cli import find_jobs
from tests.support import brute_force
from tests.support.compare import assert_same_rows, rows_of
from tests.support.concurrent import side_by_side

JOBS = {name: job for name, job in find_jobs().items() if hasattr(brute_force, name)}


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", ["sample", "odd"])
@side_by_side
def test_job_matches_brute_force(run_job, data_dirs, data, name):
    expected = brute_force.expected_rows(name, data_dirs[data])
    assert expected
    assert_same_rows(rows_of(run_job(JOBS[name], data_dirs[data])), expected)
