"""Check each job against its reference SQL on sample, edge-case and empty extracts."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from starloom.crosscheck import load_job_sql
from starloom.plans.catalogue import BUILDS, REPORTS
from tests.support.compare import diff_against_duckdb

JOBS = {**REPORTS, **BUILDS}
JOBS_WITH_SQL = [name for name, job in JOBS.items() if load_job_sql(job)]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample, awkward, empty):
    """Run the selected comparisons in a thread pool, since query planning dominates runtime on inputs this small."""
    data_dirs = {"sample": sample, "awkward": awkward, "empty": empty}

    def compare(name: str, data: str) -> dict:
        return diff_against_duckdb(
            JOBS[name](spark, data_dirs[data]),
            data_dirs[data],
            load_job_sql(JOBS[name]),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(comparisons, name, data):
    assert comparisons[name, data].result() == {}


def test_every_sql_file_belongs_to_a_registered_job():
    packages = {Path(inspect.getfile(job)).parent for job in JOBS.values()}
    assert {
        path.stem for package in packages for path in package.glob("sql/*.sql")
    } == set(JOBS_WITH_SQL)
