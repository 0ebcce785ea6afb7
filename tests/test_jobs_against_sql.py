"""Check that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from ledgermill.catalog import Job, discover_jobs
from tests.support import NO_BROADCAST, assert_matches_sql, settings

parametrize_sql_jobs = pytest.mark.parametrize(
    "job",
    [job for job in discover_jobs().values() if job.plain_sql],
    ids=lambda job: job.name,
)


def compare_selected_jobs(request, spark, data_dir: str) -> dict[Job, Future]:
    """Compare the selected jobs with their reference SQL and return one future per job.

    Jobs mostly wait on data this small, so they run concurrently. Each test then reports its own job's outcome.
    """

    def compare(job: Job) -> None:
        assert_matches_sql(job.run(spark, data_dir), job.plain_sql, data_dir)

    selected_tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(compare, job)
            for job in (test.callspec.params["job"] for test in selected_tests)
        }


@pytest.fixture(scope="module")
def realistic_comparisons(request, spark, data_dir):
    return compare_selected_jobs(request, spark, data_dir)


@pytest.fixture(scope="module")
def awkward_comparisons(request, spark, awkward_dir):
    with settings(
        spark, {"spark.sql.session.timeZone": "America/Los_Angeles", **NO_BROADCAST}
    ):
        return compare_selected_jobs(request, spark, awkward_dir)


@parametrize_sql_jobs
def test_matches_sql_on_realistic_data(realistic_comparisons, job):
    realistic_comparisons[job].result()


@parametrize_sql_jobs
def test_matches_sql_on_edge_cases_in_non_utc_time_zone_without_broadcasts(
    awkward_comparisons, job
):
    awkward_comparisons[job].result()
