"""Test that each job with reference SQL returns the same columns, types and rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rollbook.catalog import discover_jobs, read_result_sql
from tests.support import (
    CLUSTER_LIKE_CONFIG,
    assert_same_rows,
    collect_rows,
    run_sql,
    settings,
)

SQL_JOBS = {name: job for name, job in discover_jobs().items() if read_result_sql(job)}
SORTED_JOBS = {
    "avg_salary_by_year",
    "current_avg_salary_by_dept",
    "first_teachers",
    "highest_pay_records",
    "newest_hires_first",
    "top_intake_dept_per_year",
    "top_salary_gap_current",
    "top_salary_gap_history",
}
SETTINGS = {
    "sample": {},
    "awkward": {"spark.sql.session.timeZone": "Pacific/Kiritimati"},
    "crowded": CLUSTER_LIKE_CONFIG,
    "empty": {},
}


@pytest.fixture(scope="module", params=list(SETTINGS))
def results(request, spark):
    """Run all jobs with reference SQL on one dataset, concurrently to save time."""
    data_dir = request.getfixturevalue(request.param)
    with settings(spark, SETTINGS[request.param]), ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), job)
            for name, job in SQL_JOBS.items()
        }
    return request.param, data_dir, futures


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_reference_sql(results, name):
    dataset, data_dir, futures = results
    actual = futures[name].result()
    expected = run_sql(data_dir, read_result_sql(SQL_JOBS[name]))
    assert_same_rows(actual, expected)
    if name in SORTED_JOBS:
        assert collect_rows(actual) == collect_rows(expected)
    if dataset == "sample":
        assert expected.num_rows > 0
