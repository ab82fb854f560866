"""Test that every job with a plain SQL equivalent matches that query's result in DuckDB."""

from tests.gyms import assert_same_rows, records
from tests.runs import parametrize_job_runs
from turnstile.jobs import JOBS
from turnstile.plain_sql import plain_sql

_ORDERED_REPORTS = {
    "attendance_monthly",
    "attendance_monthly_via_pass",
    "classes_available",
    "classes_available_all",
}


@parametrize_job_runs(*filter(plain_sql, JOBS.values()))
def test_job_matches_plain_sql_result(run):
    expected = run.gym.sql(plain_sql(run.job))
    assert expected.num_rows > 0
    assert run.result.schema.names == expected.schema.names
    assert run.result.schema.types == expected.schema.types
    assert_same_rows(run.result, records(expected))
    if run.job.__name__ in _ORDERED_REPORTS:
        assert records(run.result) == records(expected)
