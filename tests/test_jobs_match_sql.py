"""Test that every job with a reference SQL query returns exactly the same rows as that query."""

from shelfdrift.catalog import JOBS
from shelfdrift.plans import sql
from tests.support.compare import assert_same_rows
from tests.support.expected import sql_result
from tests.support.marks import parametrize_jobs

JOBS_WITH_SQL = [name for name in JOBS if name in sql.names()]


@parametrize_jobs(*JOBS_WITH_SQL)
def test_job_matches_reference_sql(job, rows, data_dir):
    expected = sql_result(data_dir, job)
    assert expected, "the data must exercise the job"
    assert_same_rows(rows, expected)


@parametrize_jobs(
    *(job for job in JOBS if job != "social_monitor_run"), folders=("empty",)
)
def test_empty_input_returns_no_rows(rows):
    assert rows == []


@parametrize_jobs("social_monitor_run", folders=("empty",))
def test_empty_input_returns_zero_grand_totals(rows):
    assert [tuple(row.values()) for row in rows] == [(None, 0, 0, 0, 0, 0, 0, 0)]
