"""Test that jobs are idempotent and handle empty input."""

import inspect
from datetime import date

from tests.gyms import assert_same_rows, records, values
from tests.runs import run_concurrently
from turnstile.jobs import JOBS
from turnstile.sources.database import Database

_WRITING_JOBS = [
    name
    for name, job in JOBS.items()
    if {"out_dir", "pace"} & inspect.signature(job).parameters.keys() == {"out_dir"}
]

# Expected row counts for jobs that return rows even when the input tables are empty.
_EMPTY_INPUT_ROW_COUNTS = {
    "attendance_by_weekday_hour": 168,
    "constraint_summary": 90,
    "forecast_hourly_visits": 336,
    "publish_snapshot": 48,
    "write_clustered": 1,
}


def test_writing_jobs_are_idempotent(spark, messy_gym, out_dir, subtests):
    def run_and_snapshot(name: str) -> Database:
        JOBS[name](spark, messy_gym.folder, out_dir=out_dir / name)
        return Database(spark, out_dir / name)

    futures = run_concurrently(
        lambda name: [run_and_snapshot(name) for _ in range(2)], reversed(_WRITING_JOBS)
    )
    for name, future in futures.items():
        with subtests.test(name):
            first_snapshot, second_snapshot = future.result()
            assert first_snapshot.published == second_snapshot.published != []
            for table in first_snapshot.published:
                assert_same_rows(
                    second_snapshot.table(table), records(first_snapshot.table(table))
                )


def test_rerun_preserves_changes_from_intervening_job(
    spark, make_gym, out_dir, subtests
):
    pass_fields = dict(
        pass_id=1, member_id=1, type_id=1, max_uses=1, uses=0, is_active=True
    )
    pass_fields |= dict(start_date=date(2025, 3, 1), end_date=date(2025, 4, 1))
    data_dir = make_gym(
        members=[{}, {}],
        passes=[pass_fields],
        class_sessions=[{"capacity": 5}],
        enrollments=[{}],
        desk_requests=[dict(kind="check_in", member_id=1)],
        row_changes=[
            pass_fields | {"kind": "pass_insert"},
            pass_fields | {"kind": "pass_update"},
            dict(kind="enrollment_delete", enrollment_id=1),
            dict(kind="enrollment_insert", member_id=2, session_id=1, status="Activa"),
        ],
    )
    intervening_jobs = {
        "release_seats": "book_classes",
        "supersede_passes": "check_in_by_member",
        "recompute_pass_status": "check_in_by_member",
    }

    def run_job_sequence(rerun_job: str) -> list[Database]:
        snapshots = []
        for name in (rerun_job, intervening_jobs[rerun_job], rerun_job):
            JOBS[name](spark, data_dir, out_dir=out_dir / rerun_job)
            snapshots.append(Database(spark, out_dir / rerun_job))
        return snapshots

    for name, future in run_concurrently(run_job_sequence, intervening_jobs).items():
        with subtests.test(name):
            _, before_rerun, after_rerun = future.result()
            if name == "release_seats":
                assert values(
                    before_rerun.table("enrollments"), "enrollment_id", "member_id"
                ) == [(2, 2)]
            else:
                assert values(before_rerun.table("passes"), "uses", "is_active") == [
                    (1, False)
                ]
            for table in before_rerun.published:
                assert_same_rows(
                    after_rerun.table(table), records(before_rerun.table(table))
                )


def test_jobs_skip_requests_processed_by_another_job(spark, messy_gym, out_dir):
    JOBS["activate_passes"](spark, messy_gym.folder, out_dir=out_dir)
    replayed_df = JOBS["replay_front_desk"](spark, messy_gym.folder, out_dir=out_dir)
    assert_same_rows(
        replayed_df.select("request_id"), messy_gym.rows("desk_requests", "check_in")
    )


def test_jobs_handle_empty_tables(spark, empty_gym, subtests):
    futures = run_concurrently(
        lambda name: JOBS[name](spark, empty_gym.folder).collect(), reversed(JOBS)
    )
    for name, future in futures.items():
        with subtests.test(name):
            assert len(future.result()) == _EMPTY_INPUT_ROW_COUNTS.get(name, 0)
