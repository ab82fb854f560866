"""Test that replaying both feeds matches processing each request and statement in time order.

All names, national ids and emails are synthetic test data.
"""

from datetime import date, datetime, timedelta

from tests.gyms import Gym, assert_same_rows, records
from tests.one_by_one.backlog import BacklogSimulator, get_ordered_events
from tests.runs import parametrize_job_runs
from turnstile import jobs
from turnstile.schema import INPUT_TABLES
from turnstile.sources.database import Database


def _assert_matches_replay(gym: Gym, outcomes, db: Database) -> None:
    simulator = BacklogSimulator(gym)
    assert_same_rows(outcomes, simulator.run())
    for table in ("people", "members", "passes", "visits", "enrollments"):
        assert_same_rows(db.table(table), getattr(simulator, table).values())
    assert_same_rows(db.table("class_sessions"), simulator.sessions.values())


@parametrize_job_runs(jobs.replay_full_backlog)
def test_replay_full_backlog(run):
    _assert_matches_replay(run.gym, run.result, run.db)


def test_incremental_replay_matches_full_replay(spark, messy_gym, make_gym, out_dir):
    tables = {name: messy_gym.rows(name) for name in INPUT_TABLES}
    events = get_ordered_events(messy_gym)
    first_batch = {"desk_requests": [], "row_changes": []}
    for _, feed, _, _, rows in events[: len(events) // 2]:
        first_batch[feed] += rows
    jobs.replay_full_backlog(spark, make_gym(**tables | first_batch), out_dir=out_dir)
    outcomes = jobs.replay_full_backlog(spark, messy_gym.folder, out_dir=out_dir)
    _assert_matches_replay(messy_gym, outcomes, Database(spark, out_dir))


def test_later_events_can_reuse_released_keys_and_reference_new_rows(spark, make_gym):
    def make_registration(national_id: str, email: str) -> dict:
        values = dict(
            national_id=national_id, last_name="Ruiz", first_name="Eva", email=email
        )
        return values | {"kind": "register"}

    def make_member_change(
        kind: str, member_id: int, person_id: int, email: str
    ) -> dict:
        values = dict(
            member_id=member_id, person_id=person_id, email=email, is_active=True
        )
        return values | {"kind": f"member_{kind}"}

    def make_enrollment_change(kind: str, enrollment_id: int, session_id: int) -> dict:
        values = dict(enrollment_id=enrollment_id, member_id=1, session_id=session_id)
        return values | {"kind": f"enrollment_{kind}"}

    exhausted_pass = dict(
        pass_id=1, member_id=1, type_id=1, max_uses=8, uses=8, is_active=False
    )
    exhausted_pass |= dict(start_date=date(2025, 2, 1), end_date=date(2025, 4, 1))
    scenario = [
        (make_enrollment_change("insert", 1, 1), "ACCEPTED"),
        (make_enrollment_change("insert", 2, 1), "ALREADY_ENROLLED"),
        (make_enrollment_change("delete", 1, 1), "ACCEPTED"),
        (make_enrollment_change("insert", 1, 1), "ACCEPTED"),
        (make_enrollment_change("update", 1, 2), "ACCEPTED"),
        (make_enrollment_change("insert", 2, 1), "ACCEPTED"),
        (make_registration("2", "old@example.test"), "DUPLICATE_EMAIL"),
        (make_member_change("update", 1, 1, "new@example.test"), "ACCEPTED"),
        (make_member_change("insert", 5, 2, "five@example.test"), "UNKNOWN_PERSON"),
        (make_registration("2", "old@example.test"), "ACCEPTED"),
        (
            make_member_change("insert", 5, 2, "five@example.test"),
            "DUPLICATE_NATIONAL_ID",
        ),
        (make_member_change("update", 9, 1, "nobody@example.test"), "ACCEPTED"),
        (make_registration("3", "nobody@example.test"), "ACCEPTED"),
        (make_member_change("update", 10**15, 2, "moved@example.test"), "ACCEPTED"),
        (make_registration("4", "old@example.test"), "ACCEPTED"),
        (dict(kind="check_in", member_id=1), "NO_VALID_PASS"),
        (exhausted_pass | dict(kind="pass_update", max_uses=16), "ACCEPTED"),
        (dict(kind="check_in", member_id=1), "ACCEPTED"),
    ]
    feeds = {"desk_requests": [], "row_changes": []}
    for minute, (event, _) in enumerate(scenario):
        event_time = datetime(2025, 3, 1) + timedelta(minutes=minute)
        feed = (
            "desk_requests"
            if event["kind"] in ("register", "check_in")
            else "row_changes"
        )
        feeds[feed].append(
            event
            | dict(requested_at=event_time, changed_at=event_time, statement_id=minute)
        )
    stored_tables = dict(
        people=[{}], pass_types=[{}], passes=[exhausted_pass], class_sessions=[{}, {}]
    )
    folder = make_gym(members=[{"email": "old@example.test"}], **stored_tables, **feeds)
    outcomes = records(jobs.replay_full_backlog(spark, folder).orderBy("happened_at"))
    assert [row["status"] for row in outcomes] == [status for _, status in scenario]
