"""Test that front-desk job outcomes and output tables match sequential request processing."""

from collections import Counter

from tests.gyms import assert_same_rows, to_sorted_tuples
from tests.one_by_one.desk import DeskSimulator, by_call, by_entry, normalize_text
from tests.runs import Run, run_job, parametrize_job_runs
from turnstile import jobs
from turnstile.desk.admission import Policy
from turnstile.functions.passes import PassRules
from turnstile.schema import PASSES


@parametrize_job_runs(jobs.check_in_by_member, jobs.check_in_by_pass)
def test_check_in(run):
    desk = DeskSimulator(run.gym)
    requests = sorted(run.gym.rows("desk_requests", "check_in"), key=by_entry)
    by_pass = run.job is jobs.check_in_by_pass
    outcomes = [desk.check_in(request, by_pass) for request in requests]

    assert_same_rows(run.result, outcomes)
    assert_same_rows(run.db.table("passes"), desk.passes.values())
    assert_same_rows(run.db.table("visits"), desk.visits.values())


@parametrize_job_runs(jobs.check_in_policy_comparison)
def test_policy_comparison(run):
    by_member_desk = DeskSimulator(run.gym)
    by_pass_desk = DeskSimulator(run.gym)
    outcomes = [
        (
            by_member_desk.check_in(request, False)["status"],
            by_pass_desk.check_in(request, True)["status"],
            request["member_id"],
        )
        for request in sorted(run.gym.rows("desk_requests", "check_in"), key=by_entry)
    ]
    request_counts = Counter(row[:2] for row in outcomes)
    member_counts = Counter(row[:2] for row in set(outcomes) if row[2] is not None)

    assert to_sorted_tuples(run.result) == sorted(
        (*pair, request_counts[pair], member_counts[pair]) for pair in request_counts
    )


@parametrize_job_runs(jobs.activate_passes)
def test_activate_passes(run):
    desk = DeskSimulator(run.gym)
    initial_passes = run.gym.by_id("passes")
    outcomes = [
        desk.activate_pass(request)
        for request in run.gym.rows("desk_requests", "activate_pass")
    ]
    desk.sweep()

    assert_same_rows(run.result, outcomes)
    assert_same_rows(run.db.table("passes"), desk.passes.values())
    changed = [
        row for key, row in desk.passes.items() if row != initial_passes.get(key)
    ]
    assert_same_rows(run.db.table("pass_history").select(*PASSES.columns), changed)


@parametrize_job_runs(jobs.register_members)
def test_register_members(run):
    desk = DeskSimulator(run.gym)
    outcomes = [
        desk.register(request) for request in run.gym.rows("desk_requests", "register")
    ]

    assert_same_rows(run.result, outcomes)
    assert_same_rows(run.db.table("people"), desk.people.values())
    assert_same_rows(run.db.table("members"), desk.members.values())


@parametrize_job_runs(jobs.replay_front_desk)
def test_replay_front_desk(run):
    _assert_matches_replay(run, DeskSimulator(run.gym), by_pass=False)


def test_replay_front_desk_with_custom_rules(spark, messy_gym, out_dir):
    options = dict(policy=Policy.BY_PASS, rules=PassRules(2, {"LIBRE": 3}))
    run = run_job(spark, jobs.replay_front_desk, messy_gym, out_dir, **options)
    _assert_matches_replay(
        run, DeskSimulator(messy_gym, daily_type=2, caps={"libre": 3}), by_pass=True
    )


def _assert_matches_replay(run: Run, desk: DeskSimulator, by_pass: bool) -> None:
    outcomes = [
        (
            desk.check_in(request, by_pass)
            if request["kind"] == "check_in"
            else desk.activate_pass(request)
        )
        for request in sorted(
            run.gym.rows("desk_requests", "check_in", "activate_pass"), key=by_call
        )
    ]

    assert_same_rows(run.result, outcomes)
    assert_same_rows(run.db.table("passes"), desk.passes.values())
    assert_same_rows(run.db.table("visits"), desk.visits.values())


@parametrize_job_runs(jobs.book_classes)
def test_book_classes(run):
    members = run.gym.by_id("members")
    sessions = run.gym.by_id("class_sessions")
    enrollments = run.gym.rows("enrollments")
    outcomes = []
    for row in run.gym.rows("row_changes", "enrollment_insert"):
        session = sessions.get(row["session_id"], {"is_active": False, "capacity": 0})
        bookings = [
            booking
            for booking in enrollments
            if booking["session_id"] == row["session_id"]
        ]
        free_seats = session["capacity"] - sum(
            normalize_text(booking["status"] or "") == "activa" for booking in bookings
        )
        if row["member_id"] not in members:
            outcome = "UNKNOWN_MEMBER"
        elif not session["is_active"]:
            outcome = "SESSION_UNAVAILABLE"
        elif any(booking["member_id"] == row["member_id"] for booking in bookings):
            outcome = "ALREADY_ENROLLED"
        elif free_seats <= 0:
            outcome = "CLASS_FULL"
        else:
            outcome, row["seats_left"] = "ACCEPTED", free_seats - 1
            generated_fields = {
                "enrollment_id": enrollments[-1]["enrollment_id"] + 1,
                "status": "Activa",
            }
            enrollments.append(
                row | generated_fields | {"created_at": row["changed_at"]}
            )
        outcomes.append({"outcome": outcome, "seats_left": None} | row)

    assert_same_rows(run.result, outcomes)
    assert_same_rows(run.db.table("enrollments"), enrollments)
