"""Test business rule edge cases on hand-written rows.

Names, national ids and emails are synthetic test data.
"""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.gyms import values
from turnstile import jobs
from turnstile.functions.dates import age_years
from turnstile.functions.passes import remaining_uses
from turnstile.sources.database import Database

_SINGLE_MEMBER_TABLES = dict(
    people=[{}], members=[{}], pass_types=[dict(type_name="Diario"), {}]
)


def _march_date(day: int) -> date:
    return date(2025, 3, day)


def _make_pass(**overrides) -> dict:
    return (
        dict(type_id=2, start_date=_march_date(1), end_date=_march_date(20)) | overrides
    )


def _make_check_in(day: int) -> dict:
    return dict(kind="check_in", member_id=1, entered_at=datetime(2025, 3, day, 10))


@pytest.mark.parametrize(
    ("today", "age"),
    [(date(2023, 2, 27), 22), (date(2023, 2, 28), 23), (date(2024, 2, 28), 23)],
)
def test_leap_day_birthday_falls_on_feb_28_in_non_leap_years(spark, today, age):
    assert (
        spark.range(1).select(age_years(F.lit(date(2000, 2, 29)), today)).first()[0]
        == age
    )


def test_remaining_uses_can_be_unlimited_or_negative(spark):
    passes_df = spark.sql(
        "SELECT * FROM VALUES (1, 8, 3), (2, NULL, 3), (3, 8, 9) t(id, max_uses, uses)"
    )
    assert values(passes_df.withColumn("left", remaining_uses()), "left") == [
        5,
        None,
        -1,
    ]


def test_expiring_soon_includes_today_and_seventh_day(spark, make_gym):
    data_dir = make_gym(
        **_SINGLE_MEMBER_TABLES,
        passes=[_make_pass(end_date=_march_date(day)) for day in (9, 10, 17, 18)]
    )
    report_df = jobs.passes_expiring_soon(
        spark, data_dir, as_of=datetime(2025, 3, 10, 12)
    )
    assert values(report_df, "days_left") == [0, 7]


def test_cancelled_enrollment_counts_only_in_all_status_reports(spark, make_gym):
    data_dir = make_gym(
        class_types=[{}],
        class_sessions=[dict(capacity=2)],
        enrollments=[dict(status="ACTIVA "), dict(status="Cancelada")],
    )
    assert jobs.classes_full(spark, data_dir).count() == 0
    assert values(jobs.classes_full_all(spark, data_dir), "enrolled") == [2]
    available_df = jobs.classes_available(spark, data_dir)
    assert values(available_df, "instructor_name", "seats_left") == [(None, 1)]


def test_monthly_attendance_uses_half_open_date_range(spark, make_gym):
    in_range = [datetime(2025, 1, 1), datetime(2025, 1, 31, 23, 59, 59, 999999)]
    out_of_range = [
        datetime(2024, 12, 31, 23, 59, 59),
        datetime(2025, 2, 1),
        datetime(2024, 1, 9),
    ]
    data_dir = make_gym(
        **_SINGLE_MEMBER_TABLES,
        visits=[dict(entered_at=ts) for ts in in_range + out_of_range]
    )
    report_df = jobs.attendance_monthly(spark, data_dir)
    assert values(report_df, "visit_count", "first_visit", "last_visit") == [
        (2, *in_range)
    ]
    last_year_df = jobs.attendance_monthly(spark, data_dir, year=2024, any_year=True)
    assert values(last_year_df, "visit_count") == [1]


@pytest.mark.parametrize(
    "report", [jobs.attendance_monthly, jobs.attendance_monthly_via_pass]
)
@pytest.mark.parametrize(
    ("year", "month", "complaint"),
    [
        (None, 1, "required"),
        (2025, None, "required"),
        (2024, 13, "year"),
        (2025, 0, "month"),
        (2025, 13, "month"),
    ],
)
def test_monthly_reports_reject_invalid_arguments(
    spark, empty_gym, report, year, month, complaint
):
    with pytest.raises(ValueError, match=complaint):
        report(spark, empty_gym.folder, year=year, month=month)


def test_period_labels_in_spanish(spark, make_gym):
    report_df = jobs.attendance_current_month(
        spark, make_gym(**_SINGLE_MEMBER_TABLES), language="es"
    )
    assert values(report_df, "visit_count", "period") == [(0, "Febrero 2025")]


def test_member_lookup_truncates_requested_id_and_keeps_leading_zeros(spark, make_gym):
    data_dir = make_gym(
        people=[dict(national_id="0123456x"), dict(national_id="07654321")],
        members=[dict(person_id=1, is_active=False), dict(person_id=2)],
    )
    lookup_ids_df = spark.sql(
        "SELECT explode(array('0123456X99', '7654321')) AS national_id"
    )
    assert values(
        jobs.member_lookup(spark, data_dir, national_ids=lookup_ids_df), "status"
    ) == ["Inactivo"]


def test_check_in_deactivates_pass_at_max_uses_and_selects_next(spark, make_gym):
    passes = [
        _make_pass(max_uses=1, end_date=_march_date(25)),
        _make_pass(max_uses=8, uses=7),
    ]
    outcomes_df = jobs.check_in_by_member(
        spark, make_gym(passes=passes, desk_requests=[_make_check_in(5)] * 3)
    )
    assert values(outcomes_df, "status", "pass_id", "uses_after") == [
        ("ACCEPTED", 2, 8),
        ("ACCEPTED", 1, 1),
        ("NO_VALID_PASS", None, None),
    ]


def test_exhausted_pass_expiring_first_takes_precedence_over_usable_pass(
    spark, make_gym
):
    passes = [_make_pass(max_uses=8, uses=8), _make_pass(end_date=_march_date(25))]
    outcomes_df = jobs.check_in_by_member(
        spark, make_gym(passes=passes, desk_requests=[_make_check_in(5)])
    )
    assert values(outcomes_df, "status") == ["NO_USES_LEFT"]


def test_check_in_policies_differ_on_same_day_reentry(spark, make_gym):
    data_dir = make_gym(
        passes=[
            _make_pass(end_date=_march_date(5)),
            _make_pass(type_id=1, start_date=_march_date(6)),
        ],
        visits=[dict(entered_at=datetime(2025, 3, 6, 7))],
        desk_requests=[_make_check_in(5), _make_check_in(5), _make_check_in(6)],
    )
    assert sorted(
        row[:3] for row in jobs.check_in_policy_comparison(spark, data_dir).collect()
    ) == [
        ("ACCEPTED", "ACCEPTED", 1),
        ("ACCEPTED", "DUPLICATE_DAY", 1),
        ("DAILY_PASS_USED", "ACCEPTED", 1),
    ]


def test_check_in_handles_member_with_thousands_of_single_use_passes(
    spark, make_gym, as_if_large
):
    data_dir = make_gym(
        passes=[_make_pass(type_id=1, max_uses=1)] * 5000,
        desk_requests=[_make_check_in(5)] * 5001,
    )
    assert values(jobs.check_in_by_pass(spark, data_dir), "pass_id") == [
        *range(1, 5001),
        None,
    ]


def test_daily_pass_rejects_same_day_reentry_across_passes(
    spark, make_gym, as_if_large
):
    passes = [_make_pass(type_id=1, max_uses=1)] * 30
    requests = [_make_check_in(day) for day in range(1, 21) for _ in range(2)]
    outcomes_df = jobs.check_in_by_member(
        spark, make_gym(passes=passes, desk_requests=requests)
    )
    assert values(outcomes_df, "status") == ["ACCEPTED", "DAILY_PASS_USED"] * 20


@pytest.mark.parametrize(
    ("allowed", "status", "states"),
    [(False, "SAME_DAY_RANGE", [True]), (True, "ACCEPTED", [False, True])],
)
def test_one_day_pass_activation_requires_allow_same_day(
    spark, make_gym, out_dir, allowed, status, states
):
    purchase = _make_pass(kind="activate_pass", member_id=1, start_date=_march_date(20))
    data_dir = make_gym(
        **_SINGLE_MEMBER_TABLES, passes=[_make_pass()], desk_requests=[purchase]
    )
    outcomes_df = jobs.activate_passes(
        spark, data_dir, out_dir=out_dir, allow_same_day=allowed
    )
    assert values(outcomes_df, "status") == [status]
    assert values(Database(spark, out_dir).table("passes"), "is_active") == states


def test_rejected_registration_does_not_reserve_unique_keys(spark, make_gym):
    base_request = dict(kind="register", last_name="", first_name="Ana")
    attempts = [
        ("1", "ñ@example.test"),
        ("1", "b@example.test"),
        ("2", "b@example.test"),
        ("3", "Ñ@example.test "),
    ]
    data_dir = make_gym(
        desk_requests=[base_request | dict(national_id=n, email=e) for n, e in attempts]
    )
    assert values(jobs.register_members(spark, data_dir), "status", "member_id") == [
        ("ACCEPTED", 1),
        ("DUPLICATE_NATIONAL_ID", None),
        ("ACCEPTED", 2),
        ("DUPLICATE_EMAIL", None),
    ]


def test_cascade_includes_inactive_member_only_if_statement_deactivates_another(
    spark, make_gym, out_dir
):
    update = dict(kind="member_update", is_active=False)
    data_dir = make_gym(
        members=[dict(is_active=False), {}],
        passes=[_make_pass(member_id=1), _make_pass(member_id=2)],
        row_changes=[
            update | dict(statement_id=s, member_id=m)
            for s, m in [(1, 1), (2, 1), (2, 2)]
        ],
    )
    passes_df = jobs.cascade_member_deactivation(spark, data_dir, out_dir=out_dir)
    assert values(passes_df, "closed_by") == [2, 2]
    for table in ("members", "passes"):
        assert values(Database(spark, out_dir).table(table), "is_active") == [
            False,
            False,
        ]


def test_expiry_jobs_differ_on_pass_end_date(spark, make_gym):
    data_dir = make_gym(passes=[_make_pass()])
    noon = datetime(2025, 3, 20, 12)
    assert values(jobs.expire_passes(spark, data_dir, as_of=noon), "is_active") == [
        True
    ]
    assert values(
        jobs.expire_passes_at_instant(spark, data_dir, as_of=noon), "is_active"
    ) == [False]


@pytest.mark.parametrize(("per_row", "capacity"), [(False, 11), (True, 13)])
def test_multi_row_delete_releases_seats_per_statement_or_per_row(
    spark, make_gym, out_dir, per_row, capacity
):
    data_dir = make_gym(
        class_sessions=[dict(capacity=10)],
        enrollments=[{}] * 4,
        row_changes=[
            dict(kind="enrollment_delete", enrollment_id=key) for key in (1, 2, 3)
        ],
    )
    jobs.release_seats(spark, data_dir, out_dir=out_dir, per_row=per_row)
    db = Database(spark, out_dir)
    assert values(db.table("class_sessions"), "capacity") == [capacity]
    assert values(db.table("enrollments"), "enrollment_id") == [4]
    assert values(db.table("deleted_enrollments"), "enrollment_id") == [1, 2, 3]


def test_duplicate_primary_key_is_reported_once(spark, make_gym):
    visits = [dict(visit_id=key) for key in (7, 7, 7, 8, 71, -1, -1, 63)]
    violations_df = jobs.unique_violations(spark, make_gym(visits=visits))
    assert sorted(violations_df.collect()) == [
        ("visits", "PRIMARY_KEY", "visit_id", n) for n in (-1, 7)
    ]


def test_constraint_summary_counts_every_violation_type(spark, make_gym):
    data_dir = make_gym(
        people=[
            dict(national_id="123456789"),
            dict(national_id="123456789 ", last_name=None),
        ],
        visits=[dict(visit_id=7)] * 2,
    )
    assert sorted(
        jobs.constraint_summary(spark, data_dir).filter("violations > 0").collect()
    ) == [
        ("people", "NOT_NULL", "last_name", 1),
        ("people", "UNIQUE", "national_id", 2),
        ("people", "WIDTH", "national_id", 2),
        ("visits", "FOREIGN_KEY", "member_id", 2),
        ("visits", "PRIMARY_KEY", "visit_id", 1),
    ]
