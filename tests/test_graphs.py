"""Test classmate circles and identity clusters against brute-force reference results."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.gyms import Gym, assert_same_rows, to_sorted_tuples
from tests.one_by_one.desk import normalize_text
from tests.one_by_one.graphs import find_connected_components
from tests.runs import parametrize_job_runs
from turnstile import jobs
from turnstile.analytics import circles


def _expected_circles(gym: Gym, min_shared: int) -> list[dict]:
    sessions = defaultdict(set)
    for row in gym.rows("enrollments"):
        if normalize_text(row["status"] or "") == "activa":
            sessions[row["member_id"]].add(row["session_id"])
    edges = [
        (a, b)
        for a, b in combinations(sessions, 2)
        if len(sessions[a] & sessions[b]) >= min_shared
    ]
    degrees = Counter(member for edge in edges for member in edge)
    assert edges
    return [
        dict(
            member_id=member,
            classmates=degrees[member],
            circle_id=min(component),
            circle_size=len(component),
        )
        for component in find_connected_components(edges)
        for member in component
    ]


@parametrize_job_runs(jobs.classmate_circles)
def test_classmate_circles(run):
    assert_same_rows(run.result, _expected_circles(run.gym, 6))


@pytest.mark.parametrize("crowd_size", [1, 5])
def test_circles_are_independent_of_large_session_threshold(
    spark, messy_gym, crowd_size
):
    circles_df = jobs.classmate_circles(
        spark, messy_gym.folder, min_shared=4, crowd_size=crowd_size
    )
    assert_same_rows(circles_df, _expected_circles(messy_gym, 4))


def test_sessions_booked_by_all_members_are_not_expanded_into_pairs(spark, make_gym):
    member_count = 30_000
    enrollments = [
        dict(member_id=member, session_id=session, status="Activa")
        for member in range(member_count)
        for session in (*range(6), 10 + member // 3)
    ]
    circles_df = jobs.classmate_circles(spark, make_gym(enrollments=enrollments))
    summary = (
        circles_df.groupBy("classmates", "circle_id", "circle_size").count().collect()
    )
    assert summary == [(member_count - 1, 0, member_count, member_count)]


def test_many_large_sessions_are_not_expanded_into_pairs(spark, make_gym, monkeypatch):
    original_overlap_counts = circles.overlap_counts
    owner_counts = []

    def spy_overlap_counts(sets, needed):
        owner_counts.append(sets.select("owner").distinct().count())
        return original_overlap_counts(sets, needed)

    monkeypatch.setattr(circles, "overlap_counts", spy_overlap_counts)
    folder = make_gym(enrollments=None)
    enrollments_df = spark.range(200 * 10_000).selectExpr(
        "id % 10000 member_id", "id DIV 10000 session_id"
    )
    enrollments_df.selectExpr("*", "'Activa' status").write.parquet(
        f"{folder}/enrollments.parquet"
    )
    summary_df = (
        jobs.classmate_circles(spark, folder)
        .groupBy("classmates", "circle_size")
        .count()
    )
    assert summary_df.collect() == [(9_999, 10_000, 10_000)]
    assert max(owner_counts) == 1


@parametrize_job_runs(jobs.signup_identity_clusters)
def test_signup_identity_clusters(run):
    people = run.gym.by_id("people")
    identities = {
        ("member", row["member_id"]): people.get(row["person_id"], {}) | row
        for row in run.gym.rows("members")
    }
    identities |= {
        ("request", row["request_id"]): row
        for row in run.gym.rows("desk_requests", "register")
    }
    edges = [
        (record_key, (name, normalize_text(row[name])))
        for record_key, row in identities.items()
        for name in ("national_id", "email")
        if normalize_text(row.get(name) or "")
    ]
    clusters = [
        component & identities.keys() for component in find_connected_components(edges)
    ]
    expected = [
        (*record_key, *min(c), len(c))
        for c in clusters
        if len(c) > 1
        for record_key in c
    ]
    assert to_sorted_tuples(run.result) == sorted(expected)
