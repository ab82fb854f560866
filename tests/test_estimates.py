"""Test sketch error bounds and compare models with simple baselines on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.gyms import assert_same_rows, records
from tests.runs import parametrize_job_runs
from turnstile import jobs
from turnstile.models.classifier import Classifier
from turnstile.models.segments import SHARE_COLUMNS
from turnstile.schema import STORED_TABLES
from turnstile.sources.database import Database


def _roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def _join_ground_truth(scored_df, ground_truth, join_key: str) -> pd.DataFrame:
    assert_same_rows(scored_df.drop("probability"), records(ground_truth))
    merged = ground_truth.to_pandas().merge(
        scored_df.select(join_key, "probability").toPandas(), on=join_key
    )
    assert merged.probability.between(0, 1).all()
    return merged


@parametrize_job_runs(jobs.approx_distinct_visitors)
def test_distinct_visitors_are_exact_at_low_cardinality(run):
    exact = run.gym.sql("""
        SELECT period, date_trunc(period, entered_at)::DATE AS period_start,
               count(*) AS visit_count, count(DISTINCT member_id) AS visitors
        FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS period FROM visits)
        GROUP BY ALL
    """)
    assert_same_rows(run.result, records(exact))


def test_high_cardinality_estimate_is_accurate_and_ignores_repeat_visits(
    spark, make_gym
):
    def estimate_monthly_visitors(visits: list[dict]) -> int:
        periods_df = jobs.approx_distinct_visitors(spark, make_gym(visits=visits))
        return periods_df.where("period = 'month'").first().visitors

    unique_visits = [
        dict(member_id=n, entered_at=datetime(2025, 1, 1 + n % 2))
        for n in range(60_000)
    ]
    repeat_visits = [
        dict(member_id=n, entered_at=datetime(2025, 1, 1 + n % 9))
        for n in range(40_000)
    ]
    estimate = estimate_monthly_visitors(unique_visits)
    assert estimate == pytest.approx(60_000, rel=0.04)
    assert estimate_monthly_visitors(repeat_visits + unique_visits) == estimate


@parametrize_job_runs(jobs.approx_visit_gap_quantiles)
def test_gap_quantile_rank_error_is_within_half_a_percent(run):
    exact = run.gym.sql("""
        SELECT type_id, list(hours ORDER BY hours) AS gaps
        FROM (
            SELECT pass_id,
                   date_diff('microsecond', lag(entered_at) OVER w, entered_at) / 3.6e9 AS hours
            FROM visits WINDOW w AS (PARTITION BY member_id ORDER BY entered_at, visit_id)
        ) JOIN passes USING (pass_id)
        WHERE hours IS NOT NULL GROUP BY ALL
    """)
    estimates = {row["type_id"]: row for row in records(run.result)}
    assert len(estimates) == exact.num_rows
    for row in records(exact):
        estimate = estimates[row["type_id"]]
        gaps = row["gaps"]
        assert estimate["gap_count"] == len(gaps)
        for percent in (50, 90, 99):
            low = gaps[max(math.floor((percent - 0.5) / 100 * len(gaps)), 1) - 1]
            high = gaps[math.ceil((percent + 0.5) / 100 * len(gaps)) - 1]
            assert low <= estimate[f"p{percent}_hours"] <= high


def test_renewal_model_auc_meets_recent_attendance_baseline(spark, sample_gym):
    ground_truth = sample_gym.sql("""
        SELECT pass_id, member_id,
               EXISTS (FROM passes q WHERE q.member_id = p.member_id
                       AND q.start_date > p.start_date
                       AND q.start_date <= p.end_date + 14) AS renewed,
               (SELECT count(DISTINCT entered_at::DATE) FROM visits v
                WHERE v.member_id = p.member_id
                  AND entered_at::DATE BETWEEN p.end_date - 29 AND p.end_date) AS days
        FROM passes p WHERE end_date BETWEEN '2024-12-01' AND '2025-01-31'
    """)
    predictions = _join_ground_truth(
        jobs.predict_pass_renewal(spark, sample_gym.folder), ground_truth, "pass_id"
    )
    baseline_auc = _roc_auc(predictions.renewed, predictions.days)
    assert _roc_auc(predictions.renewed, predictions.probability) >= baseline_auc - 0.02
    assert predictions.probability.mean() == pytest.approx(
        predictions.renewed.mean(), abs=0.1
    )


def test_no_show_model_auc_meets_recent_attendance_baseline(spark, sample_gym):
    ground_truth = sample_gym.sql("""
        SELECT enrollment_id, member_id, session_id,
               count(*) FILTER (entered_at::DATE = session_date) = 0 AS no_show,
               count(DISTINCT entered_at::DATE)
                   FILTER (session_date - entered_at::DATE BETWEEN 1 AND 14) AS days
        FROM enrollments JOIN class_sessions USING (session_id) LEFT JOIN visits USING (member_id)
        WHERE lower(rtrim(status, ' ')) = 'activa' AND is_active
          AND session_date BETWEEN '2025-01-01' AND '2025-02-27'
        GROUP BY enrollment_id, member_id, session_id
    """)
    predictions = _join_ground_truth(
        jobs.predict_class_no_show(spark, sample_gym.folder),
        ground_truth,
        "enrollment_id",
    )
    baseline_auc = _roc_auc(predictions.no_show, -predictions.days)
    assert _roc_auc(predictions.no_show, predictions.probability) >= baseline_auc


@pytest.mark.parametrize("job", [jobs.predict_pass_renewal, jobs.predict_class_no_show])
def test_saved_model_scores_without_retraining(
    spark, sample_gym, out_dir, monkeypatch, job
):
    expected = records(job(spark, sample_gym.folder, out_dir=out_dir))
    monkeypatch.delattr(Classifier, "train")
    assert_same_rows(job(spark, sample_gym.folder, out_dir=out_dir), expected)


@pytest.mark.parametrize(
    ("job", "arguments", "first_unseen_day", "result"),
    [
        (jobs.predict_pass_renewal, {}, date(2025, 2, 1), "probability"),
        (
            jobs.predict_class_no_show,
            {"last_day": date(2025, 1, 8)},
            date(2025, 1, 8),
            "probability",
        ),
        (jobs.forecast_hourly_visits, {}, date(2025, 2, 14), "forecast"),
    ],
)
def test_future_visits_do_not_leak_into_predictions(
    spark, sample_gym, make_gym, job, arguments, first_unseen_day, result
):
    tables = {table.name: sample_gym.rows(table.name) for table in STORED_TABLES}
    past_visits = [
        row for row in tables["visits"] if row["entered_at"].date() < first_unseen_day
    ]
    full_predictions, truncated_predictions = (
        {row[0]: row[result] for row in job(spark, folder, **arguments).collect()}
        for folder in (sample_gym.folder, make_gym(**tables | {"visits": past_visits}))
    )
    assert full_predictions and truncated_predictions == pytest.approx(
        full_predictions, abs=1e-6
    )


def test_forecast_mae_is_within_tolerance_of_six_week_mean_baseline(spark, sample_gym):
    hourly_visits = Counter(
        row["entered_at"].replace(minute=0, second=0, microsecond=0)
        for row in sample_gym.rows("visits")
    )
    start = datetime(2025, 2, 14)
    week = timedelta(weeks=1)
    hours = [start + timedelta(hours=n) for n in range(336)]
    baseline = [
        sum(
            hourly_visits[start + (hour - start) % week - lag * week]
            for lag in range(1, 7)
        )
        / 6
        for hour in hours
    ]

    predictions = (
        jobs.forecast_hourly_visits(spark, sample_gym.folder)
        .orderBy("hour_start")
        .toPandas()
    )
    assert list(zip(predictions.hour_start, predictions.actual)) == [
        (hour, hourly_visits[hour]) for hour in hours
    ]
    assert (predictions.forecast >= 0).all()
    assert (predictions.forecast - predictions.actual).abs().mean() <= 1.1 * (
        baseline - predictions.actual
    ).abs().mean()


@parametrize_job_runs(jobs.segment_members)
def test_segment_inertia_does_not_exceed_largest_share_baseline(run):
    exact = run.gym.sql("""
        SELECT member_id, count(*) AS visit_count,
               avg((isodow(entered_at) < 6 AND hour(entered_at) < 11)::INT) AS morning_share,
               avg((isodow(entered_at) < 6 AND hour(entered_at) BETWEEN 11 AND 15)::INT)
                   AS midday_share,
               avg((isodow(entered_at) < 6 AND hour(entered_at) > 15)::INT) AS evening_share,
               avg((isodow(entered_at) > 5)::INT) AS weekend_share
        FROM visits GROUP BY ALL HAVING visit_count >= 10
    """)
    assert_same_rows(run.result.drop_columns("segment"), records(exact))

    members = run.result.to_pandas()
    shares = members[list(SHARE_COLUMNS)]

    def compute_inertia(labels) -> float:
        return ((shares - shares.groupby(labels).transform("mean")) ** 2).sum().sum()

    assert (
        compute_inertia(members.segment)
        <= compute_inertia(np.argmax(shares, axis=1)) + 1e-9
    )
    summary_df = run.db.table("member_segments").select("segment", "member_count")
    assert dict(summary_df.collect()) == Counter(members.segment)


def test_recommendation_hit_rate_beats_popularity_baseline(spark, sample_gym):
    bookings = sample_gym.sql("""
        SELECT DISTINCT member_id, class_type_id, created_at < '2024-12-01' AS early
        FROM enrollments
        JOIN class_sessions USING (session_id) JOIN class_types USING (class_type_id)
    """)
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    for row in records(bookings):
        (train if row["early"] else holdout)[row["member_id"]].add(row["class_type_id"])
    for row in sorted(jobs.recommend_classes(spark, sample_gym.folder).collect()):
        recommendations[row.member_id].append(row)
    popularity = Counter(type_id for type_ids in train.values() for type_id in type_ids)
    active_types = [
        row["class_type_id"]
        for row in sample_gym.rows("class_types")
        if row["is_active"]
    ]
    active_types.sort(key=lambda type_id: (-popularity[type_id], type_id))

    assert recommendations.keys() == train.keys()
    hits = baseline_hits = 0
    for member, rows in recommendations.items():
        candidates = [
            type_id for type_id in active_types if type_id not in train[member]
        ]
        type_ids = {row.class_type_id for row in rows}
        assert [row.place for row in rows] == [1, 2, 3, 4, 5]
        assert len(type_ids.intersection(candidates)) == 5
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        hits += bool(holdout[member] & type_ids)
        baseline_hits += bool(holdout[member].intersection(candidates[:5]))
    assert hits > baseline_hits


def test_recommends_only_active_classes_not_yet_booked(spark, make_gym):
    defaults = dict(created_at=datetime(2024, 1, 1))
    folder = make_gym(
        class_types=[{}, {}, dict(is_active=False)],
        class_sessions=[dict(class_type_id=1), dict(class_type_id=2)],
        enrollments=[
            defaults | dict(member_id=m, session_id=s)
            for m, s in [(1, 1), (2, 1), (2, 2)]
        ],
    )
    assert jobs.recommend_classes(spark, folder).drop("score").collect() == [(1, 1, 2)]


def test_recommendations_with_large_catalog(spark, make_gym):
    bookings = [(1, 4000), (2, 4000), (2, 4999), (3, 77), (4, 77), (5, 77)]
    folder = make_gym(
        class_types=[{}] * 5000,
        class_sessions=[dict(class_type_id=n) for n in range(1, 5001)],
        enrollments=[
            dict(member_id=m, session_id=s, created_at=datetime.min)
            for m, s in bookings
        ],
    )
    recommendations_df = (
        jobs.recommend_classes(spark, folder).where("member_id = 1").orderBy("place")
    )
    assert [row.class_type_id for row in recommendations_df.collect()] == [
        77,
        4999,
        1,
        2,
        3,
    ]


def test_classifier_learns_a_weight_per_category_level(spark, empty_gym):
    df = spark.range(4000).selectExpr(
        "id % 40 kind", "id % 7 x", "id DIV 40 < 30 + id % 40 won"
    )
    db = Database(spark, empty_gym.folder)
    model = Classifier("model", "won", ["x"], "kind")
    model.train(db, df)
    means_df = (
        model.with_probability(db, df)
        .groupBy("kind")
        .avg("probability")
        .orderBy("kind")
    )
    expected = [(30 + level) / 100 for level in range(40)]
    assert [mean for _, mean in means_df.collect()] == pytest.approx(
        expected, abs=0.005
    )
