"""Test the physical plan properties that matter for performance on large tables."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.gyms import settings
from turnstile import jobs
from turnstile.operators.joins import lookup

_REPORTS = [
    name
    for name, job in jobs.JOBS.items()
    if job.__module__.startswith("turnstile.reports")
]


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", _REPORTS)
def test_reports_avoid_python_udfs_and_use_equi_joins(
    spark, messy_gym, as_if_large, plan_of, name
):
    plan = plan_of(jobs.JOBS[name](spark, messy_gym.folder))
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop|SinglePartition|Broadcast", plan
    )


@pytest.mark.parametrize(
    "report",
    [jobs.attendance_today, jobs.attendance_current_month, jobs.attendance_monthly],
)
def test_attendance_pushes_down_date_filters_and_prunes_columns(
    spark, messy_gym, plan_of, report
):
    plan = plan_of(report(spark, messy_gym.folder))
    assert "GreaterThanOrEqual(entered_at" in plan and "LessThan(entered_at" in plan
    assert "pass_id" not in plan and "notes" not in plan


def test_top_members_applies_partial_limit_before_shuffle(spark, messy_gym, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        jobs.top_members_monthly(spark, messy_gym.folder)
    )


def test_skew_optimization_applies_to_lookup_join_but_not_plain_join(spark, plan_of):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        df = spark.range(0, 90_000, 1, 6).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS id"
        )
        min_ids_df = df.groupBy("key").min("id")
        plans = []
        for joined_df in (
            df.join(min_ids_df, "key", "left"),
            lookup(df, min_ids_df, "key"),
        ):
            aggregated_df = joined_df.groupBy("key").max()
            aggregated_df.collect()
            plans.append(plan_of(aggregated_df))
    assert ["skew=true" in plan for plan in plans] == [False, True]


def test_foreign_key_check_finds_orphans_without_sort_merge_join(
    spark, make_gym, plan_of
):
    members = [dict(member_id=key) for key in range(-100, 20_000) if key != 63]
    visits = [
        dict(member_id=key) for key in (-101, 63, 63, 20_000, None, *range(64, 20_000))
    ]
    data_dir = make_gym(people=[{}], members=members, visits=visits)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        violations_df = jobs.foreign_key_violations(spark, data_dir)
        assert "SortMergeJoin" not in plan_of(violations_df)
        actual = sorted(violations_df.collect())
    assert actual == [
        ("visits", "FOREIGN_KEY", "member_id", key) for key in (1, 2, 3, 4)
    ]
