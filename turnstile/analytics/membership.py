"""Continuous membership periods (spells), daily pass coverage and cohort retention."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.analytics.calendar import build_date_spine, get_date_bounds
from turnstile.clock import SNAPSHOT_TIME
from turnstile.functions.dates import as_date, month_start, calendar_months_between
from turnstile.functions.passes import covers_date, first_pass_to_charge, remaining_uses
from turnstile.functions.text import is_active_booking, full_name
from turnstile.functions.visits import visit_totals
from turnstile.operators.intervals import merge_intervals
from turnstile.relations import members_with_people
from turnstile.sources.database import Database, FolderPath
from turnstile.sources.scratch import materialize


def membership_spells(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Merge each member's passes into continuous periods and report the gaps between them."""
    passes = Database(spark, data_dir).table("passes").filter("start_date <= end_date")
    intervals = passes.groupBy(
        "member_id", F.col("start_date").alias("spell_start")
    ).agg(F.max("end_date").alias("spell_end"), F.count("*").alias("pass_count"))
    spells = merge_intervals(
        intervals,
        "member_id",
        start="spell_start",
        end="spell_end",
        weight="pass_count",
        reach=F.lit(1),
    )
    return spells.select(
        "member_id",
        F.col("run").cast("int").alias("spell_number"),
        "spell_start",
        "spell_end",
        "pass_count",
        (F.datediff("spell_start", "previous_end") - 1).alias("gap_days"),
    )


def covered_members_daily(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return daily counts of passes in effect, pass holders, and visitors with and without a pass.

    The output spans the first to the last visit date. Passes are never exploded into days: each
    emits a +1 delta on its start date and a -1 on the day after its end date. Running sums, first
    per member and then over all dates, give the daily totals.
    """
    db = Database(spark, data_dir)
    start_event = F.struct(
        F.col("start_date").alias("calendar_day"), F.lit(1).alias("step")
    )
    end_event = F.struct(
        F.date_add("end_date", 1).alias("calendar_day"), F.lit(-1).alias("step")
    )
    passes = db.table("passes").filter("start_date <= end_date")
    pass_events = passes.select("member_id", F.inline(F.array(start_event, end_event)))
    visits = db.table("visits").select("member_id", as_date("entered_at"), F.lit(0))

    delta = F.col("step")
    passes_held = F.col("held")
    visited = F.col("came")
    member_window = Window.partitionBy("member_id").orderBy("calendar_day")
    daily = materialize(
        pass_events.union(visits)
        .groupBy("member_id", "calendar_day")
        .agg(F.sum(delta).alias("step"), F.bool_or(delta == 0).alias("came"))
        .withColumn("held", F.sum(delta).over(member_window))
        .groupBy("calendar_day")
        .agg(
            F.sum(delta).alias("passes"),
            (F.count_if(passes_held > 0) - F.count_if(passes_held - delta > 0)).alias(
                "holders"
            ),
            F.count_if(visited & (passes_held > 0)).alias("covered_visitors"),
            F.count_if(visited & (passes_held == 0)).alias("uncovered_visitors"),
        )
    )
    visit_days = daily.filter("covered_visitors + uncovered_visitors > 0")
    min_date, max_date = get_date_bounds(visit_days, "calendar_day")
    all_days = daily.join(
        build_date_spine(spark, min_date, max_date), "calendar_day", "full"
    ).fillna(0)

    # An unpartitioned window is safe here because there is only one row per day.
    running_window = Window.orderBy("calendar_day")
    daily_totals = all_days.select(
        "calendar_day",
        F.sum("passes").over(running_window).alias("pass_count"),
        F.sum("holders").over(running_window).alias("covered_members"),
        "covered_visitors",
        "uncovered_visitors",
    )
    return daily_totals.filter(F.col("calendar_day").between(min_date, max_date))


def cohort_retention(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return the share of each monthly cohort that visits in each observed month since sign-up."""
    db = Database(spark, data_dir)
    group_keys = ["cohort_month", "month_start"]
    members = db.table("members").withColumn("cohort_month", month_start("created_at"))
    attendance = materialize(
        db.table("visits")
        .select("member_id", month_start("entered_at").alias("month_start"))
        .distinct()
        .join(members, "member_id", "left")
        .groupBy(*group_keys)
        .agg(F.count("*").alias("attending"))
    )
    min_month, max_month = get_date_bounds(attendance, "month_start")
    start = F.greatest("cohort_month", min_month)
    months = F.when(
        start <= max_month, F.sequence(start, max_month, F.expr("INTERVAL 1 MONTH"))
    )
    return (
        members.groupBy("cohort_month")
        .agg(F.count("*").alias("cohort_size"))
        .withColumn("month_start", F.explode(months))
        .join(attendance, group_keys, "left")
        .fillna({"attending": 0})
        .select(
            *group_keys,
            calendar_months_between(*group_keys).alias("months_since"),
            "cohort_size",
            "attending",
            (F.col("attending") / F.col("cohort_size")).alias("retention"),
        )
    )


def member_overview(
    spark: SparkSession, data_dir: FolderPath, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return one row per member with their passes, spending, attendance and upcoming classes.

    Each table is aggregated to one row per member before joining, to avoid join fan-out.
    """
    db = Database(spark, data_dir)
    today = as_of.date()
    passes = db.table("passes")
    spending = (
        passes.join(db.table("pass_types"), "type_id", "left")
        .groupBy("member_id")
        .agg(F.count("*").alias("pass_count"), F.sum("price").alias("total_spent"))
    )
    current_passes = (
        passes.filter(F.col("is_active") & covers_date(today))
        .groupBy("member_id")
        .agg(
            first_pass_to_charge(remaining_uses().alias("remaining_uses")).alias("held")
        )
    )
    attendance = db.table("visits").groupBy("member_id").agg(*visit_totals())
    upcoming = db.table("class_sessions").filter(
        F.col("is_active") & (F.col("session_date") > today)
    )
    class_counts = (
        db.table("enrollments")
        .filter(is_active_booking())
        .join(upcoming, "session_id", "left_semi")
        .groupBy("member_id")
        .agg(F.count_distinct("session_id").alias("coming_classes"))
    )
    overview = members_with_people(db, "left")
    for member_stats in (spending, current_passes, attendance, class_counts):
        overview = overview.join(member_stats, "member_id", "left")
    return overview.select(
        "member_id",
        full_name().alias("member_name"),
        "is_active",
        F.zeroifnull("pass_count").alias("pass_count"),
        F.zeroifnull("total_spent").cast("decimal(20,2)").alias("total_spent"),
        F.col("held.pass_id").alias("current_pass_id"),
        "held.remaining_uses",
        F.zeroifnull("visit_count").alias("visit_count"),
        "last_visit",
        F.zeroifnull("coming_classes").alias("coming_classes"),
    )
