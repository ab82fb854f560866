"""Attendance patterns, visit frequency and member inactivity."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.analytics.calendar import build_date_spine, get_date_bounds
from turnstile.clock import SNAPSHOT_TIME
from turnstile.functions.bits import bit_mask, longest_run_of_ones
from turnstile.functions.dates import as_date, timestamp_literal, month_start
from turnstile.functions.passes import covers_date, first_pass_to_charge, is_exhausted
from turnstile.relations import member_names
from turnstile.sources.database import Database, FolderPath
from turnstile.sources.scratch import materialize

_TRAILING_DAYS = (1, 7, 30)


def attendance_by_weekday_hour(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return visits, distinct visitors and the peak date per weekday and hour. Monday is day 1."""
    slot_keys = ["day_of_week", "hour_of_day"]
    visits = (
        Database(spark, data_dir)
        .table("visits")
        .select(
            "member_id",
            as_date("entered_at").alias("visit_date"),
            (F.weekday(as_date("entered_at")) + 1).alias("day_of_week"),
            F.hour("entered_at").alias("hour_of_day"),
        )
    )
    hourly_counts = visits.groupBy(*slot_keys, "visit_date").count()
    visit_stats = hourly_counts.groupBy(*slot_keys).agg(
        F.sum("count").alias("visit_count"),
        F.max("count").alias("peak_visits"),
        F.min_by("visit_date", F.struct(-F.col("count"), "visit_date")).alias(
            "peak_date"
        ),
    )
    visitors = visits.groupBy(*slot_keys).agg(
        F.count_distinct("member_id").alias("member_count")
    )
    slots = spark.range(7 * 24, numPartitions=1).select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("day_of_week"),
        (F.col("id") % 24).cast("int").alias("hour_of_day"),
    )
    profile = (
        slots.join(visit_stats, slot_keys, "left")
        .join(visitors, slot_keys, "left")
        .fillna(0)
    )
    return profile.select(
        *slot_keys, "visit_count", "member_count", "peak_visits", "peak_date"
    )


def rolling_active_members(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return exact distinct visitor counts over trailing 1, 7 and 30-day windows for each day.

    A visit counts only until the member's next visit, so no member is counted twice on a day and
    distinct counts reduce to sums. Visits are pre-aggregated by date and days until the next visit
    before they are exploded into calendar days.
    """
    visits = Database(spark, data_dir).table("visits")
    visit_days = visits.select(
        "member_id", as_date("entered_at").alias("visit_date")
    ).distinct()
    member_window = Window.partitionBy("member_id").orderBy("visit_date")
    gap_days = F.datediff(F.lead("visit_date").over(member_window), "visit_date")
    gaps = visit_days.select(
        "visit_date",
        F.least(gap_days, F.lit(max(_TRAILING_DAYS))).alias("wait"),
        F.isnull(F.lag("visit_date").over(member_window)).alias("is_first"),
    )
    gaps = materialize(gaps.groupBy(*gaps.columns).count())

    age, member_count = F.col("age"), F.col("count")
    active_counts = (
        gaps.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("wait") - 1)))
        .groupBy(F.date_add("visit_date", age).alias("calendar_day"))
        .agg(
            *(
                F.sum(F.when(age < n, member_count)).alias(f"active_{n}d")
                for n in _TRAILING_DAYS
            ),
            F.sum(F.when(F.col("is_first") & (age == 0), member_count)).alias(
                "first_timers"
            ),
        )
    )
    date_spine = build_date_spine(spark, *get_date_bounds(gaps, "visit_date"))
    return date_spine.join(active_counts, "calendar_day", "left").fillna(0)


def top_members_monthly(
    spark: SparkSession, data_dir: FolderPath, *, top: int = 10
) -> DataFrame:
    """Return each month's top members, ranked by days attended and then longest daily streak.

    Attendance is one bitmap per member and month, with a bit per day, so streaks need no sort.
    """
    db = Database(spark, data_dir)
    day_mask = bit_mask(F.dayofmonth(as_date("entered_at")))
    monthly_visits = (
        db.table("visits")
        .groupBy("member_id", month_start("entered_at").alias("month_start"))
        .agg(F.bit_or(day_mask).alias("days"), F.count("*").alias("visit_count"))
    )
    monthly_stats = monthly_visits.join(member_names(db), "member_id").select(
        "month_start",
        "member_id",
        "member_name",
        F.bit_count("days").cast("bigint").alias("visit_days"),
        "visit_count",
        longest_run_of_ones(F.col("days")).cast("bigint").alias("longest_streak"),
    )
    order_by = [F.desc("visit_days"), F.desc("longest_streak"), "member_id"]
    rank = F.row_number().over(Window.partitionBy("month_start").orderBy(*order_by))
    ranked = monthly_stats.select(
        "month_start", rank.alias("place"), *monthly_stats.columns[1:]
    )
    return ranked.filter(F.col("place") <= top)


def idle_pass_holders(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    min_days: int = 14,
) -> DataFrame:
    """Return active members with a usable pass and no visit in ``min_days`` days, for outreach.

    For a member with no visits, idle days are counted from the start date of that pass.
    """
    db = Database(spark, data_dir)
    today = as_of.date()
    usable = db.table("passes").filter(
        F.col("is_active") & covers_date(today) & ~is_exhausted()
    )
    holders = usable.groupBy("member_id").agg(
        first_pass_to_charge("start_date").alias("held")
    )
    visits_to_date = db.table("visits").filter(
        F.col("entered_at") < timestamp_literal(today + timedelta(days=1))
    )
    last_visits = visits_to_date.groupBy("member_id").agg(
        F.max("entered_at").alias("last_visit")
    )
    idle_since = F.coalesce(as_date("last_visit"), "held.start_date")
    return (
        holders.join(db.table("members").filter("is_active"), "member_id")
        .join(last_visits, "member_id", "left")
        .select(
            "member_id",
            "email",
            "held.pass_id",
            "last_visit",
            F.datediff(F.lit(today), idle_since).alias("idle_days"),
            F.datediff("held.end_date", F.lit(today)).alias("days_left"),
        )
        .filter(F.col("idle_days") >= min_days)
    )
