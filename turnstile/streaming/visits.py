"""Streaming jobs that deduplicate and aggregate visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.dates import (
    as_date,
    epoch_seconds,
    from_epoch_seconds,
    explode_periods,
)
from turnstile.functions.visits import (
    PASS_DAY_COLUMNS,
    combined_visit_totals,
    visit_totals,
)
from turnstile.operators.rows import distinct_months
from turnstile.schema import VISITS
from turnstile.sources.database import Database, FolderPath
from turnstile.sources.scratch import materialize
from turnstile.sources.writes import Append, Upsert, Write
from turnstile.streaming.runner import Pace, read_stream, run_stream

DEDUPLICATED_VISITS = "deduplicated_visits"
ATTENDANCE_COUNTS = "attendance_counts"
HOURLY_ENTRIES = "hourly_entries"

_PERIOD_KEY_COLUMNS = ["member_id", "period", "period_start"]
_HOURLY_SCHEMA = "hour_start timestamp_ntz, visit_count bigint, without_pass bigint"
_COUNT_SCHEMA = (
    "member_id bigint, period string, period_start date, "
    "visit_count bigint, first_visit timestamp_ntz, last_visit timestamp_ntz"
)


def stream_dedupe_visits(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    out_dir: FolderPath | None = None,
    pace: Pace = Pace()
) -> DataFrame:
    """Append the first recorded visit per pass and day to the output table and return the table.

    Visits without a pass are all kept. The table also serves as the deduplication state, so
    duplicates are detected regardless of age. Each batch reads only the months its visits fall in.
    """
    db = Database(spark, data_dir, out_dir)
    visit_date = as_date("entered_at").alias("visit_date")

    def process_batch(visits: DataFrame) -> list[Write]:
        first_visits = (
            visits.filter(F.isnotnull("pass_id"))
            .groupBy("pass_id", visit_date)
            .agg(
                F.min("visit_id").alias("visit_id"),
                F.min_by("member_id", "visit_id").alias("member_id"),
                F.min_by("entered_at", "visit_id").alias("entered_at"),
            )
        )
        if db.has(DEDUPLICATED_VISITS):
            stored_visits = db.table(
                DEDUPLICATED_VISITS, months=distinct_months(visits, "entered_at")
            )
            first_visits = first_visits.join(
                stored_visits.select("pass_id", visit_date),
                PASS_DAY_COLUMNS,
                "left_anti",
            )
        deduplicated = first_visits.select(*VISITS.columns).union(
            visits.filter(F.isnull("pass_id"))
        )
        return [Append(DEDUPLICATED_VISITS, deduplicated, month_of="entered_at")]

    run_stream(db, "dedupe_visits", read_stream(db, VISITS, pace), process_batch, pace)
    return db.table(DEDUPLICATED_VISITS, or_empty=VISITS.ddl)


def stream_attendance_counts(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    out_dir: FolderPath | None = None,
    pace: Pace = Pace()
) -> DataFrame:
    """Maintain and return a table of daily and monthly visit counts per member.

    Each batch is aggregated, merged with the matching stored counts and upserted. Late-arriving
    visits are counted in the period of their entry time.
    """
    db = Database(spark, data_dir, out_dir)

    def process_batch(visits: DataFrame) -> list[Write]:
        counts = _aggregate_visits_by_period(visits)
        if db.has(ATTENDANCE_COUNTS):
            counts = materialize(counts)
            stored_counts = db.table(
                ATTENDANCE_COUNTS, months=distinct_months(counts, "period_start")
            )
            combined = stored_counts.join(
                counts, _PERIOD_KEY_COLUMNS, "left_semi"
            ).unionByName(counts)
            counts = combined.groupBy(*_PERIOD_KEY_COLUMNS).agg(
                *combined_visit_totals()
            )
        return [
            Upsert(
                ATTENDANCE_COUNTS, counts, _PERIOD_KEY_COLUMNS, month_of="period_start"
            )
        ]

    run_stream(
        db, "attendance_counts", read_stream(db, VISITS, pace), process_batch, pace
    )
    return db.table(ATTENDANCE_COUNTS, or_empty=_COUNT_SCHEMA)


def stream_hourly_entries(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    out_dir: FolderPath | None = None,
    pace: Pace = Pace()
) -> DataFrame:
    """Maintain and return counts of all visits, and of visits without a pass, per clock hour.

    Each batch's counts are added to the matching hours. Hourly windows never close, so arbitrarily
    late visits are counted and a visit with an incorrect date does not affect any others.
    """
    db = Database(spark, data_dir, out_dir)
    hour_start = from_epoch_seconds(F.floor(epoch_seconds("entered_at") / 3600) * 3600)

    def process_batch(visits: DataFrame) -> list[Write]:
        counts = visits.groupBy(hour_start.alias("hour_start")).agg(
            F.count("*").alias("visit_count"),
            F.count_if(F.isnull("pass_id")).alias("without_pass"),
        )
        if db.has(HOURLY_ENTRIES):
            counts = materialize(counts)
            stored_counts = db.table(HOURLY_ENTRIES).join(
                counts, "hour_start", "left_semi"
            )
            counts = (
                stored_counts.unionByName(counts)
                .groupBy("hour_start")
                .sum()
                .toDF(*counts.columns)
            )
        return [Upsert(HOURLY_ENTRIES, counts, ["hour_start"])]

    run_stream(db, "hourly_entries", read_stream(db, VISITS, pace), process_batch, pace)
    return db.table(HOURLY_ENTRIES, or_empty=_HOURLY_SCHEMA)


def _aggregate_visits_by_period(visits: DataFrame) -> DataFrame:
    periods = explode_periods("entered_at", ["day", "month"])
    return (
        visits.select("member_id", "entered_at", periods)
        .groupBy(*_PERIOD_KEY_COLUMNS)
        .agg(*visit_totals())
    )
