"""Daily and monthly member attendance reports."""

from calendar import monthrange
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.clock import SNAPSHOT_TIME
from turnstile.functions.dates import in_date_range, format_month_name
from turnstile.functions.visits import combined_visit_totals, visit_totals
from turnstile.relations import member_names
from turnstile.sources.database import Database, FolderPath


def attendance_today(
    spark: SparkSession, data_dir: FolderPath, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return today's visits with member names, one row per visit."""
    db = Database(spark, data_dir)
    is_today = in_date_range("entered_at", as_of.date(), as_of.date())
    visits_with_names = (
        _visits_in_month(db, as_of.year, as_of.month)
        .filter(is_today)
        .join(member_names(db), "member_id")
    )
    return visits_with_names.select(
        "visit_id", "member_id", "entered_at", "member_name"
    )


def attendance_current_month(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    language: str = "en",
) -> DataFrame:
    """Return each member's visit count for the current month, labelled with the month name."""
    db = Database(spark, data_dir)
    counts = _visits_in_month(db, as_of.year, as_of.month).groupBy("member_id").count()
    return (
        member_names(db)
        .join(counts, "member_id", "left")
        .select(
            "member_id",
            "member_name",
            F.zeroifnull("count").alias("visit_count"),
            F.lit(format_month_name(as_of, language)).alias("period"),
        )
    )


def attendance_monthly(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    year: int = 2025,
    month: int = 1,
    as_of: datetime = SNAPSHOT_TIME,
    any_year: bool = False,
) -> DataFrame:
    """Return each member's visit count and first and last visit in a month, by descending count.

    The month must be in the current year unless ``any_year`` is set.
    """
    _validate_month(year, month, as_of, any_year)
    db = Database(spark, data_dir)
    return _sort_by_visit_count(
        db, _visits_in_month(db, year, month).groupBy("member_id").agg(*visit_totals())
    )


def attendance_monthly_via_pass(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    year: int = 2025,
    month: int = 1,
    as_of: datetime = SNAPSHOT_TIME,
    any_year: bool = False,
) -> DataFrame:
    """Like ``attendance_monthly``, but attribute each visit to the owner of its pass.

    Visits without a matching pass are excluded.
    """
    _validate_month(year, month, as_of, any_year)
    db = Database(spark, data_dir)
    pass_totals = (
        _visits_in_month(db, year, month).groupBy("pass_id").agg(*visit_totals())
    )
    totals_with_owner = pass_totals.join(db.table("passes"), "pass_id")
    return _sort_by_visit_count(
        db, totals_with_owner.groupBy("member_id").agg(*combined_visit_totals())
    )


def _validate_month(
    year: int | None, month: int | None, as_of: datetime, any_year: bool
) -> None:
    if year is None or month is None:
        raise ValueError("year and month are both required")
    if year != as_of.year and not any_year:
        raise ValueError(f"year must be the current one, {as_of.year}, not {year}")
    if month not in range(1, 13):
        raise ValueError(f"month must be from 1 to 12, not {month}")


def _visits_in_month(db: Database, year: int, month: int) -> DataFrame:
    first_day = date(year, month, 1)
    last_day = date(year, month, monthrange(year, month)[1])
    visits = db.table("visits", months=[f"{year:04d}-{month:02d}"])
    return visits.filter(in_date_range("entered_at", first_day, last_day))


def _sort_by_visit_count(db: Database, totals: DataFrame) -> DataFrame:
    member_totals = (
        member_names(db).join(totals, "member_id", "left").fillna({"visit_count": 0})
    )
    return member_totals.orderBy(F.desc("visit_count"), "member_id")
