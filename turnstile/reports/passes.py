"""Pass reports. Passes with no matching member or pass type are excluded."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.clock import SNAPSHOT_TIME
from turnstile.functions.passes import covers_date, remaining_uses
from turnstile.relations import member_names
from turnstile.sources.database import Database, FolderPath

_HOLDER_COLUMNS = ("pass_id", "member_id", "member_name", "pass_type")
_TERMS_COLUMNS = ("start_date", "end_date", "max_uses", "uses", "remaining_uses")


def passes_expiring_soon(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    days: int = 7
) -> DataFrame:
    """Return active passes expiring 0 to ``days`` days after ``as_of``, for renewal reminders."""
    today = as_of.date()
    expires_soon = F.col("end_date").between(today, today + timedelta(days))
    return (
        _pass_details(Database(spark, data_dir), name_separator=", ")
        .filter(F.col("is_active") & expires_soon)
        .select(
            *_HOLDER_COLUMNS,
            "end_date",
            F.datediff("end_date", F.lit(today)).alias("days_left")
        )
    )


def passes_current(
    spark: SparkSession, data_dir: FolderPath, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return active passes valid on the ``as_of`` date, including those with no remaining uses."""
    passes = _pass_details(Database(spark, data_dir))
    return passes.filter(F.col("is_active") & covers_date(as_of.date())).select(
        *_HOLDER_COLUMNS, *_TERMS_COLUMNS
    )


def passes_with_remaining_uses(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return all passes with their remaining uses, regardless of status or validity dates."""
    return _pass_details(Database(spark, data_dir)).select(
        *_HOLDER_COLUMNS, *_TERMS_COLUMNS, "is_active"
    )


def _pass_details(db: Database, name_separator: str = " ") -> DataFrame:
    pass_types = db.table("pass_types").select(
        "type_id", F.col("type_name").alias("pass_type")
    )
    return (
        db.table("passes")
        .join(pass_types, "type_id")
        .join(member_names(db, name_separator), "member_id")
        .withColumn("remaining_uses", remaining_uses())
    )
