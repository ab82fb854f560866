"""Audits of the class timetable."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.dates import SECONDS_PER_DAY, epoch_seconds, from_epoch_seconds
from turnstile.functions.formats import combine_date_time
from turnstile.operators.intervals import overlapping_pairs
from turnstile.sources.database import Database, FolderPath


def instructor_double_bookings(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return pairs of overlapping active sessions with the same instructor.

    A session whose end time is before its start time runs into the next day. Back-to-back
    sessions do not overlap. Sessions with invalid times or zero duration are excluded.
    """
    sessions = Database(spark, data_dir).table("class_sessions")
    end_day_offset = (F.col("end_time") < F.col("start_time")).cast("int")
    intervals = sessions.filter(
        F.col("is_active") & F.isnotnull("instructor_id")
    ).select(
        "session_id",
        "instructor_id",
        _session_epoch_seconds("start_time").alias("first"),
        (
            _session_epoch_seconds("end_time") + end_day_offset * SECONDS_PER_DAY - 1
        ).alias("last"),
    )
    pairs = overlapping_pairs(
        intervals,
        "instructor_id",
        "session_id",
        start=F.col("first"),
        end=F.col("last"),
        cell=3600,
    )
    return pairs.select(
        "session_id",
        "other_session_id",
        "instructor_id",
        from_epoch_seconds("shared_from").alias("overlap_start"),
        (F.col("shared_to") - F.col("shared_from") + 1).alias("overlap_seconds"),
    )


def _session_epoch_seconds(time_column: str) -> Column:
    return epoch_seconds(combine_date_time("session_date", time_column)).cast("bigint")
