"""Reports on full and available class sessions.

The standard reports serve the front desk and count only active sessions and active enrollments.
The ``_all`` variants include every session and every enrollment, regardless of status.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.formats import combine_date_time
from turnstile.functions.text import full_name
from turnstile.relations import active_session_seats, with_seat_counts
from turnstile.sources.database import Database, FolderPath

_SCHEDULE_COLUMNS = ("session_date", "start_time", "end_time")


def classes_full(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return active sessions whose active enrollments meet or exceed capacity."""
    db = Database(spark, data_dir)
    full_sessions = _with_class_names(db, active_session_seats(db)).filter(
        F.col("seats_left") <= 0
    )
    return full_sessions.select(
        "session_id", "class_name", *_SCHEDULE_COLUMNS, "capacity", "enrolled"
    )


def classes_available(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return active sessions with available seats and their instructor, if any, in schedule order."""
    db = Database(spark, data_dir)
    instructors = db.table("instructors").join(db.table("people"), "person_id")
    instructor_names = instructors.select(
        "instructor_id", full_name().alias("instructor_name")
    )
    seat_columns = ("capacity", "enrolled", "seats_left")
    return (
        _with_class_names(db, active_session_seats(db))
        .filter(F.col("seats_left") > 0)
        .join(instructor_names, "instructor_id", "left")
        .select(
            "session_id",
            "class_name",
            "instructor_name",
            *_SCHEDULE_COLUMNS,
            *seat_columns
        )
        .orderBy("session_date", "start_time", "session_id")
    )


def classes_full_all(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return all full sessions, counting enrollments of any status."""
    full_sessions = _all_session_seats(Database(spark, data_dir)).filter(
        F.col("seats_left") <= 0
    )
    return full_sessions.select(
        "session_id", "class_name", "capacity", "enrolled", "starts_at"
    )


def classes_available_all(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return all sessions with available seats by start time, counting enrollments of any status."""
    return (
        _all_session_seats(Database(spark, data_dir))
        .filter(F.col("seats_left") > 0)
        .select(
            "session_id",
            "class_name",
            "capacity",
            "enrolled",
            "seats_left",
            "starts_at",
        )
        .orderBy(F.asc_nulls_first("starts_at"), "session_id")
    )


def _all_session_seats(db: Database) -> DataFrame:
    session_seats = with_seat_counts(
        db.table("class_sessions"), db.table("enrollments")
    )
    return _with_class_names(db, session_seats).withColumn(
        "starts_at", combine_date_time("session_date", "start_time")
    )


def _with_class_names(db: Database, sessions: DataFrame) -> DataFrame:
    class_names = db.table("class_types").select("class_type_id", "class_name")
    return sessions.join(class_names, "class_type_id")
