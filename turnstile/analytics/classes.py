"""Class fill rates, no-shows and waitlists."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.analytics.calendar import visited_on_day, with_recent_days_bitmap
from turnstile.clock import SNAPSHOT_TIME
from turnstile.functions.text import is_active_booking
from turnstile.operators.joins import lookup
from turnstile.operators.ordering import with_running_values
from turnstile.operators.rows import earliest_per_key
from turnstile.relations import active_session_seats
from turnstile.sources.database import Database, FolderPath
from turnstile.sources.scratch import materialize


def class_fill_rates(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return fill rates per class type and instructor for active sessions with capacity > 0."""
    return (
        active_session_seats(Database(spark, data_dir))
        .filter(F.col("capacity") > 0)
        .groupBy("class_type_id", "instructor_id")
        .agg(
            F.count("*").alias("session_count"),
            F.sum("capacity").alias("seats"),
            F.sum("enrolled").alias("booked"),
            F.count_if(F.col("seats_left") <= 0).alias("full_sessions"),
            F.count_if(F.col("enrolled") == 0).alias("empty_sessions"),
        )
        .withColumn("fill_rate", F.col("booked") / F.col("seats"))
    )


def class_no_shows(
    spark: SparkSession, data_dir: FolderPath, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count booked members with no visit on the session date, for each past active session."""
    db = Database(spark, data_dir)
    is_past = F.col("is_active") & (F.col("session_date") < as_of.date())
    sessions = db.table("class_sessions").filter(is_past)
    bookings = (
        db.table("enrollments")
        .filter(is_active_booking())
        .select("session_id", "member_id")
    )
    session_bookings = bookings.distinct().join(sessions, "session_id")
    attendance = (
        with_recent_days_bitmap(session_bookings, db.table("visits"), "session_date")
        .groupBy("session_id")
        .agg(
            F.count("*").alias("booked"), F.count_if(visited_on_day()).alias("attended")
        )
    )
    no_shows = F.col("booked") - F.col("attended")
    return (
        sessions.select("session_id", "class_type_id", "session_date")
        .join(attendance, "session_id", "left")
        .fillna({"booked": 0, "attended": 0})
        .withColumns(
            {"no_shows": no_shows, "no_show_rate": F.try_divide(no_shows, "booked")}
        )
    )


def class_waitlists(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return the waitlisted members of each overbooked session, ranked by booking order."""
    db = Database(spark, data_dir)
    overbooked = active_session_seats(db).filter(F.col("seats_left") < 0)
    seats = overbooked.select(
        "session_id", F.greatest("capacity", F.lit(0)).alias("seats")
    )
    active_bookings = db.table("enrollments").filter(is_active_booking()).drop("status")
    order_by = ["created_at", "enrollment_id"]
    candidates = lookup(active_bookings, seats, "session_id", "inner")
    deduplicated = earliest_per_key(candidates, ["session_id", "member_id"], order_by)
    ranked = with_running_values(
        materialize(deduplicated), "session_id", order_by, totals={"place": F.lit(1)}
    )
    return ranked.filter(F.col("place") > F.col("seats")).select(
        "enrollment_id",
        "session_id",
        "member_id",
        "created_at",
        (F.col("place") - F.col("seats")).cast("int").alias("wait_position"),
    )
