"""Predict no-shows for class bookings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.analytics.calendar import visited_on_day, with_recent_days_bitmap
from turnstile.functions.bits import shift_left
from turnstile.functions.dates import as_date
from turnstile.functions.logic import is_true
from turnstile.functions.text import is_active_booking
from turnstile.models.classifier import Classifier
from turnstile.models.habits import ATTENDANCE_FEATURES, build_attendance_features
from turnstile.operators.joins import lookup
from turnstile.operators.rows import union_all
from turnstile.sources.database import Database, FolderPath
from turnstile.sources.scratch import materialize

_BOOKING_COLUMNS = ("enrollment_id", "member_id", "session_id")
_HISTORY_FEATURES = ("has_pass", "kept_bookings", "missed_bookings")

MODEL = Classifier(
    table="class_no_show_model",
    label="no_show",
    numbers=(*ATTENDANCE_FEATURES, *_HISTORY_FEATURES, "days_ahead"),
    category="weekday",
)


def predict_class_no_show(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    out_dir: FolderPath | None = None,
    first_day: date = date(2025, 1, 1),
    last_day: date = date(2025, 2, 27),
    retrain: bool = False,
) -> DataFrame:
    """Predict the no-show probability of each active booking from ``first_day`` to ``last_day``.

    The model is trained on earlier sessions, with member features as of the day before the class.
    It is saved in ``out_dir`` so that later runs can score without retraining. ``no_show`` is the
    observed label: whether the member has no visit that day.
    """
    db = Database(spark, data_dir, out_dir)
    bookings = materialize(_build_examples(db))
    if retrain or not db.has(MODEL.table):
        MODEL.train(db, bookings.filter(F.col("day") < first_day))
    upcoming = bookings.filter(F.col("day").between(first_day, last_day))
    return MODEL.with_probability(db, upcoming).select(
        *_BOOKING_COLUMNS, "no_show", "probability"
    )


def _build_examples(db: Database) -> DataFrame:
    sessions = db.table("class_sessions").filter("is_active")
    session_days = sessions.select("session_id", F.col("session_date").alias("day"))
    bookings = (
        db.table("enrollments")
        .filter(is_active_booking())
        .join(session_days, "session_id")
    )
    bookings = materialize(with_recent_days_bitmap(bookings, db.table("visits"), "day"))
    days_ahead = F.greatest(F.datediff("day", as_date("created_at")), F.lit(0))
    return lookup(
        bookings,
        _build_history_features(bookings, db.table("passes")),
        ["member_id", "day"],
    ).select(
        *_BOOKING_COLUMNS,
        "day",
        F.weekday("day").alias("weekday"),
        *build_attendance_features(shift_left(F.col("recent_days"), 1)),
        *_HISTORY_FEATURES,
        F.log1p(days_ahead).alias("days_ahead"),
        (~visited_on_day()).alias("no_show"),
    )


def _build_history_features(bookings: DataFrame, passes: DataFrame) -> DataFrame:
    """Compute ``_HISTORY_FEATURES`` for each member and class day, using only earlier days."""
    class_days = bookings.select("member_id", "day", visited_on_day().alias("came"))
    pass_starts = passes.select(
        "member_id", F.col("start_date").alias("day"), "end_date"
    )
    timeline = (
        union_all([class_days, pass_starts])
        .groupBy("member_id", "day")
        .agg(F.bool_or("came").alias("came"), F.max("end_date").alias("end_date"))
    )
    member_window = Window.partitionBy("member_id").orderBy("day")
    preceding_window = member_window.rowsBetween(Window.unboundedPreceding, -1)
    features = {
        "has_pass": is_true(F.max("end_date").over(preceding_window) >= F.col("day")),
        "kept_bookings": F.log1p(F.count_if("came").over(preceding_window)),
        "missed_bookings": F.log1p(F.count_if(~F.col("came")).over(preceding_window)),
    }
    return timeline.withColumns(features).filter(F.isnotnull("came"))
