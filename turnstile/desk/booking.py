"""Book class seats on a first-come, first-served basis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.logic import first_match
from turnstile.operators.joins import flag_matches, lookup
from turnstile.operators.ordering import assign_ids, with_running_values
from turnstile.operators.rows import apply_defaults
from turnstile.relations import active_session_seats
from turnstile.schema import ENROLLMENTS
from turnstile.sources.database import Database, FolderPath
from turnstile.sources.feeds import enrollment_changes
from turnstile.sources.ledger import HANDLED_CHANGES
from turnstile.sources.scratch import materialize
from turnstile.sources.writes import Append

OUTCOMES_TABLE = "booking_outcomes"

_ENROLLMENT_KEY = ["member_id", "session_id"]


def book_classes(
    spark: SparkSession, data_dir: FolderPath, *, out_dir: FolderPath | None = None
) -> DataFrame:
    """Process pending enrollment inserts as bookings in change order and return all outcomes.

    A booking requires a known member, an active session with a free seat, and no existing
    enrollment for that member and session. Accepted bookings are stored with new ids; rejected
    ones do not take a seat.
    """
    db = Database(spark, data_dir, out_dir)
    bookings = enrollment_changes(db.table("row_changes"), ["enrollment_insert"])
    pending = HANDLED_CHANGES.pending(
        db, bookings.select("change_id", "changed_at", *_ENROLLMENT_KEY)
    )
    is_accepted = F.col("outcome") == "ACCEPTED"
    outcomes = assign_ids(
        _allocate_seats(materialize(_validate_bookings(db, pending))),
        "enrollment_id",
        ["change_id"],
        after=db.highest_id(ENROLLMENTS),
        where=is_accepted,
    )
    enrollments = outcomes.filter(is_accepted).withColumnRenamed(
        "changed_at", "created_at"
    )
    seats_left = F.when(is_accepted, F.col("seats_left")).alias("seats_left")
    db.publish(
        Append("enrollments", apply_defaults(enrollments, ENROLLMENTS)),
        Append(
            OUTCOMES_TABLE,
            outcomes.select("change_id", *_ENROLLMENT_KEY, "outcome", seats_left),
        ),
        HANDLED_CHANGES.record(outcomes),
    )
    return db.table(OUTCOMES_TABLE)


def _validate_bookings(db: Database, bookings: DataFrame) -> DataFrame:
    """Validate against stored tables only, adding a ``refusal`` reason and ``free`` seat count."""
    available_seats = active_session_seats(db).select(
        "session_id", F.col("seats_left").alias("free")
    )
    enrolled = db.table("enrollments").select(*_ENROLLMENT_KEY).distinct()
    flagged = flag_matches(bookings, db.table("members"), "member_id", "is_member")
    flagged = flag_matches(
        lookup(flagged, available_seats, "session_id"),
        enrolled,
        _ENROLLMENT_KEY,
        "is_enrolled",
    )
    rejection_reason = first_match(
        UNKNOWN_MEMBER=~F.col("is_member"),
        SESSION_UNAVAILABLE=F.isnull("free"),
        ALREADY_ENROLLED=F.col("is_enrolled"),
    )
    return flagged.select(*bookings.columns, "free", rejection_reason.alias("refusal"))


def _allocate_seats(bookings: DataFrame) -> DataFrame:
    """Allocate each session's seats in order of each member's first valid attempt.

    A duplicate attempt gets ALREADY_ENROLLED if the first was accepted, otherwise CLASS_FULL.
    """
    valid_attempts = bookings.filter(F.isnull("refusal"))
    first_attempts = valid_attempts.groupBy(*_ENROLLMENT_KEY).agg(
        F.min("change_id").alias("first_attempt")
    )
    ranked = with_running_values(
        first_attempts, "session_id", ["first_attempt"], totals={"place": F.lit(1)}
    )
    seats_left = F.col("free") - F.col("place")
    outcome = first_match(
        CLASS_FULL=seats_left < 0,
        ALREADY_ENROLLED=F.col("change_id") > F.col("first_attempt"),
        otherwise="ACCEPTED",
    )
    return lookup(bookings, ranked, _ENROLLMENT_KEY).select(
        "change_id",
        "changed_at",
        *_ENROLLMENT_KEY,
        F.coalesce("refusal", outcome).alias("outcome"),
        seats_left.alias("seats_left"),
    )
