"""Streaming jobs for the change data capture (CDC) feed.

Both jobs track the highest change ID applied to each row, so duplicate or out-of-order changes
cannot overwrite newer state.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.changes.passes import REJECTED_TABLE, pass_row_error
from turnstile.clock import BACKLOG_TIME
from turnstile.functions.logic import is_true
from turnstile.functions.passes import is_expired
from turnstile.functions.text import is_active_booking
from turnstile.lifecycle.history import (
    build_history_write,
    is_changed,
    load_passes_with_before_image,
)
from turnstile.lifecycle.rules import (
    DEACTIVATION_VALUES,
    deactivate_expired,
    upsert_pass_rows,
)
from turnstile.operators.joins import flag_matches, lookup
from turnstile.operators.rows import (
    latest_per_key,
    union_all,
    update_where,
    upsert_rows,
)
from turnstile.relations import active_session_seats
from turnstile.schema import PASSES, ROW_CHANGES
from turnstile.sources.database import Database, FolderPath
from turnstile.sources.feeds import enrollment_changes, pass_changes
from turnstile.sources.ledger import HANDLED_CHANGES
from turnstile.sources.scratch import materialize
from turnstile.sources.writes import Append, Replace, Upsert, Write
from turnstile.streaming.runner import Pace, read_stream, run_stream

LAST_PASS_WRITES = "last_pass_writes"
RECENT_INSERTS = "recent_pass_inserts"
SEAT_BOARD = "seat_board"
LAST_ENROLLMENT_CHANGES = "last_enrollment_changes"

_PASS_WRITE_SCHEMA = "pass_id bigint, change_id bigint, statement_id bigint"
_INSERT_SCHEMA = "member_id bigint, statement_id bigint, change_id bigint"
_ENROLLMENT_CHANGE_SCHEMA = "enrollment_id bigint, change_id bigint, seat_in bigint"


def stream_pass_changes(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    out_dir: FolderPath | None = None,
    as_of: datetime = BACKLOG_TIME,
    pace: Pace = Pace(),
) -> DataFrame:
    """Apply row-level changes from the CDC feed to the passes table and return the table.

    Invalid rows are quarantined individually and valid rows are upserted. An insert also
    deactivates the member's other passes, except those last written by the same statement. Expired
    passes are deactivated even if no changes arrive. All net changes go to the history table.
    """
    db = Database(spark, data_dir, out_dir)

    def process_batch(changes: DataFrame) -> list[Write]:
        validated = pass_changes(changes).withColumn("reason", pass_row_error())
        pending = materialize(HANDLED_CHANGES.pending(db, validated))
        valid = pending.filter(F.isnull("reason"))
        last_writes = db.table(LAST_PASS_WRITES, or_empty=_PASS_WRITE_SCHEMA)
        stored_inserts = db.table(RECENT_INSERTS, or_empty=_INSERT_SCHEMA)
        newer_changes = _filter_newer_changes(
            latest_per_key(valid, "pass_id", ["change_id"]), last_writes, "pass_id"
        )
        latest_inserts = _get_last_two_inserts(
            stored_inserts, valid.filter(F.col("kind") == "pass_insert")
        )

        passes = upsert_pass_rows(
            _read_affected_passes(db, valid, as_of),
            newer_changes.select(*PASSES.columns),
        )
        passes = passes.join(
            upsert_rows(last_writes, newer_changes, "pass_id"), "pass_id", "left"
        )
        passes = _deactivate_superseded_passes(
            passes, upsert_rows(stored_inserts, latest_inserts, "member_id")
        )
        updated = deactivate_expired(passes, as_of.date()).select(
            *PASSES.columns, "old"
        )
        changed = materialize(updated.filter(is_changed()))
        return [
            Upsert("passes", changed.drop("old"), ["pass_id"]),
            build_history_write(db, changed, as_of),
            Upsert(
                LAST_PASS_WRITES,
                newer_changes.select(*last_writes.columns),
                ["pass_id"],
            ),
            Upsert(RECENT_INSERTS, latest_inserts, ["member_id"]),
            Append(REJECTED_TABLE, pending.filter(F.isnotnull("reason"))),
            HANDLED_CHANGES.record(pending),
        ]

    previous_batch_id = db.last_batch("pass_changes")
    run_stream(
        db, "pass_changes", read_stream(db, ROW_CHANGES, pace), process_batch, pace
    )
    if db.last_batch("pass_changes") == previous_batch_id:
        expired = deactivate_expired(
            load_passes_with_before_image(db), as_of.date()
        ).filter(is_changed())
        if not expired.isEmpty():
            expiry_upsert = Upsert("passes", expired.drop("old"), ["pass_id"])
            db.publish(expiry_upsert, build_history_write(db, expired, as_of))
    return db.table("passes")


def stream_class_seats(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    out_dir: FolderPath | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain and return seat availability for active sessions as enrollments change.

    The table is initialized once from the stored enrollments. Each batch then applies only the
    seat count deltas for the enrollments it changes.
    """
    db = Database(spark, data_dir, out_dir)
    if not db.has(SEAT_BOARD):
        db.publish(
            Replace(SEAT_BOARD, _build_seat_board_rows(active_session_seats(db)))
        )

    def process_batch(changes: DataFrame) -> list[Write]:
        applied_changes = db.table(
            LAST_ENROLLMENT_CHANGES, or_empty=_ENROLLMENT_CHANGE_SCHEMA
        )
        newer_changes = materialize(
            _filter_newer_changes(
                _get_latest_enrollment_changes(changes),
                applied_changes,
                "enrollment_id",
            )
        )
        initial_seats = db.table("enrollments").select(
            "enrollment_id", _seated_session_id().alias("seat_in")
        )
        current_seats = upsert_rows(initial_seats, applied_changes, "enrollment_id")
        released_seats = current_seats.join(
            newer_changes, "enrollment_id", "left_semi"
        ).withColumn("move", F.lit(-1))
        seat_deltas = (
            union_all([released_seats, newer_changes.withColumn("move", F.lit(1))])
            .groupBy(F.col("seat_in").alias("session_id"))
            .agg(F.sum("move").alias("move"))
            .filter(F.col("move") != 0)
        )
        affected_sessions = db.table(SEAT_BOARD).join(seat_deltas, "session_id")
        availability = _build_seat_board_rows(
            affected_sessions.withColumn("enrolled", F.col("enrolled") + F.col("move"))
        )
        return [
            Upsert(SEAT_BOARD, availability, ["session_id"]),
            Upsert(LAST_ENROLLMENT_CHANGES, newer_changes, ["enrollment_id"]),
        ]

    run_stream(
        db, "class_seats", read_stream(db, ROW_CHANGES, pace), process_batch, pace
    )
    return db.table(SEAT_BOARD)


def _read_affected_passes(
    db: Database, changes: DataFrame, as_of: datetime
) -> DataFrame:
    """Read the passes a batch can change, filtering during the scan to avoid shuffling the rest."""
    stored = passes = load_passes_with_before_image(db)
    for key in ("pass_id", "member_id"):
        passes = flag_matches(
            passes, changes.select(key).distinct(), key, f"named_by_{key}"
        )
    may_deactivate = F.col("is_active") & (
        F.col("named_by_member_id") | is_expired(as_of.date())
    )
    return passes.filter(F.col("named_by_pass_id") | may_deactivate).select(
        *stored.columns
    )


def _filter_newer_changes(
    changes: DataFrame, applied_changes: DataFrame, key: str
) -> DataFrame:
    """Keep changes newer than the last one applied to their key. Expects one row per key."""
    joined = changes.join(
        applied_changes.select(key, F.col("change_id").alias("applied")), key, "left"
    )
    return joined.filter(~is_true(F.col("change_id") <= F.col("applied"))).drop(
        "applied"
    )


def _get_last_two_inserts(
    stored_inserts: DataFrame, new_inserts: DataFrame
) -> DataFrame:
    """Return the last insert of each of the two latest statements per member in ``new_inserts``.

    Two are enough: a pass is exempt only from deactivation by the statement that wrote it.
    """
    affected_inserts = stored_inserts.join(
        new_inserts.select("member_id").distinct(), "member_id", "left_semi"
    )
    newest_first = Window.partitionBy("member_id").orderBy(F.desc("change_id"))
    return (
        affected_inserts.union(new_inserts.select(*stored_inserts.columns))
        .groupBy("member_id", "statement_id")
        .agg(F.max("change_id").alias("change_id"))
        .withColumn("place", F.row_number().over(newest_first))
        .filter(F.col("place") <= 2)
        .drop("place")
    )


def _deactivate_superseded_passes(
    passes: DataFrame, recent_inserts: DataFrame
) -> DataFrame:
    """Deactivate passes last written before another statement's insert for the same member."""
    collected_inserts = F.collect_list(F.struct("change_id", "statement_id")).alias(
        "inserts"
    )

    def supersedes(insert: Column) -> Column:
        is_not_newer = insert["change_id"] <= F.col("change_id")
        return ~is_true(
            is_not_newer | (insert["statement_id"] == F.col("statement_id"))
        )

    joined = lookup(
        passes, recent_inserts.groupBy("member_id").agg(collected_inserts), "member_id"
    )
    return update_where(joined, F.exists("inserts", supersedes), DEACTIVATION_VALUES)


def _get_latest_enrollment_changes(changes: DataFrame) -> DataFrame:
    """Return each enrollment's latest change, with the resulting booked session as ``seat_in``."""
    seated_session = F.when(
        F.col("kind") != "enrollment_delete", _seated_session_id()
    ).alias("seat_in")
    seat_changes = enrollment_changes(changes).select(
        "enrollment_id", "change_id", seated_session
    )
    return latest_per_key(
        seat_changes.dropna(subset="enrollment_id"), "enrollment_id", ["change_id"]
    )


def _seated_session_id() -> Column:
    """Return the session ID if the enrollment is an active booking, otherwise null."""
    return F.when(is_active_booking(), F.col("session_id"))


def _build_seat_board_rows(sessions: DataFrame) -> DataFrame:
    seats_left = F.col("capacity") - F.col("enrolled")
    return sessions.select(
        "session_id",
        "capacity",
        "enrolled",
        seats_left.alias("seats_left"),
        (seats_left <= 0).alias("is_full"),
    )
