"""Apply the change feed to the passes table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.clock import BACKLOG_TIME
from turnstile.functions.logic import any_null, get_struct_fields, first_match, is_true
from turnstile.functions.passes import date_range_error
from turnstile.lifecycle.history import build_pass_writes, load_passes_with_before_image
from turnstile.lifecycle.rules import (
    DEACTIVATION_VALUES,
    deactivate_expired,
    upsert_pass_rows,
    recompute_state,
    consume_uses,
    deactivate_superseded,
)
from turnstile.operators.joins import flag_matches, lookup
from turnstile.operators.rows import (
    latest_per_key,
    update_from,
    update_where,
    upsert_rows,
)
from turnstile.schema import PASSES
from turnstile.sources.database import Database, FolderPath
from turnstile.sources.feeds import pass_changes, visit_inserts
from turnstile.sources.ledger import HANDLED_CHANGES, Ledger
from turnstile.sources.scratch import materialize
from turnstile.sources.writes import Append, Replace

REJECTED_TABLE = "rejected_pass_changes"
CHARGED_VISITS_LEDGER = Ledger("charged_visits", "change_id")
RECOMPUTED_UPDATES_LEDGER = Ledger("recomputed_pass_updates", "change_id")


def pass_row_error() -> Column:
    """Return the row-level validation error for a pass change, or null if it is valid."""
    required_columns = [field.name for field in PASSES.fields if not field.optional]
    return first_match(
        MISSING_FIELD=any_null(required_columns), otherwise=date_range_error()
    )


def pass_statement_error() -> Column:
    """Extend ``pass_row_error`` with foreign key checks on ``known_member`` and ``known_type``."""
    foreign_key_error = first_match(
        UNKNOWN_MEMBER=~F.col("known_member"), UNKNOWN_PASS_TYPE=~F.col("known_type")
    )
    return F.coalesce(pass_row_error(), foreign_key_error)


def merge_pass_changes(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    out_dir: FolderPath | None = None,
    as_of: datetime = BACKLOG_TIME,
) -> DataFrame:
    """Apply the pending pass statements in order, and return the resulting table.

    One invalid row rejects its whole statement. Rows of valid statements are upserted, and a
    statement's inserts deactivate all other passes of their members. Expired passes are
    deactivated at the end, and the net change to each pass is logged in the history.
    """
    db = Database(spark, data_dir, out_dir)
    changes = HANDLED_CHANGES.pending(db, pass_changes(db.table("row_changes")))
    changes = materialize(_with_validation_errors(db, changes))
    invalid = changes.filter(F.isnotnull("fault"))
    rejections = invalid.groupBy("statement_id").agg(
        F.min_by("fault", "change_id").alias("reason")
    )
    outcomes = lookup(changes.drop("fault"), rejections, "statement_id")
    merged = _apply_statements(
        load_passes_with_before_image(db), outcomes.filter(F.isnull("reason"))
    )
    db.publish(
        *build_pass_writes(
            db, materialize(deactivate_expired(merged, as_of.date())), as_of
        ),
        Append(REJECTED_TABLE, outcomes.filter(F.isnotnull("reason"))),
        HANDLED_CHANGES.record(changes),
    )
    return db.table("passes")


def supersede_passes(
    spark: SparkSession, data_dir: FolderPath, *, out_dir: FolderPath | None = None
) -> DataFrame:
    """Insert the pending new passes as one batch, and deactivate their members' other passes.

    Passes in the same batch do not supersede each other. Returns every pass's resulting state.
    """
    db = Database(spark, data_dir, out_dir)
    inserts = HANDLED_CHANGES.pending(
        db, pass_changes(db.table("row_changes"), ["pass_insert"])
    )
    valid_inserts = inserts.dropna(subset=["pass_id", "member_id", "is_active"])
    new_passes = materialize(
        latest_per_key(valid_inserts, "pass_id", ["change_id"]).select(*PASSES.columns)
    )
    stored = db.table("passes").withColumns(
        {"is_new": F.lit(False), "was_active": F.col("is_active")}
    )
    incoming = new_passes.withColumns(
        {"is_new": F.lit(True), "was_active": F.lit(False)}
    )
    passes = upsert_rows(deactivate_superseded(stored, new_passes), incoming, "pass_id")
    db.publish(
        Replace("passes", passes.select(*PASSES.columns)),
        HANDLED_CHANGES.record(valid_inserts),
    )
    is_superseded = (F.col("was_active") & ~F.col("is_active")).alias("superseded")
    return passes.select("pass_id", "member_id", "is_new", "is_active", is_superseded)


def recompute_pass_status(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    out_dir: FolderPath | None = None,
    as_of: datetime = BACKLOG_TIME,
) -> DataFrame:
    """Apply the latest end date and usage values to updated passes, and recompute their state.

    An updated pass that is in date and has uses left becomes active regardless of its prior state.
    Passes without a pending update are unchanged. Returns every pass.
    """
    db = Database(spark, data_dir, out_dir)
    update_columns = ("end_date", "max_uses", "uses")
    updates = HANDLED_CHANGES.pending(
        db, pass_changes(db.table("row_changes"), ["pass_update"])
    )
    valid_updates = RECOMPUTED_UPDATES_LEDGER.pending(
        db, updates.dropna(subset=["end_date", "uses"])
    )
    latest_updates = valid_updates.groupBy("pass_id").agg(
        F.max_by(F.struct(*update_columns), "change_id").alias("new")
    )
    assignments = {"updated": True} | get_struct_fields("new", update_columns)
    stored = db.table("passes").withColumn("updated", F.lit(False))
    passes = recompute_state(
        update_from(stored, latest_updates, "pass_id", assignments),
        "updated",
        as_of.date(),
    )
    db.publish(
        Replace("passes", passes.drop("updated")),
        RECOMPUTED_UPDATES_LEDGER.record(valid_updates),
    )
    return passes.select("pass_id", "updated", *update_columns, "is_active")


def consume_pass_uses(
    spark: SparkSession, data_dir: FolderPath, *, out_dir: FolderPath | None = None
) -> DataFrame:
    """Charge each feed visit to its capped pass exactly once. Returns every pass."""
    db = Database(spark, data_dir, out_dir)
    visits = (
        visit_inserts(db.table("row_changes")).select("change_id", "pass_id").dropna()
    )
    uncharged = CHARGED_VISITS_LEDGER.pending(db, visits)
    passes = consume_uses(db.table("passes"), uncharged)
    db.publish(
        Replace("passes", passes.select(*PASSES.columns)),
        CHARGED_VISITS_LEDGER.record(uncharged),
    )
    return passes.select("pass_id", "new_visits", "max_uses", "uses", "is_active")


def _with_validation_errors(db: Database, changes: DataFrame) -> DataFrame:
    flagged = flag_matches(changes, db.table("members"), "member_id", "known_member")
    flagged = flag_matches(flagged, db.table("pass_types"), "type_id", "known_type")
    return flagged.select(*changes.columns, pass_statement_error().alias("fault"))


def _apply_statements(passes: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the final state of the passes without replaying the statements one by one.

    Each pass takes the values of its latest write. It is deactivated if its member's latest insert
    statement is no earlier than that write and did not insert the pass itself.
    """
    max_insert_statement = F.max(
        F.when(F.col("kind") == "pass_insert", F.col("statement_id"))
    )
    values = F.struct(*PASSES.columns[1:], "statement_id")
    latest_writes = changes.groupBy("pass_id").agg(
        F.max_by(values, F.struct("statement_id", "change_id")).alias("last"),
        max_insert_statement.alias("inserted_in"),
    )
    latest_inserts = (
        changes.groupBy("member_id")
        .agg(max_insert_statement.alias("last_insert"))
        .dropna()
    )
    merged = upsert_pass_rows(
        passes, latest_writes.select("pass_id", "last.*", "inserted_in")
    )
    last_insert = F.col("last_insert")
    is_exempt = (F.col("statement_id") > last_insert) | (
        F.col("inserted_in") == last_insert
    )
    is_superseded = last_insert.isNotNull() & ~is_true(is_exempt)
    with_inserts = lookup(merged, latest_inserts, "member_id")
    return update_where(with_inserts, is_superseded, DEACTIVATION_VALUES).select(
        *passes.columns
    )
