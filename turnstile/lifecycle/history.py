"""Pass audit history: one entry, holding the after image, for every actual change.

Jobs that change passes carry each pass's before image in ``old``, so changes can be detected
without comparing two versions of the whole table.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.dates import as_date, timestamp_literal
from turnstile.functions.logic import first_match
from turnstile.functions.passes import is_expired
from turnstile.operators.joins import lookup
from turnstile.operators.ordering import assign_ids, with_running_values
from turnstile.operators.rows import apply_defaults
from turnstile.schema import PASSES, PASS_HISTORY
from turnstile.sources.database import Database, FolderPath
from turnstile.sources.feeds import pass_changes
from turnstile.sources.ledger import Ledger
from turnstile.sources.writes import Append, Replace, Write


def row_image() -> Column:
    """Return all columns of a pass as one struct."""
    return F.struct(*PASSES.columns)


def is_changed() -> Column:
    """Return whether a pass is new or differs from its before image in ``old``."""
    return ~F.col("old").eqNullSafe(row_image())


def load_passes_with_before_image(db: Database) -> DataFrame:
    """Load the stored passes, with each one's current row image in ``old``."""
    return db.table("passes").withColumn("old", row_image())


def build_history_write(db: Database, updated: DataFrame, as_of: datetime) -> Write:
    """Build the history write for passes that are new or differ from their ``old`` image."""
    return _build_history_append(
        db, updated.withColumn("event_at", timestamp_literal(as_of)), order="pass_id"
    )


def build_pass_writes(db: Database, updated: DataFrame, as_of: datetime) -> list[Write]:
    """Build writes that replace the passes table with ``updated`` and log changes from ``old``."""
    return [
        Replace("passes", updated.select(*PASSES.columns)),
        build_history_write(db, updated, as_of),
    ]


def pass_history_rows(
    spark: SparkSession, data_dir: FolderPath, *, out_dir: FolderPath | None = None
) -> DataFrame:
    """Append the change feed's pass changes to the history, and return the feed's history entries.

    Each change is compared with the previous one for that pass, falling back to the stored pass.
    No-op changes are skipped. No validation is applied: the history records what was written.
    """
    db = Database(spark, data_dir, out_dir)
    db.publish(build_feed_history_write(db))
    return db.table("pass_history").filter(F.isnotnull("change_id"))


def build_feed_history_write(db: Database) -> Write:
    """Build the history write for pass changes in the feed that have not been logged yet."""
    changes = pass_changes(db.table("row_changes")).filter(F.isnotnull("pass_id"))
    with_previous = with_running_values(
        changes, "pass_id", ["change_id"], previous={"written": row_image()}
    )
    with_before_image = lookup(
        with_previous,
        load_passes_with_before_image(db).select("pass_id", "old"),
        "pass_id",
    ).withColumns(
        {"old": F.coalesce("written", "old"), "event_at": F.col("changed_at")}
    )
    pending = Ledger("pass_history", "change_id").pending(db, with_before_image)
    return _build_history_append(db, pending, order="change_id")


def _build_history_append(db: Database, updated: DataFrame, order: str) -> Write:
    is_deactivated = F.col("old.is_active") & ~F.col("is_active")
    action = first_match(
        INSERT=F.isnull("old"),
        VENCER=is_deactivated & is_expired(as_date("event_at")),
        otherwise="UPDATE",
    )
    changed = updated.filter(is_changed()).withColumn("action", action)
    entries = changed.select(
        *(name for name in PASS_HISTORY.columns if name in changed.columns)
    )
    with_ids = assign_ids(
        entries, "history_id", [order], after=db.highest_id(PASS_HISTORY)
    )
    return Append("pass_history", apply_defaults(with_ids, PASS_HISTORY))
