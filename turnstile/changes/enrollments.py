"""Apply the change feed to the enrollments table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators.rows import change_set, delete_rows, latest_per_key
from turnstile.schema import CLASS_SESSIONS
from turnstile.sources.database import Database, FolderPath
from turnstile.sources.feeds import enrollment_changes
from turnstile.sources.ledger import HANDLED_CHANGES
from turnstile.sources.scratch import materialize
from turnstile.sources.writes import Append, Replace, ReplaceWithDeletes

DELETED_TABLE = "deleted_enrollments"

_VALUE_COLUMNS = ("member_id", "session_id", "status")


def release_seats(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    out_dir: FolderPath | None = None,
    per_row: bool = False,
) -> DataFrame:
    """Apply the feed's enrollment deletes and increase the capacity of the affected sessions.

    A session gains one seat for each statement that deleted from it, or with ``per_row`` one for
    each deleted enrollment. Returns every session with its capacity under both rules. Each delete
    is applied only once, and deleted enrollment ids are never reused.
    """
    db = Database(spark, data_dir, out_dir)
    deletes = enrollment_changes(db.table("row_changes"), ["enrollment_delete"])
    deletes = HANDLED_CHANGES.pending(db, deletes)
    first_deletes = deletes.groupBy("enrollment_id").agg(
        F.min("statement_id").alias("deleted_by")
    )
    remaining, deleted = delete_rows(
        db.table("enrollments"), first_deletes, "enrollment_id"
    )
    deleted = materialize(deleted)
    delete_counts = deleted.groupBy("session_id").agg(
        F.count("*").alias("deleted_count"),
        F.count_distinct("deleted_by").alias("statements"),
    )
    capacity_updates = {
        "deleted_count": F.zeroifnull("deleted_count"),
        "capacity": (F.col("capacity") + F.zeroifnull("statements")).cast("int"),
        "capacity_per_row": (F.col("capacity") + F.zeroifnull("deleted_count")).cast(
            "int"
        ),
    }
    sessions = (
        db.table("class_sessions")
        .join(delete_counts, "session_id", "left")
        .withColumns(capacity_updates)
    )
    updated_sessions = sessions.withColumn(
        "capacity", F.col("capacity_per_row" if per_row else "capacity")
    )
    db.publish(
        ReplaceWithDeletes("enrollments", remaining),
        Append(DELETED_TABLE, deleted),
        Replace("class_sessions", updated_sessions.select(*CLASS_SESSIONS.columns)),
        HANDLED_CHANGES.record(deletes),
    )
    remaining_counts = db.table("enrollments").groupBy("session_id").count()
    return sessions.join(remaining_counts, "session_id", "left").select(
        "session_id",
        "deleted_count",
        F.zeroifnull("count").alias("kept_count"),
        "capacity",
        "capacity_per_row",
    )


def enrollment_change_set(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return the net changes the feed would make to enrollments, with old and new values.

    Only the latest change per enrollment is used, so an insert that is later deleted or an update
    that is reverted does not appear. Only enrollments referenced by the feed are compared.
    """
    db = Database(spark, data_dir)
    changes = enrollment_changes(db.table("row_changes")).dropna(subset="enrollment_id")
    latest_changes = latest_per_key(changes, "enrollment_id", ["change_id"])
    before = db.table("enrollments").join(latest_changes, "enrollment_id", "left_semi")
    after = latest_changes.filter(F.col("kind") != "enrollment_delete")
    net_changes = change_set(
        before.select("enrollment_id", *_VALUE_COLUMNS), after, "enrollment_id"
    )
    image_columns = (
        F.col(side)[name].alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in _VALUE_COLUMNS
    )
    return net_changes.select("enrollment_id", "op", *image_columns)
