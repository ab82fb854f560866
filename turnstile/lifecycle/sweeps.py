"""Scheduled maintenance jobs over the whole passes table. All of them are idempotent."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.clock import SNAPSHOT_TIME
from turnstile.functions.dates import timestamp_literal
from turnstile.functions.logic import first_match
from turnstile.functions.passes import is_expired, is_exhausted
from turnstile.lifecycle.history import (
    build_history_write,
    load_passes_with_before_image,
)
from turnstile.lifecycle.rules import DEACTIVATION_VALUES
from turnstile.operators.joins import flag_matches, lookup
from turnstile.operators.rows import update_from, update_where
from turnstile.sources.database import Database, FolderPath
from turnstile.sources.scratch import materialize
from turnstile.sources.writes import Replace


def expire_passes(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    out_dir: FolderPath | None = None,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Deactivate passes that are past their end date, and return every pass's new state."""
    return _run_expiry_sweep(
        Database(spark, data_dir, out_dir), is_expired(as_of.date())
    )


def expire_passes_at_instant(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    out_dir: FolderPath | None = None,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Run a stricter ``expire_passes``, in which a pass expires once its end date has begun."""
    expiry_condition = F.col("end_date").cast("timestamp_ntz") < timestamp_literal(
        as_of
    )
    return _run_expiry_sweep(Database(spark, data_dir, out_dir), expiry_condition)


def nightly_pass_close(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    out_dir: FolderPath | None = None,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Deactivate active passes that are no longer valid, and return them with the reason.

    A pass is deactivated if it is expired, exhausted or belongs to an inactive member. Only the
    latest of a member's remaining passes stays active, so each member has at most one.
    """
    db = Database(spark, data_dir, out_dir)
    inactive_members = db.table("members").filter(~F.col("is_active"))
    active_passes = load_passes_with_before_image(db).filter("is_active")
    with_reason = flag_matches(
        active_passes, inactive_members, "member_id", "member_left"
    ).withColumn(
        "reason",
        first_match(
            EXPIRED=is_expired(as_of.date()),
            USED_UP=is_exhausted(),
            MEMBER_INACTIVE=F.col("member_left"),
        ),
    )
    valid_passes = with_reason.filter(F.isnull("reason"))
    latest_pass_ids = valid_passes.groupBy("member_id").agg(
        F.max("pass_id").alias("newest")
    )
    superseded = first_match(SUPERSEDED=F.col("pass_id") < F.col("newest"))
    deactivated = materialize(
        lookup(with_reason, latest_pass_ids, "member_id")
        .withColumns(
            {"reason": F.coalesce("reason", superseded), "is_active": F.lit(False)}
        )
        .filter(F.isnotnull("reason"))
    )
    passes = update_from(
        db.table("passes"),
        deactivated.select("pass_id"),
        "pass_id",
        DEACTIVATION_VALUES,
    )
    db.publish(Replace("passes", passes), build_history_write(db, deactivated, as_of))
    action = first_match(VENCER=F.col("reason") == "EXPIRED", otherwise="UPDATE")
    return deactivated.select("pass_id", "member_id", "reason", action.alias("action"))


def _run_expiry_sweep(db: Database, expiry_condition: Column) -> DataFrame:
    flagged = db.table("passes").withColumn(
        "expired_now", F.col("is_active") & expiry_condition
    )
    updated = update_where(flagged, F.col("expired_now"), DEACTIVATION_VALUES)
    db.publish(Replace("passes", updated.drop("expired_now")))
    return updated.select(
        "pass_id", "member_id", "end_date", "is_active", "expired_now"
    )
