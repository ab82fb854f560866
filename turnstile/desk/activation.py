"""Create passes from purchase requests."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.clock import BACKLOG_TIME
from turnstile.functions.logic import is_accepted, any_null, first_match
from turnstile.functions.passes import PassRules
from turnstile.lifecycle.history import build_pass_writes, load_passes_with_before_image
from turnstile.lifecycle.rules import deactivate_expired, deactivate_superseded
from turnstile.operators.joins import flag_matches, lookup
from turnstile.operators.ordering import assign_ids
from turnstile.operators.rows import apply_defaults, union_all
from turnstile.schema import PASSES
from turnstile.sources.database import Database, FolderPath
from turnstile.sources.feeds import activation_requests
from turnstile.sources.ledger import HANDLED_CALLS
from turnstile.sources.writes import Append

OUTCOMES_TABLE = "activation_outcomes"


def activate_passes(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    out_dir: FolderPath | None = None,
    as_of: datetime = BACKLOG_TIME,
    allow_same_day: bool = False,
    rules: PassRules = PassRules(),
) -> DataFrame:
    """Process pending purchases in request order and return all outcomes.

    An accepted purchase creates a pass and deactivates the member's other passes, so only the
    latest stays active. Expired passes are then deactivated. Every change is logged in the history.
    """
    db = Database(spark, data_dir, out_dir)
    requests = HANDLED_CALLS.pending(db, activation_requests(db.table("desk_requests")))
    purchases = validate_purchases(db, requests, ["request_id"], rules, allow_same_day)
    new_passes = deactivate_expired(build_new_passes(purchases), as_of.date())
    existing_passes = deactivate_expired(
        deactivate_superseded(
            load_passes_with_before_image(db), purchases.filter(is_accepted())
        ),
        as_of.date(),
    )
    outcomes = lookup(
        purchases.select("request_id", "member_id", "status", "pass_id"),
        new_passes.select("pass_id", "max_uses", "is_active"),
        "pass_id",
    ).select("request_id", "member_id", "status", "pass_id", "max_uses", "is_active")
    db.publish(
        *build_pass_writes(db, union_all([existing_passes, new_passes]), as_of),
        Append(OUTCOMES_TABLE, outcomes),
        HANDLED_CALLS.record(purchases),
    )
    return db.table(OUTCOMES_TABLE)


def validate_purchases(
    db: Database,
    requests: DataFrame,
    order: Sequence[str],
    rules: PassRules,
    allow_same_day: bool = False,
) -> DataFrame:
    """Validate purchases against existing members and assign a ``pass_id`` to accepted ones."""
    active_members = db.table("members").filter("is_active")
    requests = flag_matches(requests, active_members, "member_id", "member_is_active")
    validated = with_purchase_status(
        requests, db.table("pass_types"), rules, allow_same_day
    )
    return assign_ids(
        validated, "pass_id", order, after=db.highest_id(PASSES), where=is_accepted()
    )


def with_purchase_status(
    requests: DataFrame,
    pass_types: DataFrame,
    rules: PassRules,
    allow_same_day: bool = False,
) -> DataFrame:
    """Add ``status`` and the pass type's ``max_uses``. Requires a ``member_is_active`` column."""
    type_lookup = pass_types.select(
        "type_id", "type_name", rules.max_uses().alias("max_uses")
    )
    start = F.col("start_date")
    end = F.col("end_date")
    status = first_match(
        MEMBER_NOT_ACTIVE=~F.col("member_is_active"),
        UNKNOWN_PASS_TYPE=F.isnull("type_name"),
        INVALID_DATES=any_null(["start_date", "end_date"]) | (start > end),
        SAME_DAY_RANGE=(start == end) & F.lit(not allow_same_day),
        otherwise="ACCEPTED",
    )
    enriched = lookup(requests, type_lookup, "type_id")
    return enriched.withColumn("status", status).drop("type_name", "member_is_active")


def build_new_passes(purchases: DataFrame) -> DataFrame:
    """Build an unused pass for each accepted purchase. Only each member's latest is active."""
    accepted = purchases.filter(is_accepted())
    latest_pass_ids = accepted.groupBy("member_id").agg(
        F.max("pass_id").alias("pass_id")
    )
    return apply_defaults(
        flag_matches(accepted, latest_pass_ids, "pass_id", "is_active"), PASSES
    )
