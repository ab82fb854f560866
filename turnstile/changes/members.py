"""Apply the change feed to the members table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.logic import any_null, get_struct_fields, first_match, is_true
from turnstile.lifecycle.rules import DEACTIVATION_VALUES
from turnstile.operators.joins import flag_matches, lookup
from turnstile.operators.ordering import with_running_values
from turnstile.operators.rows import apply_defaults, update_from, update_where
from turnstile.schema import MEMBERS, PASSES
from turnstile.sources.database import Database, FolderPath
from turnstile.sources.feeds import member_changes
from turnstile.sources.ledger import HANDLED_CHANGES, Ledger
from turnstile.sources.scratch import materialize
from turnstile.sources.writes import Append, Replace

OUTCOMES_TABLE = "member_change_outcomes"
REJECTED_TABLE = "rejected_member_changes"
CASCADED_UPDATES_LEDGER = Ledger("cascaded_member_updates", "change_id")

MEMBER_CHANGE_COLUMNS = ("person_id", "email", "is_active")


def merge_member_changes(
    spark: SparkSession, data_dir: FolderPath, *, out_dir: FolderPath | None = None
) -> DataFrame:
    """Apply the pending member inserts and updates in change order.

    Rows with a missing value or an unknown person are quarantined. Inserting a member who exists
    at that point is a no-op, as is updating one who does not. Returns the resulting table, with
    the ``last_change_id`` applied to each member.
    """
    db = Database(spark, data_dir, out_dir)
    pending = HANDLED_CHANGES.pending(db, member_changes(db.table("row_changes")))
    outcomes = materialize(_with_change_outcome(db, pending))
    is_applied = F.col("outcome") == "APPLIED"
    is_invalid = F.col("outcome").isin("MISSING_FIELD", "UNKNOWN_PERSON")
    members = upsert_member_rows(
        db.table("members"), outcomes.filter(is_applied), ["change_id"]
    )
    db.publish(
        Replace("members", members),
        Append(
            REJECTED_TABLE,
            outcomes.filter(is_invalid).withColumnRenamed("outcome", "reason"),
        ),
        Append(OUTCOMES_TABLE, outcomes.select("change_id", "member_id", "outcome")),
        HANDLED_CHANGES.record(outcomes),
    )
    applied = db.table(OUTCOMES_TABLE).filter(is_applied)
    latest_changes = applied.groupBy("member_id").agg(
        F.max("change_id").alias("last_change_id")
    )
    return db.table("members").join(latest_changes, "member_id", "left")


def upsert_member_rows(
    members: DataFrame, changes: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Upsert ``changes`` into ``members``. Every change must already be known to take effect."""
    inserts = changes.filter(F.col("kind") == "member_insert")
    new_members = apply_defaults(
        inserts.withColumnRenamed("changed_at", "created_at"), MEMBERS
    )
    latest_values = F.max_by(F.struct(*MEMBER_CHANGE_COLUMNS), F.struct(*order))
    latest_changes = changes.groupBy("member_id").agg(latest_values.alias("new"))
    assignments = get_struct_fields("new", MEMBER_CHANGE_COLUMNS)
    return update_from(
        members.unionByName(new_members), latest_changes, "member_id", assignments
    )


def cascade_member_deactivation(
    spark: SparkSession, data_dir: FolderPath, *, out_dir: FolderPath | None = None
) -> DataFrame:
    """Apply pending updates to members' ``is_active`` and cascade deactivations to their passes.

    Returns every pass with its state and the statement that deactivated it, if any. Reactivating
    a member does not reactivate their passes. Run this before ``merge_member_changes``, which
    overwrites the stored states that the updates are compared with.
    """
    db = Database(spark, data_dir, out_dir)
    updates = member_changes(db.table("row_changes"), ["member_update"]).dropna(
        subset="is_active"
    )
    pending = CASCADED_UPDATES_LEDGER.pending(db, updates)
    latest_state = F.max_by("is_active", "change_id").alias("is_active")
    state_updates = pending.groupBy("member_id", "statement_id").agg(latest_state)
    members = db.table("members")
    initial_states = members.select("member_id", F.col("is_active").alias("at_first"))
    state_updates = materialize(
        lookup(state_updates, initial_states, "member_id", "inner")
    )

    deactivations = find_deactivations(state_updates, "statement_id")
    first_deactivations = deactivations.groupBy("member_id").agg(
        F.min("statement_id").alias("first")
    )
    passes = lookup(db.table("passes"), materialize(first_deactivations), "member_id")
    passes = passes.withColumn("closed_by", F.when(F.col("is_active"), F.col("first")))
    passes = update_where(passes, F.isnotnull("closed_by"), DEACTIVATION_VALUES)
    final_states = state_updates.groupBy("member_id").agg(
        F.max_by("is_active", "statement_id").alias("state")
    )
    db.publish(
        Replace(
            "members",
            update_from(
                members, final_states, "member_id", {"is_active": F.col("state")}
            ),
        ),
        Replace("passes", passes.select(*PASSES.columns)),
        CASCADED_UPDATES_LEDGER.record(pending),
    )
    return passes.select("pass_id", "member_id", "is_active", "closed_by")


def find_deactivations(state_updates: DataFrame, statement_key: str) -> DataFrame:
    """Return the (``member_id``, ``statement_key``) pairs that deactivate a member's passes.

    ``state_updates`` holds ``is_active`` per member and statement, and the initial state in
    ``at_first``. A statement that changes any member from active to inactive deactivates the
    passes of all the members it sets inactive, including those who were already inactive.
    """
    with_previous = with_running_values(
        state_updates,
        "member_id",
        [statement_key],
        previous={"before": F.col("is_active")},
    )
    deactivated = with_previous.filter(
        F.coalesce("before", "at_first") & ~F.col("is_active")
    )
    inactive_updates = state_updates.filter(~F.col("is_active")).select(
        "member_id", statement_key
    )
    return lookup(
        inactive_updates,
        deactivated.select(statement_key).distinct(),
        statement_key,
        "left_semi",
    )


def _with_change_outcome(db: Database, changes: DataFrame) -> DataFrame:
    """Add each change's ``outcome``. A member exists if stored or after their first valid insert."""
    flagged = flag_matches(changes, db.table("people"), "person_id", "known_person")
    flagged = flag_matches(flagged, db.table("members"), "member_id", "is_stored")
    error = first_match(
        MISSING_FIELD=any_null(["member_id", *MEMBER_CHANGE_COLUMNS]),
        UNKNOWN_PERSON=~F.col("known_person"),
    )
    is_insert = F.col("kind") == "member_insert"
    valid_inserts = flagged.filter(error.isNull() & is_insert & ~F.col("is_stored"))
    first_inserts = valid_inserts.groupBy("member_id").agg(
        F.min("change_id").alias("added_by")
    )
    member_exists = F.col("is_stored") | is_true(F.col("change_id") > F.col("added_by"))
    merge_outcome = first_match(
        MEMBER_EXISTS=is_insert & member_exists,
        UNKNOWN_MEMBER=~is_insert & ~member_exists,
        otherwise="APPLIED",
    )
    outcome = F.coalesce(error, merge_outcome).alias("outcome")
    return lookup(flagged, first_inserts, "member_id").select(*changes.columns, outcome)
