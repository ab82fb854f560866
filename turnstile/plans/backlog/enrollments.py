"""Replay enrollment statements, which depend on member state at each tick but not on passes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.logic import first_match
from turnstile.operators.joins import flag_matches
from turnstile.operators.ordering import with_running_values
from turnstile.operators.rows import latest_per_key, union_all, update_from
from turnstile.operators.sieves import prefilter_by_keys, split_by_keys
from turnstile.operators.uniqueness import check_unique_constraints, unique_keys
from turnstile.plans.backlog import timeline
from turnstile.plans.backlog.members import MemberStage
from turnstile.plans.backlog.timeline import Backlog, StageResult
from turnstile.schema import ENROLLMENTS
from turnstile.sources.database import Database
from turnstile.sources.feeds import ENROLLMENT_KINDS
from turnstile.sources.scratch import materialize
from turnstile.sources.writes import Replace, ReplaceWithDeletes

_ORDER_COLUMNS = ["tick", "change_id"]


def replay_enrollments(
    db: Database, backlog: Backlog, members: MemberStage
) -> StageResult:
    columns = ("enrollment_id", "member_id", "session_id", "status")
    changes = backlog.rows_of(ENROLLMENT_KINDS, "changed_at", *columns).select(
        "*", timeline.action()
    )
    violations = materialize(
        _find_violations(db, changes.filter("action != 'delete'"), members)
    )

    row_id = F.col("enrollment_id").cast("string").alias("holder")
    keys = unique_keys(
        ALREADY_ENROLLED=F.concat_ws("/", "member_id", "session_id")
    ).alias("keys")
    valid_changes = timeline.exclude_rejected(changes, violations).dropna(
        subset="enrollment_id"
    )
    results = check_unique_constraints(
        valid_changes.select(*_ORDER_COLUMNS, "action", row_id, keys),
        db.table("enrollments").select(row_id, keys),
    )
    applied = materialize(
        changes.join(results.filter("applied"), "change_id", "left_semi")
    )
    return StageResult(
        violations.union(timeline.select_rejections(results)),
        _build_writes(db, applied),
    )


def _find_violations(
    db: Database, changes: DataFrame, members: MemberStage
) -> DataFrame:
    flagged = timeline.flag_existing(
        changes, members.states, "member_id", "known_member"
    )
    flagged = flag_matches(
        flagged, db.table("class_sessions"), "session_id", "known_session"
    )
    violation = first_match(
        MISSING_FIELD=F.isnull("enrollment_id"),
        UNKNOWN_MEMBER=~F.col("known_member"),
        UNKNOWN_SESSION=~F.col("known_session"),
    )
    return timeline.first_violations(flagged, violation)


def _build_writes(db: Database, applied: DataFrame) -> list[Replace]:
    """Build the enrollment and class session writes from the applied changes.

    An enrollment's ``created_at`` comes from its latest insert. A delete restores capacity to the
    session the enrollment was last in.
    """
    changed_ids = applied.select("enrollment_id").distinct()
    existing, unchanged = split_by_keys(
        timeline.read_initial_state(db, "enrollments"), changed_ids, "enrollment_id"
    )
    created_at = F.when(F.col("action") == "insert", F.col("changed_at"))
    history = materialize(
        union_all([existing, applied.withColumn("created_at", created_at)])
    )
    lag_columns = {"since": F.col("created_at"), "was_in": F.col("session_id")}
    history = with_running_values(
        history, "enrollment_id", _ORDER_COLUMNS, previous=lag_columns
    )

    latest = latest_per_key(history, "enrollment_id", _ORDER_COLUMNS).filter(
        "action != 'delete'"
    )
    enrollments = union_all(
        [unchanged, latest.withColumn("created_at", F.coalesce("created_at", "since"))]
    )
    deletes = history.filter("action = 'delete'").groupBy(
        F.col("was_in").alias("session_id")
    )
    delete_counts = materialize(
        deletes.agg(F.count_distinct("tick").alias("statements"))
    )
    capacity = (F.col("capacity") + F.col("statements")).cast("int")
    candidate_sessions, other_sessions = prefilter_by_keys(
        db.table("class_sessions"), delete_counts, "session_id"
    )
    sessions = other_sessions.union(
        update_from(
            candidate_sessions, delete_counts, "session_id", {"capacity": capacity}
        )
    )
    return [
        ReplaceWithDeletes("enrollments", enrollments.select(*ENROLLMENTS.columns)),
        Replace("class_sessions", sessions),
    ]
