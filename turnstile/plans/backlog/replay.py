"""Apply all pending desk calls and write statements in chronological order.

Events are processed in bulk. Members never depend on passes, and pass validity never depends on
visits, so the tables are computed in stages. Each stage looks up the state of earlier stages as of
each event's tick. The result is equivalent to processing the events sequentially.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.passes import PassRules
from turnstile.operators.parallel import run_in_parallel
from turnstile.operators.rows import union_all
from turnstile.operators.sieves import sparse_lookup
from turnstile.plans.backlog.enrollments import replay_enrollments
from turnstile.plans.backlog.entries import replay_entries
from turnstile.plans.backlog.lookups import replay_lookups
from turnstile.plans.backlog.members import MemberStage, replay_members
from turnstile.plans.backlog.passes import replay_passes
from turnstile.plans.backlog.timeline import Backlog, StageResult
from turnstile.sources.database import Database, FolderPath
from turnstile.sources.feeds import ENROLLMENT_KINDS, MEMBER_KINDS, PASS_KINDS
from turnstile.sources.ledger import HANDLED_CALLS, HANDLED_CHANGES
from turnstile.sources.scratch import materialize
from turnstile.sources.writes import Append

OUTCOMES = "backlog_outcomes"
REJECTED = "rejected_backlog_rows"

_OUTCOME_SCHEMA = (
    "feed string, event_id bigint, kind string, happened_at timestamp_ntz, row_count bigint, "
    "status string"
)
_CALL_KINDS = ("register", "activate_pass", "check_in", "lookup")
_STATEMENT_KINDS = (*MEMBER_KINDS, *PASS_KINDS, "visit_insert", *ENROLLMENT_KINDS)


def replay_full_backlog(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    out_dir: FolderPath | None = None,
    rules: PassRules = PassRules(),
) -> DataFrame:
    """Apply both feeds, publish all changed tables as one snapshot, and return every outcome.

    There is one outcome per call and statement: ACCEPTED, or the rejection reason. A rerun
    processes only events that no job has handled yet, and the result does not depend on batch
    boundaries. Calls follow the rules of their standalone jobs. In addition:

    * Statements are atomic. Their rows must have all required values and reference parent rows
      that exist at that time. Updating or deleting a missing row is a no-op.
    * Ids, national ids, emails and a member's seat in a session are unique among the rows that
      exist at the time. Calls assign member and pass ids from 10**15 to avoid colliding with ids
      supplied by statements.
    * A new pass or a member's deactivation deactivates that member's other passes. A pass is also
      deactivated when it reaches its usage limit or expires. An update reactivates it unless one
      of those two conditions holds. Net changes go to the pass history, dated at the last event.
    * A pass allows one entry per day, by check-in or by statement. Only check-ins consume uses.
    * A delete statement adds one seat to each session it affects. Statements may overbook a
      session; the overflow appears in ``class_waitlists``.
    """
    db = Database(spark, data_dir, out_dir)
    calls = db.table("desk_requests").filter(F.col("kind").isin(*_CALL_KINDS))
    changes = db.table("row_changes").filter(F.col("kind").isin(*_STATEMENT_KINDS))
    backlog = Backlog.of(
        HANDLED_CALLS.pending(db, calls), HANDLED_CHANGES.pending(db, changes)
    )
    if not backlog.days:
        return db.table(OUTCOMES, or_empty=_OUTCOME_SCHEMA)

    members = replay_members(db, backlog)
    stages = [members] + run_in_parallel(
        spark,
        partial(_replay_passes_and_entries, db, backlog, members, rules),
        partial(replay_enrollments, db, backlog, members),
        partial(replay_lookups, backlog, members),
    )

    rejections = materialize(union_all(stage.refusals for stage in stages))
    outcomes = sparse_lookup(backlog.events, rejections, "tick").fillna(
        {"status": "ACCEPTED"}
    )
    reasons = rejections.withColumnRenamed("status", "reason")
    rejected_rows = sparse_lookup(backlog.rows, reasons, "tick", "inner")
    db.publish(
        *(write for stage in stages for write in stage.writes),
        Append(OUTCOMES, outcomes.drop("tick")),
        Append(REJECTED, rejected_rows.drop("tick")),
        HANDLED_CALLS.record(backlog.calls),
        HANDLED_CHANGES.record(backlog.rows),
    )
    return db.table(OUTCOMES)


def _replay_passes_and_entries(
    db: Database, backlog: Backlog, members: MemberStage, rules: PassRules
) -> StageResult:
    passes = replay_passes(db, backlog, members, rules)
    entries = replay_entries(db, backlog, members, passes, rules)
    _, as_of = backlog.days[-1]
    return StageResult(
        refusals=passes.refusals.unionByName(entries.refusals),
        writes=entries.writes + passes.writes(db, entries.admitted, as_of),
    )
