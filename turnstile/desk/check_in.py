"""Process the check-in backlog, or preview its results with read-only reports."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.desk.admission import Policy, decide_check_ins
from turnstile.functions.logic import is_accepted
from turnstile.functions.passes import PassRules
from turnstile.lifecycle.rules import consume_uses
from turnstile.operators.ordering import assign_ids
from turnstile.operators.parallel import run_in_parallel
from turnstile.relations import with_covering_pass
from turnstile.schema import PASSES, VISITS
from turnstile.sources.database import Database, FolderPath
from turnstile.sources.feeds import check_in_requests
from turnstile.sources.ledger import HANDLED_CALLS
from turnstile.sources.scratch import materialize
from turnstile.sources.writes import Append, Replace

OUTCOMES_TABLE = "check_in_outcomes"

ENTRY_ORDER = ("entered_at", "request_id")
REQUEST_ORDER = ("requested_at", "request_id")


def check_in_by_member(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    out_dir: FolderPath | None = None,
    rules: PassRules = PassRules(),
) -> DataFrame:
    """Process pending check-ins, recording visits and updating pass usage.

    A daily pass is rejected once its member has entered that day; other passes allow re-entry.
    """
    return check_in(Database(spark, data_dir, out_dir), Policy.BY_MEMBER, rules)


def check_in_by_pass(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    out_dir: FolderPath | None = None,
    rules: PassRules = PassRules(),
) -> DataFrame:
    """Process check-ins like ``check_in_by_member``, but allow only one entry per pass per day."""
    return check_in(Database(spark, data_dir, out_dir), Policy.BY_PASS, rules)


def check_in(db: Database, policy: Policy, rules: PassRules = PassRules()) -> DataFrame:
    """Process pending check-ins in entry order and return all outcomes.

    An admitted check-in creates a visit and consumes one use of a capped pass. The rest are
    rejected with NO_VALID_PASS, NO_USES_LEFT, DAILY_PASS_USED or DUPLICATE_DAY, and leave visits
    and passes unchanged.
    """
    pending = materialize(
        HANDLED_CALLS.pending(db, check_in_requests(db.table("desk_requests")))
    )
    decisions = decide_check_ins(db, pending, policy, rules, ENTRY_ORDER)
    outcomes = build_check_in_outcomes(db, decisions, ENTRY_ORDER)
    visits = outcomes.filter(is_accepted()).select(*VISITS.columns)
    db.publish(
        Append("visits", visits),
        Replace(
            "passes", consume_uses(db.table("passes"), visits).select(*PASSES.columns)
        ),
        Append(OUTCOMES_TABLE, outcomes),
        HANDLED_CALLS.record(outcomes),
    )
    return db.table(OUTCOMES_TABLE)


def build_check_in_outcomes(
    db: Database, decisions: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Build the outcome rows, assigning the next visit ids to admitted check-ins in ``order``."""
    with_ids = assign_ids(
        decisions, "visit_id", order, after=db.highest_id(VISITS), where=is_accepted()
    )
    return with_ids.select(
        "request_id",
        "member_id",
        "entered_at",
        "pass_id",
        "status",
        "uses_after",
        "visit_id",
    )


def check_in_policy_comparison(
    spark: SparkSession, data_dir: FolderPath, *, rules: PassRules = PassRules()
) -> DataFrame:
    """Count check-ins and members for each pair of statuses under the two re-entry policies."""
    db = Database(spark, data_dir)
    requests = materialize(check_in_requests(db.table("desk_requests")))

    def evaluate_policy(policy: Policy) -> DataFrame:
        decisions = decide_check_ins(db, requests, policy, rules, ENTRY_ORDER)
        return decisions.withColumnRenamed("status", f"status_by_{policy}")

    by_member, by_pass = run_in_parallel(
        spark, *(partial(evaluate_policy, policy) for policy in Policy)
    )
    return (
        by_member.join(by_pass.select("request_id", "status_by_pass"), "request_id")
        .groupBy("status_by_member", "status_by_pass")
        .agg(
            F.count("*").alias("request_count"),
            F.count_distinct("member_id").alias("member_count"),
        )
    )


def resolve_pass(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return the stored pass each check-in would be charged to, evaluated in isolation. Read-only."""
    db = Database(spark, data_dir)
    requests = check_in_requests(db.table("desk_requests"))
    return with_covering_pass(requests, db.table("passes").filter("is_active")).select(
        "request_id",
        "member_id",
        "visit_date",
        "candidate_count",
        *(
            f"chosen.{name}"
            for name in ("pass_id", "type_id", "end_date", "remaining_uses")
        ),
    )
