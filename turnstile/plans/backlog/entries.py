"""Third stage: replay check-ins and visit statements, allowing one entry per pass per day.

The two depend on each other. A visit inserted by a statement can block a later check-in, leaving a
use on the pass that admits another check-in, which in turn rolls back a later statement. The stage
therefore iterates to a fixed point: it evaluates check-ins against the days already used, resolves
pass-day claims from check-ins and statements in time order, and re-evaluates members whose used
days changed. Each event depends only on earlier ones, so this converges to the sequential result.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.changes.visits import is_invalid_visit, build_pass_day_claims
from turnstile.desk.admission import Policy, admit, aggregate_request_slots
from turnstile.functions.dates import as_date
from turnstile.functions.logic import is_accepted, first_match, is_true
from turnstile.functions.passes import PassRules
from turnstile.functions.visits import PASS_DAY_COLUMNS, pass_day_key
from turnstile.operators.claims import flag_lost_claims, grant_claims
from turnstile.operators.intervals import points_in_intervals
from turnstile.operators.joins import lookup
from turnstile.operators.ordering import as_of_join, assign_ids
from turnstile.operators.parallel import run_in_parallel
from turnstile.operators.rows import union_all
from turnstile.operators.sieves import prefilter_by_keys, sparse_lookup, split_by_keys
from turnstile.plans.backlog import timeline
from turnstile.plans.backlog.members import MemberStage
from turnstile.plans.backlog.passes import PassTimeline
from turnstile.plans.backlog.timeline import Backlog, StageResult, exclude_rejected
from turnstile.relations import existing_visit_days, visits_on
from turnstile.schema import VISITS
from turnstile.sources.database import Database
from turnstile.sources.feeds import with_entry_time
from turnstile.sources.scratch import materialize
from turnstile.sources.writes import Append

# An epoch is the interval between two consecutive changes to a member's passes.
_SLOT_KEY = ["member_id", "epoch", "visit_date"]

# During evaluation, a check-in's tick serves as its ``request_id``.
_ORDER_COLUMNS = ["request_id"]

_TICKS_PER_CELL = 256

# Up to this many versions per member, joining each slot to all of them is cheaper than a binned
# range join.
_VERSION_COUNT_THRESHOLD = 32


@dataclass(frozen=True)
class EntryStage(StageResult):
    """Entry stage result. ``admitted`` has each admitted check-in's ``pass_id`` and ``tick``."""

    admitted: DataFrame


def replay_entries(
    db: Database,
    backlog: Backlog,
    members: MemberStage,
    passes: PassTimeline,
    rules: PassRules,
) -> EntryStage:
    calls = backlog.calls_of("check_in", "member_id", "requested_at", "entered_at")
    calls = with_entry_time(calls)
    inserts, versions = run_in_parallel(
        db.spark,
        partial(_validate_visit_inserts, db, backlog, members, passes),
        lambda: materialize(passes.usable_versions(db, backlog, calls)),
    )
    violations = timeline.first_violations(
        inserts, first_match(INVALID_ROW=is_invalid_visit())
    )
    all_claims = build_pass_day_claims(inserts, "tick")
    rejected_claimants = (
        all_claims.filter("hopeless")
        .select("claimant")
        .union(violations.select("tick"))
        .distinct()
    )
    claims = materialize(
        lookup(all_claims, rejected_claimants, "claimant", "left_anti")
    )

    requests = _with_epochs(
        calls.select("tick", "member_id", "visit_date"), versions, claims
    )
    requests = materialize(requests.withColumnRenamed("tick", "request_id"))
    options = _flag_existing_visits(
        db, materialize(_candidate_passes(requests, versions))
    )
    decisions, granted = _resolve_check_ins(requests, options, claims, rules)
    decisions = decisions.withColumnRenamed("request_id", "tick")

    conflicts = flag_lost_claims(all_claims, granted).filter("hopeless OR outranked")
    conflicts = conflicts.select(
        F.col("claimant").alias("tick"), F.lit("DUPLICATE_DAY").alias("status")
    )
    rejections = materialize(
        union_all([violations, exclude_rejected(conflicts.distinct(), violations)])
    )
    admitted = materialize(decisions.filter(is_accepted()).select("pass_id", "tick"))
    admitted_calls = sparse_lookup(calls, admitted, "tick", "inner")
    entries = union_all([admitted_calls, exclude_rejected(inserts, rejections)])
    entries = entries.select("tick", "change_id", "member_id", "entered_at", "pass_id")
    visits = assign_ids(
        entries, "visit_id", ["tick", "change_id"], after=db.highest_id(VISITS)
    )
    return EntryStage(
        refusals=rejections.union(
            decisions.filter(~is_accepted()).select("tick", "status")
        ),
        writes=[Append("visits", visits.select(*VISITS.columns))],
        admitted=admitted,
    )


def _validate_visit_inserts(
    db: Database, backlog: Backlog, members: MemberStage, passes: PassTimeline
) -> DataFrame:
    """Return the visit inserts with ``taken``, ``known_member`` and ``known_pass`` flags."""
    inserts = backlog.rows_of(
        ("visit_insert",), "member_id", "entered_at", "pass_id"
    ).drop("kind")
    inserts = _flag_existing_visits(
        db, inserts.withColumn("visit_date", as_date("entered_at"))
    )
    all_passes = union_all([timeline.read_initial_state(db, "passes"), passes.written])
    inserts = timeline.flag_existing(
        inserts, members.states, "member_id", "known_member"
    )
    return materialize(
        timeline.flag_existing(inserts, all_passes, "pass_id", "known_pass")
    )


def _flag_existing_visits(db: Database, df: DataFrame) -> DataFrame:
    """Add ``taken``, true if a visit already exists for the row's pass and ``visit_date``."""
    visits, _ = prefilter_by_keys(visits_on(db, df), df, "pass_id")
    used_days = materialize(existing_visit_days(visits, "pass_id", df)).withColumn(
        "taken", F.lit(True)
    )
    return sparse_lookup(df, used_days, PASS_DAY_COLUMNS).fillna({"taken": False})


def _candidate_passes(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each slot to the member's pass versions that are valid for its epoch and date."""
    hot_members = (
        versions.groupBy("member_id")
        .count()
        .filter(F.col("count") > _VERSION_COUNT_THRESHOLD)
    )
    hot_members = materialize(hot_members)
    hot_versions, other_versions = prefilter_by_keys(versions, hot_members, "member_id")
    hot_slots, other_slots = (
        aggregate_request_slots(df, _ORDER_COLUMNS, _SLOT_KEY)
        for df in prefilter_by_keys(requests, hot_members, "member_id")
    )
    epoch = F.col("epoch")
    first_tick = F.col("since")
    last_tick = F.col("until") - 1
    pairs = [
        lookup(other_slots, other_versions, "member_id", "inner").filter(
            epoch.between(first_tick, last_tick)
        ),
        points_in_intervals(
            hot_slots,
            hot_versions,
            "member_id",
            at=epoch,
            start=first_tick,
            end=last_tick,
            cell=_TICKS_PER_CELL,
        ),
    ]
    options = union_all(pairs).filter("visit_date BETWEEN start_date AND end_date")
    pass_columns = ("pass_id", "quota_id", "type_id", "end_date", "max_uses", "uses")
    return options.select(*_SLOT_KEY, "opening", *pass_columns)


def _with_epochs(
    requests: DataFrame, versions: DataFrame, claims: DataFrame
) -> DataFrame:
    """Add each request's ``epoch``.

    An epoch starts when a pass version starts or ends, or a statement may insert a visit for one.
    """
    version_columns = {
        "tick": F.col("since"),
        "version": F.struct("member_id", "until"),
    }
    visits = claims.select("pass_id", F.col("claimant").alias("tick"))
    visit_ticks = as_of_join(
        visits, versions.withColumns(version_columns), "pass_id", ["tick"], "version"
    )
    visit_ticks = materialize(
        visit_ticks.filter("tick < version.until").select("version.member_id", "tick")
    )
    boundaries = versions.select(
        "member_id", F.explode(F.array("since", "until")).alias("tick")
    )
    boundaries = boundaries.filter(F.col("tick") < timeline.MAX_TICK).union(visit_ticks)
    epochs = boundaries.withColumn("epoch", F.col("tick"))
    return as_of_join(requests, epochs, "member_id", ["tick"], "epoch")


def _resolve_check_ins(
    requests: DataFrame,
    options: DataFrame,
    statement_claims: DataFrame,
    rules: PassRules,
) -> tuple[DataFrame, DataFrame]:
    """Return the check-in decisions and the granted claim for each contested pass-day.

    A pass-day is contested if a statement claims it or it is an option in multiple epochs. Only
    contested pass-days are claimed, and only members with a contested option are re-evaluated.
    """
    evaluate = partial(
        admit, policy=Policy.BY_PASS, rules=rules, order=_ORDER_COLUMNS, slot=_SLOT_KEY
    )
    options = options.withColumns({"key": pass_day_key(), "entered": F.col("taken")})
    multi_epoch_days = (
        options.filter("NOT taken")
        .groupBy(*PASS_DAY_COLUMNS)
        .count()
        .filter("count > 1")
    )
    contested_keys = (
        statement_claims.select("key")
        .union(multi_epoch_days.select(pass_day_key()))
        .distinct()
    )
    decisions, contested_keys = run_in_parallel(
        requests.sparkSession,
        lambda: materialize(evaluate(requests, options)),
        partial(materialize, contested_keys),
    )
    contested, uncontested = split_by_keys(options, contested_keys, "key")
    contested = materialize(contested)
    decisions, final_decisions = prefilter_by_keys(decisions, contested, "member_id")
    while True:
        had_usable_pass = F.col("status").isin(
            "ACCEPTED", "DAILY_PASS_USED", "DUPLICATE_DAY"
        )
        attempts = decisions.filter(had_usable_pass).groupBy(
            pass_day_key().alias("key")
        )
        first_attempts = attempts.agg(F.min("request_id").alias("claimant"))
        claims = first_attempts.join(contested_keys, "key", "left_semi")
        granted = grant_claims(
            materialize(claims.union(statement_claims.select(*claims.columns)))
        )

        has_entered = F.col("taken") | is_true(F.col("claimant") <= F.col("epoch"))
        updated_options = lookup(
            contested, granted.select("key", "claimant"), "key"
        ).withColumns(
            {"entered": has_entered, "was_wrong": has_entered != F.col("entered")}
        )
        contested = materialize(updated_options.drop("claimant"))
        if contested.filter("was_wrong").isEmpty():
            return final_decisions.unionByName(decisions), granted

        affected_members = materialize(
            contested.filter("was_wrong").select("member_id").distinct()
        )
        affected_requests, affected_options = (
            sparse_lookup(df, affected_members, "member_id", "left_semi")
            for df in (requests, union_all([uncontested, contested]))
        )
        unchanged = lookup(decisions, affected_members, "member_id", "left_anti")
        decisions = materialize(
            unchanged.unionByName(evaluate(affected_requests, affected_options))
        )
