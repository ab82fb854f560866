"""Replay pass purchases and check-ins together, in call order.

An accepted purchase supersedes the member's other passes, so purchases partition a member's calls
into *epochs*: one for the stored passes, then one per new pass. Epochs are evaluated in parallel
and are independent, with one exception: under the by-member re-entry policy, a daily pass depends
on whether the member has already entered that day. Daily-pass epochs are then evaluated last.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.desk.activation import validate_purchases, build_new_passes
from turnstile.desk.admission import Policy, admit, aggregate_request_slots
from turnstile.desk.check_in import REQUEST_ORDER
from turnstile.functions.logic import is_accepted, first_match, is_true
from turnstile.functions.passes import PassRules, covers_date
from turnstile.lifecycle.rules import consume_uses, deactivate_superseded
from turnstile.operators.intervals import days_in_ranges
from turnstile.operators.joins import flag_matches, lookup
from turnstile.operators.ordering import as_of_join, assign_ids
from turnstile.operators.rows import earliest_per_key, union_all
from turnstile.relations import existing_visit_days, visits_on
from turnstile.schema import PASSES, VISITS
from turnstile.sources.database import Database, FolderPath
from turnstile.sources.feeds import activation_requests, check_in_requests
from turnstile.sources.ledger import HANDLED_CALLS
from turnstile.sources.scratch import materialize
from turnstile.sources.writes import Append, Replace

OUTCOMES = "front_desk_outcomes"

_MEMBER_EPOCH_KEY = ["member_id", "epoch"]
_MEMBER_DAY_KEY = ["member_id", "visit_date"]
_SLOT_KEY = [*_MEMBER_EPOCH_KEY, "visit_date"]


def replay_front_desk(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    out_dir: FolderPath | None = None,
    policy: Policy = Policy.BY_MEMBER,
    rules: PassRules = PassRules(),
) -> DataFrame:
    """Process the pending purchases and check-ins in call order, and return all outcomes.

    A pass purchased at the desk applies to its member's later check-ins. Re-entries follow
    ``policy``. This job does not expire passes; run an expiry sweep afterwards.
    """
    db = Database(spark, data_dir, out_dir)
    calls = HANDLED_CALLS.pending(db, db.table("desk_requests"))
    purchases = validate_purchases(db, activation_requests(calls), REQUEST_ORDER, rules)
    purchased = purchases.filter(is_accepted())
    resolved = _resolve_check_ins(
        db, check_in_requests(calls), purchased, policy, rules
    )
    check_ins = assign_ids(
        resolved, "visit_id", REQUEST_ORDER, db.highest_id(VISITS), is_accepted()
    )

    visits = check_ins.filter(is_accepted()).select(*VISITS.columns)
    passes = union_all(
        [
            deactivate_superseded(db.table("passes"), purchased),
            build_new_passes(purchases),
        ]
    )
    outcomes = union_all(
        rows.select("request_id", F.lit(kind).alias("kind"), "status", "pass_id")
        for kind, rows in {"activate_pass": purchases, "check_in": check_ins}.items()
    )
    db.publish(
        Append("visits", visits),
        Replace("passes", consume_uses(passes, visits).select(*PASSES.columns)),
        Append(OUTCOMES, outcomes),
        HANDLED_CALLS.record(outcomes),
    )
    return db.table(OUTCOMES)


def _resolve_check_ins(
    db: Database,
    requests: DataFrame,
    purchased: DataFrame,
    policy: Policy,
    rules: PassRules,
) -> DataFrame:
    """Assign each check-in to an epoch and determine its outcome.

    An epoch is identified by its pass id. The first uses the highest stored id, so it sorts first.
    """
    first_epoch = F.lit(db.highest_id(PASSES)).cast("bigint")
    stored = db.table("passes").filter("is_active").withColumn("epoch", first_epoch)
    purchased = purchased.withColumns({"epoch": F.col("pass_id"), "uses": F.lit(0)})
    requests = as_of_join(requests, purchased, "member_id", REQUEST_ORDER, "epoch")
    requests = materialize(
        requests.withColumn("epoch", F.coalesce("epoch", first_epoch))
    )

    passes = union_all([stored, purchased.drop(*REQUEST_ORDER)])
    daily_passes = purchased.filter(
        rules.is_daily() & F.lit(policy is Policy.BY_MEMBER)
    )
    regular_requests = lookup(requests, daily_passes, "epoch", "left_anti")
    candidates = days_in_ranges(
        aggregate_request_slots(regular_requests, REQUEST_ORDER, _SLOT_KEY),
        passes,
        _MEMBER_EPOCH_KEY,
        "visit_date",
    )
    requested_days = candidates if policy is Policy.BY_PASS else requests
    entries = materialize(
        existing_visit_days(visits_on(db, requests), policy.entry_key, requested_days)
    )
    candidates = flag_matches(candidates, entries, entries.columns, "entered")
    resolved = admit(
        regular_requests,
        candidates,
        policy,
        rules,
        REQUEST_ORDER,
        _MEMBER_EPOCH_KEY,
        _SLOT_KEY,
    )
    if policy is Policy.BY_PASS:
        return resolved

    resolved = materialize(resolved)
    other_entries = union_all(
        [entries.withColumn("epoch", first_epoch), resolved.filter(is_accepted())]
    )
    daily_requests = lookup(requests, daily_passes, "epoch", "left_semi")
    return union_all(
        [
            resolved,
            _resolve_daily_check_ins(daily_requests, daily_passes, other_entries),
        ]
    )


def _resolve_daily_check_ins(
    requests: DataFrame, daily_passes: DataFrame, other_entries: DataFrame
) -> DataFrame:
    """Resolve check-ins in daily-pass epochs, given the member-day entries of all other epochs."""
    pass_terms = daily_passes.select("epoch", "start_date", "end_date", "max_uses")
    requests = lookup(requests, pass_terms, "epoch", "inner")
    first_entries = other_entries.groupBy(*_MEMBER_DAY_KEY).agg(
        F.min("epoch").alias("entered_in")
    )
    eligible = lookup(
        requests.filter(covers_date(F.col("visit_date"))),
        first_entries,
        _MEMBER_DAY_KEY,
    ).filter(~is_true(F.col("entered_in") < F.col("epoch")))
    admitted = _match_days(earliest_per_key(eligible, _SLOT_KEY, REQUEST_ORDER))

    sort_key = F.struct(*REQUEST_ORDER)
    final_uses = admitted.filter("use = max_uses").select(
        "epoch", sort_key.alias("closed_by")
    )
    flagged = lookup(
        flag_matches(requests, admitted, "request_id", "admitted"), final_uses, "epoch"
    )
    has_valid_pass = covers_date(F.col("visit_date")) & ~is_true(
        sort_key > F.col("closed_by")
    )
    status = first_match(
        NO_VALID_PASS=~has_valid_pass,
        ACCEPTED=F.col("admitted"),
        otherwise="DAILY_PASS_USED",
    )
    return flagged.select(
        *REQUEST_ORDER,
        "member_id",
        "entered_at",
        F.when(has_valid_pass, F.col("epoch")).alias("pass_id"),
        status.alias("status"),
    )


def _match_days(candidates: DataFrame) -> DataFrame:
    """Return the candidates admitted by deferred acceptance, each with its pass ``use`` number.

    Each member-day is assigned to its earliest candidate. A pass assigned more days than it has
    uses releases the later ones to their next candidates, until no pass exceeds its limit.
    Only members with an over-limit pass are carried into the next iteration.
    """
    pass_window = Window.partitionBy("epoch").orderBy(*REQUEST_ORDER)
    resolved_batches = []
    while True:
        matches = earliest_per_key(candidates, _MEMBER_DAY_KEY, REQUEST_ORDER)
        matches = materialize(
            matches.withColumn("use", F.row_number().over(pass_window))
        )
        over_limit = matches.filter(F.col("use") > F.col("max_uses"))
        if over_limit.isEmpty():
            return union_all([*resolved_batches, matches])
        unresolved_members = over_limit.select("member_id").distinct()
        resolved_batches.append(
            lookup(matches, unresolved_members, "member_id", "left_anti")
        )
        cutoffs = over_limit.groupBy("epoch").agg(
            F.min(F.struct(*REQUEST_ORDER)).alias("too_late")
        )
        remaining = lookup(
            lookup(candidates, unresolved_members, "member_id", "left_semi"),
            cutoffs,
            "epoch",
        )
        before_cutoff = ~is_true(F.struct(*REQUEST_ORDER) >= F.col("too_late"))
        candidates = materialize(remaining.filter(before_cutoff).drop("too_late"))
