"""Batch check-in admission, with the same results as processing requests sequentially.

Each check-in is matched to the member's earliest-expiring active pass that is valid on the visit
date. Admitting it can exhaust that pass, which changes the passes available to later check-ins.
Requests are grouped at two levels. An *account* is a group of check-ins that can compete for
passes, normally keyed by member. A *slot* is a subset of an account with the same candidate
passes, normally keyed by member and date.

Nearly all check-ins are resolved with joins and aggregations: those whose preferred pass cannot
close only need to know whether they are first in their slot, and those with a single capped pass
need a running count. Allocation is delegated to ``handover`` only when check-ins can fall back
from a capped pass to another pass.
"""

from collections.abc import Sequence
from enum import StrEnum
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.desk.handover import share_out
from turnstile.functions.logic import first_match, is_true
from turnstile.functions.passes import CHARGE_ORDER, PassRules, is_exhausted
from turnstile.operators.intervals import days_in_ranges
from turnstile.operators.joins import flag_matches, lookup
from turnstile.operators.ordering import with_running_values
from turnstile.operators.parallel import run_in_parallel
from turnstile.operators.rows import delete_rows, union_all
from turnstile.operators.sieves import prefilter_by_keys
from turnstile.relations import existing_visit_days, visits_on
from turnstile.sources.database import Database
from turnstile.sources.scratch import materialize

_PASS_COLUMNS = ("pass_id", "type_id", "max_uses", "uses")
_MEMBER_DAY_KEY = ("member_id", "visit_date")


class Policy(StrEnum):
    """Policy for rejecting same-day re-entry."""

    # Reject only on a daily pass, if the member already has any entry that day.
    BY_MEMBER = "member"
    # Reject on any pass that has already been used that day.
    BY_PASS = "pass"

    @property
    def entry_key(self) -> str:
        """The key column used to track entries per day."""
        return f"{self.value}_id"


def decide_check_ins(
    db: Database,
    requests: DataFrame,
    policy: Policy,
    rules: PassRules,
    order: Sequence[str],
) -> DataFrame:
    """Add ``pass_id``, ``status`` and ``uses_after`` to the requests, evaluated in ``order``.

    ``requests`` must contain ``request_id``, ``member_id`` and ``visit_date``, and is read
    multiple times.
    """
    active_passes = db.table("passes").filter("is_active")
    options, visits = run_in_parallel(
        db.spark,
        partial(
            days_in_ranges,
            aggregate_request_slots(requests, order),
            active_passes,
            "member_id",
            "visit_date",
        ),
        partial(visits_on, db, requests),
    )
    lookup_keys = options if policy is Policy.BY_PASS else requests
    existing_entries = existing_visit_days(visits, policy.entry_key, lookup_keys)
    options = flag_matches(
        options, existing_entries, [policy.entry_key, "visit_date"], "entered"
    )
    return admit(requests, options, policy, rules, order)


def aggregate_request_slots(
    requests: DataFrame, order: Sequence[str], slot: Sequence[str] = _MEMBER_DAY_KEY
) -> DataFrame:
    """Return one row per slot, with the ID of its first request in ``opening``."""
    return requests.groupBy(*slot).agg(
        F.min_by("request_id", F.struct(*order)).alias("opening")
    )


def admit(
    requests: DataFrame,
    options: DataFrame,
    policy: Policy,
    rules: PassRules,
    order: Sequence[str],
    account: Sequence[str] = ("member_id",),
    slot: Sequence[str] = _MEMBER_DAY_KEY,
) -> DataFrame:
    """Evaluate requests against the candidate passes in ``options``.

    ``options`` pairs each row of ``aggregate_request_slots`` with every pass valid for that slot.
    Its ``entered`` column indicates whether an entry from outside the slot already counts against
    that pass on that day. Uses are counted per ``pass_id``, or per ``quota_id`` if present.
    """
    options = materialize(_with_policy_flags(options, policy, rules, slot))
    slot_stats = options.groupBy(*slot).agg(
        F.count("*").alias("size"), F.max("closable").alias("caps")
    )
    multi_pass_slots = materialize(slot_stats.filter("size > 1"))
    multi_pass_options, single_pass_options = prefilter_by_keys(
        options, multi_pass_slots, account
    )
    offered = materialize(
        _with_preferred_pass(requests, multi_pass_options, single_pass_options, slot)
    )

    # An account is contested if any of its slots has multiple passes, at least one of them closable.
    is_closable = is_true("closable")
    contested_accounts = materialize(
        multi_pass_slots.filter("caps").select(*account).distinct()
    )
    uncontested, contested = delete_rows(
        offered.filter(is_closable), contested_accounts, account
    )
    contested_requests = contested.select(*requests.columns)
    reachable_options = _filter_reachable_options(multi_pass_options, contested, slot)
    allocate_contested = partial(
        share_out, contested_requests, reachable_options, order, account, slot
    )
    allocate_uncontested = partial(_apply_usage_cap, uncontested, order)
    decision_dfs = run_in_parallel(
        requests.sparkSession, allocate_contested, allocate_uncontested
    )
    decision_dfs.append(
        offered.filter(~is_closable).withColumn("admitted", _is_admissible())
    )
    decisions = union_all(
        df.select(*requests.columns, *_PASS_COLUMNS, "admitted") for df in decision_dfs
    )

    status = first_match(
        NO_VALID_PASS=F.isnull("pass_id"),
        NO_USES_LEFT=is_exhausted(),
        ACCEPTED=F.col("admitted"),
        DAILY_PASS_USED=rules.is_daily(),
        otherwise="DUPLICATE_DAY",
    )
    usage_increment = (F.col("admitted") & F.isnotnull("max_uses")).cast("int")
    uses_after = (F.col("uses") + usage_increment).cast("int").alias("uses_after")
    return decisions.select(
        *requests.columns, "pass_id", status.alias("status"), uses_after
    )


def _with_policy_flags(
    options: DataFrame, policy: Policy, rules: PassRules, slot: Sequence[str]
) -> DataFrame:
    """Select the candidate pass columns and add the re-entry policy and usage cap flags.

    A pass is ``closable`` if it has a usage cap and remaining uses. An active pass that is already
    exhausted never closes: it rejects every check-in and blocks lower-priority passes.
    """
    once_a_day = F.lit(policy is Policy.BY_PASS) | rules.is_daily()
    return options.select(
        *slot,
        *_PASS_COLUMNS,
        "end_date",
        "entered",
        "opening",
        F.col("quota_id" if "quota_id" in options.columns else "pass_id").alias(
            "quota_id"
        ),
        once_a_day.alias("once_a_day"),
        F.col(policy.entry_key).alias("entry_key"),
        is_true(F.col("uses") < F.col("max_uses")).alias("closable"),
    )


def _with_preferred_pass(
    requests: DataFrame,
    multi_pass_options: DataFrame,
    single_pass_options: DataFrame,
    slot: Sequence[str],
) -> DataFrame:
    """Join each request to its slot's highest-priority pass and final fallback.

    The fallback, ``last_resort``, is the sort key of the first pass that never closes. Each row of
    ``single_pass_options`` is the only candidate in its slot, so it needs no ranking.
    """
    option_columns = (
        *_PASS_COLUMNS,
        "entered",
        "opening",
        "quota_id",
        "once_a_day",
        "closable",
    )
    priority = F.struct(*CHARGE_ORDER)
    fallback_priority = F.when(~F.col("closable"), priority)
    preferred_passes = multi_pass_options.groupBy(*slot).agg(
        F.min_by(F.struct(*option_columns), priority).alias("first"),
        F.min(fallback_priority).alias("last_resort"),
    )
    preferred_passes = preferred_passes.select(*slot, "first.*", "last_resort")
    preferred_passes = preferred_passes.union(
        single_pass_options.select(*slot, *option_columns, fallback_priority)
    )
    closable_only_columns = {
        name: F.when(F.col("closable"), F.col(name))
        for name in ("quota_id", "last_resort")
    }
    return lookup(requests, preferred_passes.withColumns(closable_only_columns), slot)


def _filter_reachable_options(
    options: DataFrame, offered: DataFrame, slot: Sequence[str]
) -> DataFrame:
    """Return candidate passes for the requested slots, excluding any ranked after ``last_resort``."""
    slot_options = lookup(
        options, offered.select(*slot, "last_resort").distinct(), slot, "inner"
    )
    return slot_options.filter(
        ~is_true(F.struct(*CHARGE_ORDER) > F.col("last_resort"))
    ).drop("last_resort")


def _is_admissible() -> Column:
    """Return whether the preferred pass admits the request, assuming the pass has not closed."""
    is_first_entry = (F.col("request_id") == F.col("opening")) & ~F.col("entered")
    return is_true(~is_exhausted() & (~F.col("once_a_day") | is_first_entry))


def _apply_usage_cap(offered: DataFrame, order: Sequence[str]) -> DataFrame:
    """Enforce the usage cap on passes with no fallback, using a running count of admissions.

    Requests made after the pass is exhausted get null pass columns.
    """
    flagged = offered.withColumn("admitted", _is_admissible())
    usage_increment = F.col("admitted").cast("int")
    with_running_usage = with_running_values(
        flagged, "quota_id", order, totals={"spent": usage_increment}
    )
    with_prior_usage = with_running_usage.withColumn(
        "uses", F.col("uses") + F.col("spent") - usage_increment
    )
    return with_prior_usage.withColumns(
        {name: F.when(~is_exhausted(), F.col(name)) for name in _PASS_COLUMNS}
    )
