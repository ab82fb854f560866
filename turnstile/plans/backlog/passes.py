"""Second replay stage: purchases and pass statements, which depend on member state at each tick.

Every write creates a new *version* of its pass. A version is valid until the pass is overwritten,
expires, or is deactivated because its member gets a new pass or is deactivated.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.changes.passes import pass_statement_error
from turnstile.desk.activation import with_purchase_status
from turnstile.functions.dates import as_date
from turnstile.functions.logic import is_accepted, is_true
from turnstile.functions.passes import PassRules
from turnstile.lifecycle.history import row_image, build_pass_writes
from turnstile.lifecycle.rules import (
    DEACTIVATION_VALUES,
    deactivate_expired,
    upsert_pass_rows,
    recompute_state,
    consume_uses,
)
from turnstile.operators.joins import flag_matches, lookup
from turnstile.operators.ordering import as_of_join, assign_ids, with_running_values
from turnstile.operators.parallel import run_in_parallel
from turnstile.operators.rows import latest_per_key, union_all, update_where
from turnstile.operators.sieves import prefilter_by_keys
from turnstile.plans.backlog import timeline
from turnstile.plans.backlog.members import MemberStage
from turnstile.plans.backlog.timeline import Backlog
from turnstile.schema import PASSES
from turnstile.sources.database import Database
from turnstile.sources.feeds import PASS_KINDS
from turnstile.sources.scratch import materialize
from turnstile.sources.writes import Write


@dataclass(frozen=True)
class PassTimeline:
    """Rejected events, ``written`` versions, and deactivations (``closings``) by member and tick."""

    refusals: DataFrame
    written: DataFrame
    closings: DataFrame

    def usable_versions(
        self, db: Database, backlog: Backlog, requesters: DataFrame
    ) -> DataFrame:
        """Return active versions, stored or written, each valid for ticks ``[since, until)``.

        Versions whose member is not in ``requesters`` may be omitted.
        """
        expiry_tick = backlog.first_tick_after("end_date")
        stored = timeline.read_initial_state(db, "passes").filter(
            F.col("is_active") & (expiry_tick > 1)
        )
        versions = union_all([stored, self.written])

        # Order by descending tick so that looking up the previous event returns the next in time.
        versions = versions.withColumn("back", -F.col("tick") - 1)
        versions = with_running_values(
            versions, "pass_id", ["back"], previous={"rewritten": F.col("tick")}
        )
        deactivations = self.closings.withColumns(
            {"back": -F.col("tick"), "closed": F.col("tick")}
        )
        versions, _ = prefilter_by_keys(
            versions.filter("is_active"), requesters, "member_id"
        )
        versions = as_of_join(
            materialize(versions), deactivations, "member_id", ["back"], "closed"
        )
        return versions.select(
            *PASSES.columns,
            F.concat_ws("@", "pass_id", "tick").alias("quota_id"),
            F.col("tick").alias("since"),
            F.least("rewritten", "closed", expiry_tick).alias("until"),
        ).filter("since < until")

    def writes(self, db: Database, admitted: DataFrame, as_of: datetime) -> list[Write]:
        """Build writes from each pass's latest version, charging the check-ins ``admitted`` on it.

        Inactive passes with no new version cannot change, so they bypass the joins.
        """
        candidates, unmatched = prefilter_by_keys(
            db.table("passes"), self.written, "pass_id"
        )
        is_inactive = is_true(~F.col("is_active"))
        updatable = candidates.union(unmatched.filter(~is_inactive)).withColumn(
            "old", row_image()
        )
        latest = latest_per_key(self.written, "pass_id", ["tick"]).withColumnRenamed(
            "tick", "since"
        )
        latest = materialize(latest)
        latest_deactivations = self.closings.groupBy("member_id").agg(
            F.max("tick").alias("tick")
        )
        after_last_write = F.col("tick") > F.zeroifnull("since")
        passes = lookup(
            upsert_pass_rows(updatable, latest), latest_deactivations, "member_id"
        )
        charges = lookup(admitted, latest.select("pass_id", "since"), "pass_id").filter(
            after_last_write
        )
        passes = consume_uses(
            update_where(passes, after_last_write, DEACTIVATION_VALUES), charges
        )
        updated = materialize(
            deactivate_expired(passes, as_of.date()).select(*PASSES.columns, "old")
        )
        unchanged = unmatched.filter(is_inactive).withColumn("old", row_image())
        return build_pass_writes(db, updated.unionByName(unchanged), as_of)


def replay_passes(
    db: Database, backlog: Backlog, members: MemberStage, rules: PassRules
) -> PassTimeline:
    changes = backlog.rows_of(PASS_KINDS, "changed_at", *PASSES.columns)
    is_insert = F.col("kind") == "pass_insert"
    last_id = timeline.last_call_id(db, PASSES, changes.filter(is_insert))
    flagged = timeline.flag_existing(
        changes, members.states, "member_id", "known_member"
    )
    flagged = flag_matches(flagged, db.table("pass_types"), "type_id", "known_type")
    violations, purchases = run_in_parallel(
        db.spark,
        partial(
            materialize, timeline.first_violations(flagged, pass_statement_error())
        ),
        partial(_process_purchases, db, backlog, members, rules, last_id),
    )
    purchased = purchases.filter(is_accepted()).withColumn("uses", F.lit(0))

    changes = timeline.exclude_rejected(changes, violations).withColumn(
        "updated", ~is_insert
    )
    initial_versions = union_all(
        [
            timeline.read_initial_state(db, "passes"),
            purchased,
            changes.filter(is_insert),
        ]
    )
    applied = timeline.flag_existing(
        changes, initial_versions, "pass_id", "present"
    ).filter("present")
    applied = recompute_state(applied, "updated", as_date("changed_at"))
    written = union_all(
        [purchased, latest_per_key(applied, ["pass_id", "tick"], ["change_id"])]
    )
    deactivations = union_all(
        [purchased, changes.filter(is_insert), members.departures]
    )
    return PassTimeline(
        violations.union(purchases.filter(~is_accepted()).select("tick", "status")),
        *run_in_parallel(
            db.spark,
            partial(materialize, written.select(*PASSES.columns, "tick")),
            partial(materialize, deactivations.select("member_id", "tick").distinct()),
        ),
    )


def _process_purchases(
    db: Database, backlog: Backlog, members: MemberStage, rules: PassRules, last_id: int
) -> DataFrame:
    calls = backlog.calls_of(
        "activate_pass", "member_id", "type_id", "start_date", "end_date"
    )
    calls = as_of_join(calls, members.states, "member_id", ["tick"], "is_active")
    calls = calls.withColumn("member_is_active", is_true("is_active"))
    validated = with_purchase_status(calls, db.table("pass_types"), rules)
    return assign_ids(
        validated, "pass_id", ["tick"], after=last_id, where=is_accepted()
    )
