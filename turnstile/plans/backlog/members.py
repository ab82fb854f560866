"""First replay stage: sign-ups and member statements, which depend only on each other."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.changes.members import (
    MEMBER_CHANGE_COLUMNS,
    upsert_member_rows,
    find_deactivations,
)
from turnstile.desk import registration
from turnstile.functions.logic import any_null, first_match
from turnstile.functions.text import identity_keys
from turnstile.operators.joins import lookup
from turnstile.operators.rows import latest_per_key, union_all
from turnstile.operators.sieves import prefilter_by_keys
from turnstile.operators.uniqueness import check_unique_constraints, unique_keys
from turnstile.plans.backlog import timeline
from turnstile.plans.backlog.timeline import Backlog, StageResult, exclude_rejected
from turnstile.relations import members_with_people
from turnstile.schema import MEMBERS
from turnstile.sources.database import Database
from turnstile.sources.feeds import MEMBER_KINDS
from turnstile.sources.scratch import materialize
from turnstile.sources.writes import Append, Replace


@dataclass(frozen=True)
class MemberStage(StageResult):
    """Stage result with the member history that later stages need, keyed by member and tick.

    ``states`` holds ``is_active`` and ``national_ids`` holds ``id_key``, as written at each tick.
    ``departures`` holds the ticks at which members are deactivated and lose their passes.
    """

    states: DataFrame
    national_ids: DataFrame
    departures: DataFrame


def replay_members(db: Database, backlog: Backlog) -> MemberStage:
    fields = ("national_id", "last_name", "first_name", "email")
    requests = registration.normalize_sign_ups(
        backlog.calls_of("register", "requested_at", *fields)
    )
    changes = backlog.rows_of(
        MEMBER_KINDS, "changed_at", "member_id", *MEMBER_CHANGE_COLUMNS
    )
    last_id = timeline.last_call_id(
        db, MEMBERS, changes.filter(F.col("kind") == "member_insert")
    )
    stored = members_with_people(db, "left")
    stored = materialize(
        stored.select("member_id", "national_id", "email", "is_active")
    )
    rejections, sign_ups, changes = _resolve_member_events(
        db, stored, requests, changes, last_id
    )

    stored = stored.withColumn("tick", F.lit(timeline.STORED_TICK).cast("bigint"))
    sign_up_states = sign_ups.select(
        "member_id", "tick", "national_id", F.lit(True).alias("is_active")
    )
    states = changes.select(*sign_up_states.columns, "change_id")
    written_states = latest_per_key(states, ["member_id", "tick"], ["change_id"]).drop(
        "change_id"
    )
    initial_states = stored.select(*sign_up_states.columns).union(sign_up_states)
    initial_flags = initial_states.select(
        "member_id", F.col("is_active").alias("at_first")
    )
    written_states = materialize(written_states)
    versions = initial_states.union(written_states).withColumn(
        "id_key", identity_keys()["id_key"]
    )
    flag_updates = lookup(
        written_states.drop("national_id"), initial_flags, "member_id"
    )
    members = db.table("members").unionByName(registration.build_new_members(sign_ups))
    candidates, unaffected = prefilter_by_keys(members, changes, "member_id")
    return MemberStage(
        rejections,
        writes=[
            Append("people", registration.build_new_people(sign_ups)),
            Replace(
                "members",
                unaffected.union(
                    upsert_member_rows(candidates, changes, ["tick", "change_id"])
                ),
            ),
        ],
        states=materialize(versions.select("member_id", "tick", "is_active")),
        national_ids=versions.select("member_id", "tick", "id_key"),
        departures=find_deactivations(materialize(flag_updates), "tick"),
    )


def _resolve_member_events(
    db: Database,
    stored: DataFrame,
    requests: DataFrame,
    changes: DataFrame,
    last_id: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the rejections, the accepted sign-ups with their ids, and the applied statement rows.

    A statement may reference a person or member created by an earlier sign-up, but those ids are
    assigned only after every event is validated. If any row references one, validation is repeated.
    An event depends only on earlier ones, so this converges to the result of sequential processing.
    """
    stored_people = db.table("people").select(
        "person_id", F.col("national_id").alias("on_file")
    )
    placeholders = dict.fromkeys(
        ["new_national_id", "new_holder"], F.lit(None).cast("string")
    )
    candidate_people, _ = prefilter_by_keys(stored_people, changes, "person_id")
    changes = materialize(lookup(changes, candidate_people, "person_id")).withColumns(
        placeholders
    )
    while True:
        changes = changes.withColumn(
            "national_id", F.coalesce("on_file", "new_national_id")
        )
        rejections, applied = _check_uniqueness(stored, requests, changes)
        sign_ups = exclude_rejected(requests, rejections).withColumn(
            "status", F.lit("ACCEPTED")
        )
        sign_ups = registration.with_new_ids(
            db, sign_ups.drop("email_key"), "tick", last_id
        )

        changes = changes.withColumn("assumed", F.struct(*placeholders))
        new_people = sign_ups.filter("is_new_person")
        changes = _fill_from_sign_ups(
            changes, new_people, "person_id", "new_national_id", F.col("national_id")
        )
        changes = materialize(
            _fill_from_sign_ups(
                changes, sign_ups, "member_id", "new_holder", _sign_up_holder()
            )
        )
        if changes.filter(F.col("assumed") != F.struct(*placeholders)).isEmpty():
            return (
                rejections,
                sign_ups,
                materialize(changes.join(applied, "change_id", "left_semi")),
            )


def _fill_from_sign_ups(
    changes: DataFrame, sign_ups: DataFrame, key: str, output_col: str, value: Column
) -> DataFrame:
    """Set ``output_col`` to ``value`` from the earlier sign-up, if any, that created the row's ``key``."""
    sign_up_values = sign_ups.select(
        key, F.struct("tick", value.alias("value")).alias("made")
    )
    earlier_value = F.when(F.col("made.tick") < F.col("tick"), F.col("made.value"))
    return (
        lookup(changes, sign_up_values, key)
        .withColumn(output_col, earlier_value)
        .drop("made")
    )


def _sign_up_holder() -> Column:
    return F.concat(F.lit("call "), F.col("request_id").cast("string"))


def _check_uniqueness(
    stored: DataFrame, requests: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    error_code = first_match(
        MISSING_FIELD=any_null(["member_id", *MEMBER_CHANGE_COLUMNS]),
        UNKNOWN_PERSON=F.isnull("national_id"),
    )
    incomplete = requests.filter("incomplete").select(
        "tick", F.lit("MISSING_FIELD").alias("status")
    )
    violations = timeline.first_violations(changes, error_code)

    identity = identity_keys()
    member_id = F.col("member_id").cast("string")
    keys = unique_keys(
        DUPLICATE_NATIONAL_ID=identity["id_key"], DUPLICATE_EMAIL=identity["email_key"]
    ).alias("keys")
    holder = F.coalesce("new_holder", member_id).alias("holder")
    valid_changes = exclude_rejected(changes, violations).select(
        "tick", "change_id", timeline.action(), holder, keys
    )
    sign_ups = requests.filter("NOT incomplete").select(
        "tick", F.lit("insert").alias("action"), _sign_up_holder().alias("holder"), keys
    )
    stored = stored.select(member_id.alias("holder"), keys)
    check_results = check_unique_constraints(
        union_all([valid_changes, sign_ups]), stored
    )
    rejections = union_all(
        [incomplete, violations, timeline.select_rejections(check_results)]
    )
    return materialize(rejections), check_results.filter("applied")
