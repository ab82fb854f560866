"""Replay read-only lookups against point-in-time member state."""

from pyspark.sql import functions as F

from turnstile.functions.text import identity_keys
from turnstile.operators.joins import lookup
from turnstile.operators.ordering import with_running_values
from turnstile.operators.rows import union_all
from turnstile.plans.backlog.members import MemberStage
from turnstile.plans.backlog.timeline import Backlog, StageResult
from turnstile.schema import PEOPLE
from turnstile.sources.scratch import materialize


def replay_lookups(backlog: Backlog, members: MemberStage) -> StageResult:
    """Reject a lookup as NOT_FOUND if the running count of members with its national id is 0."""
    truncated_id = F.substring("national_id", 1, PEOPLE.field("national_id").width)
    calls = backlog.calls_of("lookup", "national_id").withColumn(
        "national_id", truncated_id
    )
    requests = calls.select(identity_keys()["id_key"].alias("id_key"), "tick")

    id_history = with_running_values(
        members.national_ids, "member_id", ["tick"], previous={"was": F.col("id_key")}
    )
    increment = F.struct("id_key", F.lit(1).alias("step"))
    decrement = F.struct(F.col("was").alias("id_key"), F.lit(-1).alias("step"))
    deltas = id_history.select("tick", F.inline(F.array(increment, decrement)))
    matched_deltas = lookup(
        deltas, requests.select("id_key").distinct(), "id_key", "left_semi"
    )
    net_deltas = matched_deltas.groupBy("id_key", "tick").agg(
        F.sum("step").alias("step")
    )

    events = materialize(union_all([net_deltas, requests.dropna()]))
    running_counts = with_running_values(
        events, "id_key", ["tick"], totals={"holders": F.zeroifnull("step")}
    )
    misses = [
        running_counts.filter("step IS NULL AND holders = 0"),
        requests.filter(F.isnull("id_key")),
    ]
    rejections = union_all(misses).select("tick", F.lit("NOT_FOUND").alias("status"))
    return StageResult(materialize(rejections), writes=[])
