"""Streaming jobs for check-in admission and burst detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.desk.admission import Policy, decide_check_ins
from turnstile.desk.check_in import (
    REQUEST_ORDER,
    OUTCOMES_TABLE,
    build_check_in_outcomes,
)
from turnstile.functions.dates import (
    as_date,
    seconds_to_interval,
    epoch_seconds,
    from_epoch_seconds,
)
from turnstile.functions.logic import is_accepted
from turnstile.functions.passes import PassRules
from turnstile.lifecycle.rules import consume_uses
from turnstile.operators.intervals import merge_intervals, points_in_intervals
from turnstile.operators.joins import lookup
from turnstile.operators.rows import upsert_rows
from turnstile.schema import DESK_REQUESTS, PASSES, VISITS
from turnstile.sources.database import Database, FolderPath
from turnstile.sources.feeds import check_in_requests
from turnstile.sources.ledger import HANDLED_CALLS, Ledger
from turnstile.sources.scratch import materialize
from turnstile.sources.writes import Append, Upsert, Write
from turnstile.streaming.runner import Pace, read_stream, run_stream

ALERTS = "burst_alerts"
ATTEMPT_RUNS = "attempt_runs"
COUNTED_ATTEMPTS = Ledger("counted_attempts", "request_id")

_RUN_KEY_COLUMNS = ["member_id", "burst_start"]
_OUTCOME_SCHEMA = (
    "request_id bigint, member_id bigint, entered_at timestamp_ntz, pass_id bigint, "
    "status string, uses_after int, visit_id bigint"
)
_BURST_SCHEMA = "member_id bigint, burst_start timestamp_ntz, burst_end timestamp_ntz, attempts bigint"


def stream_check_in_by_member(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    out_dir: FolderPath | None = None,
    pace: Pace = Pace(),
    rules: PassRules = PassRules(),
) -> DataFrame:
    """Stream check-ins, rejecting a daily pass if its member has already entered that day."""
    return stream_check_in(
        Database(spark, data_dir, out_dir), Policy.BY_MEMBER, pace, rules
    )


def stream_check_in_by_pass(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    out_dir: FolderPath | None = None,
    pace: Pace = Pace(),
    rules: PassRules = PassRules(),
) -> DataFrame:
    """Stream check-ins, accepting each pass at most once per day."""
    return stream_check_in(
        Database(spark, data_dir, out_dir), Policy.BY_PASS, pace, rules
    )


def stream_check_in(
    db: Database, policy: Policy, pace: Pace = Pace(), rules: PassRules = PassRules()
) -> DataFrame:
    """Process check-in requests as they arrive, including backdated ones, and return all outcomes.

    Each micro-batch is evaluated against the passes and visits committed by earlier batches, so
    consumed uses and visit dates carry over.
    """

    def process_batch(requests: DataFrame) -> list[Write]:
        pending = materialize(HANDLED_CALLS.pending(db, check_in_requests(requests)))
        passes = db.table("passes")
        decisions = decide_check_ins(db, pending, policy, rules, REQUEST_ORDER)
        outcomes = build_check_in_outcomes(db, decisions, REQUEST_ORDER)
        visits = outcomes.filter(is_accepted()).select(*VISITS.columns)
        updated_passes = consume_uses(
            passes.filter(F.isnotnull("max_uses")), visits
        ).filter("new_visits > 0")
        return [
            Append("visits", visits),
            Upsert("passes", updated_passes.select(*PASSES.columns), ["pass_id"]),
            Append(OUTCOMES_TABLE, outcomes),
            HANDLED_CALLS.record(outcomes),
        ]

    run_stream(
        db, "check_in", read_stream(db, DESK_REQUESTS, pace), process_batch, pace
    )
    return db.table(OUTCOMES_TABLE, or_empty=_OUTCOME_SCHEMA).select(
        "request_id",
        "member_id",
        as_date("entered_at").alias("visit_date"),
        "pass_id",
        "status",
        "uses_after",
    )


def stream_check_in_bursts(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    out_dir: FolderPath | None = None,
    pace: Pace = Pace(),
    max_gap_seconds: int = 60,
    min_attempts: int = 3,
) -> DataFrame:
    """Detect bursts of check-in attempts per member and return the updated alerts table.

    A burst is ``min_attempts`` or more requests, each within ``max_gap_seconds`` of the previous
    one, and suggests a shared card or a faulty reader. Shorter runs are also stored because a late
    request can extend or merge them. A batch merges and writes only the runs within
    ``max_gap_seconds`` of its requests.
    """
    db = Database(spark, data_dir, out_dir)

    def process_batch(requests: DataFrame) -> list[Write]:
        attempts = check_in_requests(requests).select(
            "request_id", "member_id", "requested_at"
        )
        new_attempts = materialize(COUNTED_ATTEMPTS.pending(db, attempts.dropna()))

        # Requests in the same max_gap_seconds bucket always belong to the same run, so
        # pre-aggregate to reduce a hot key to one row per bucket before sorting.
        time_bucket = F.floor(epoch_seconds("requested_at") / max_gap_seconds)
        partial_runs = new_attempts.groupBy("member_id", time_bucket).agg(
            F.min("requested_at").alias("burst_start"),
            F.max("requested_at").alias("burst_end"),
            F.count("*").alias("attempts"),
        )
        partial_runs = partial_runs.select(*_RUN_KEY_COLUMNS, "burst_end", "attempts")
        affected_runs = db.table(ATTEMPT_RUNS, or_empty=_BURST_SCHEMA)
        if db.has(ATTEMPT_RUNS):
            affected_runs = materialize(
                _filter_runs_within_gap(affected_runs, partial_runs, max_gap_seconds)
            )
        merged = merge_intervals(
            affected_runs.union(partial_runs),
            "member_id",
            start="burst_start",
            end="burst_end",
            weight="attempts",
            reach=seconds_to_interval(F.lit(max_gap_seconds)),
        )

        # A run merged into an earlier one is kept as a tombstone with zero attempts.
        runs = materialize(merged.select(*partial_runs.columns))
        changed_runs = upsert_rows(
            affected_runs.withColumn("attempts", F.lit(0)), runs, _RUN_KEY_COLUMNS
        )
        is_burst = F.col("attempts") >= min_attempts
        alerted_members = runs.filter(is_burst).select("member_id").distinct()
        alerts = lookup(
            db.table(ALERTS, or_empty=_BURST_SCHEMA),
            alerted_members,
            "member_id",
            "left_semi",
        )
        return [
            Upsert(ATTEMPT_RUNS, changed_runs, _RUN_KEY_COLUMNS),
            Upsert(
                ALERTS,
                upsert_rows(alerts, changed_runs, _RUN_KEY_COLUMNS).filter(is_burst),
                ["member_id"],
            ),
            COUNTED_ATTEMPTS.record(new_attempts),
        ]

    run_stream(db, "bursts", read_stream(db, DESK_REQUESTS, pace), process_batch, pace)
    return db.table(ALERTS, or_empty=_BURST_SCHEMA)


def _filter_runs_within_gap(
    runs: DataFrame, partial_runs: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return runs within ``gap_seconds`` of an endpoint of a partial run for the same member."""
    start = epoch_seconds("burst_start")
    end = epoch_seconds("burst_end")
    endpoints = partial_runs.select(
        "member_id", F.explode(F.array(start, end)).alias("second")
    )
    earliest = F.lit(endpoints.agg(F.min("second")).first()[0]).cast("bigint")
    recent_runs = runs.filter(
        F.col("burst_end") >= from_epoch_seconds(earliest - gap_seconds)
    )
    matched_runs = points_in_intervals(
        endpoints,
        recent_runs.filter(F.col("attempts") > 0),
        "member_id",
        at=F.col("second"),
        start=start - gap_seconds,
        end=end + gap_seconds,
        cell=4 * gap_seconds,
    )
    return matched_runs.select(*runs.columns).distinct()
