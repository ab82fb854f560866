"""A single timeline of desk calls and write statements, and helpers shared by the replay stages.

Every call and every statement is an *event* with a ``tick``: its 1-based sequence number in
chronological order. Stored rows have tick 0.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.dates import as_date
from turnstile.functions.logic import is_true
from turnstile.operators.joins import lookup
from turnstile.operators.ordering import assign_ids
from turnstile.operators.parallel import run_in_parallel
from turnstile.operators.rows import union_all
from turnstile.operators.sieves import prefilter_by_keys
from turnstile.schema import Table
from turnstile.sources.database import Database
from turnstile.sources.scratch import materialize
from turnstile.sources.writes import Write

STORED_TICK = 0
MAX_TICK = 2**62

# Statements supply their own ids. Calls assign new member and pass ids from this value to avoid
# colliding with ids supplied by later statements.
FIRST_CALL_ID = 10**15

_EVENT_COLUMNS = ("feed", "event_id", "kind", "happened_at", "row_count")
_CALL_TO_EVENT_COLUMNS = {"request_id": "event_id", "requested_at": "happened_at"}


@dataclass(frozen=True)
class Backlog:
    """The pending ``events``, with their ``calls`` and statement ``rows`` tagged by tick.

    ``days`` holds the first tick and the last event timestamp of each calendar day with events.
    """

    events: DataFrame
    calls: DataFrame
    rows: DataFrame
    days: list[tuple[int, datetime]]

    @classmethod
    def of(cls, calls: DataFrame, changes: DataFrame) -> "Backlog":
        """Deduplicate both feeds and merge them in chronological order.

        Calls sort first on timestamp ties, and a statement with mixed kinds is split by kind.
        Calls known to be unique carry their arguments through tick assignment to avoid a join.
        """
        spark = calls.sparkSession
        call_columns = calls.columns
        (calls_to_dedupe, unique_calls), (changes_to_dedupe, unique_changes) = (
            run_in_parallel(
                spark,
                partial(_split_possible_duplicates, calls, "request_id"),
                partial(_split_possible_duplicates, changes, "change_id"),
            )
        )
        unordered = [
            _call_events(unique_calls).withColumn("has_arguments", F.lit(True)),
            _call_events(calls_to_dedupe).select(*_EVENT_COLUMNS).distinct(),
            _statement_events(changes_to_dedupe, unique_changes),
        ]
        order = ["happened_at", "feed", "event_id", "kind"]
        events = assign_ids(union_all(unordered), "tick", order, after=STORED_TICK)

        def attach_ticks(feed_rows: DataFrame, feed: str, key: str) -> DataFrame:
            feed_events = events.filter(
                (F.col("feed") == feed) & F.isnull("has_arguments")
            )
            ticks = feed_events.select(F.col("event_id").alias(key), "kind", "tick")
            return materialize(lookup(feed_rows, ticks, [key, "kind"], "inner"))

        by_day = events.groupBy(as_date("happened_at")).agg(
            F.min("tick"), F.max("happened_at")
        )
        calls, changes, days = run_in_parallel(
            spark,
            partial(
                attach_ticks, calls_to_dedupe.distinct(), "desk_requests", "request_id"
            ),
            partial(
                attach_ticks,
                changes_to_dedupe.distinct().union(unique_changes),
                "row_changes",
                "statement_id",
            ),
            by_day.collect,
        )
        call_projection = (
            F.col(_CALL_TO_EVENT_COLUMNS.get(name, name)).alias(name)
            for name in call_columns
        )
        calls = calls.unionByName(
            events.filter("has_arguments").select(*call_projection, "tick")
        )
        days = sorted((tick, last_event_at) for _, tick, last_event_at in days)
        return cls(events.select(*_EVENT_COLUMNS, "tick"), calls, changes, days)

    def first_tick_after(self, date_col: str) -> Column:
        """Return the first tick on a day after ``date_col``, or ``MAX_TICK`` if there is none."""
        dates = F.lit([last_event_at.date() for _, last_event_at in self.days]).cast(
            "array<date>"
        )
        ticks = F.lit([*(tick for tick, _ in self.days), MAX_TICK])
        return F.get(
            ticks, F.size(F.filter(dates, lambda date: date <= F.col(date_col)))
        )

    def calls_of(self, kind: str, *columns: str) -> DataFrame:
        return self.calls.filter(F.col("kind") == kind).select(
            "tick", "request_id", *columns
        )

    def rows_of(self, kinds: tuple[str, ...], *columns: str) -> DataFrame:
        matching = self.rows.filter(F.col("kind").isin(*kinds))
        return matching.select("tick", "change_id", "kind", *columns)


@dataclass(frozen=True)
class StageResult:
    """The output of one stage: the ``tick`` and ``status`` of rejected events, and its writes."""

    refusals: DataFrame
    writes: list[Write]


def read_initial_state(db: Database, table: str) -> DataFrame:
    return db.table(table).withColumn("tick", F.lit(STORED_TICK).cast("bigint"))


def last_call_id(db: Database, table: Table, inserts: DataFrame) -> int:
    """Return the high-water mark above which calls assign ids to new rows."""
    max_id = F.greatest(
        F.max(table.key), F.lit(max(db.highest_id(table), FIRST_CALL_ID - 1))
    )
    return inserts.agg(max_id).first()[0]


def flag_existing(
    rows: DataFrame, versions: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: whether ``versions`` contains the row's ``key`` at or before its tick."""
    candidates, _ = prefilter_by_keys(versions.select(key, "tick"), rows, key)
    first_ticks = candidates.groupBy(key).agg(F.min("tick").alias(flag_col))
    return lookup(rows, first_ticks, key).withColumn(
        flag_col, is_true(F.col(flag_col) <= F.col("tick"))
    )


def first_violations(changes: DataFrame, error_code: Column) -> DataFrame:
    """Return one rejection per invalid statement, with the error code of its first invalid row."""
    invalid = changes.filter(error_code.isNotNull())
    return invalid.groupBy("tick").agg(
        F.min_by(error_code, "change_id").alias("status")
    )


def exclude_rejected(rows: DataFrame, rejections: DataFrame) -> DataFrame:
    return lookup(rows, rejections.select("tick"), "tick", "left_anti")


def action() -> Column:
    """Return a statement row's operation: insert, update or delete."""
    return F.substring_index("kind", "_", -1).alias("action")


def select_rejections(check_results: DataFrame) -> DataFrame:
    return check_results.select("tick", "status").dropna().distinct()


def _split_possible_duplicates(
    feed: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split the feed into rows with a null or possibly duplicated ``key``, and unique rows."""
    duplicate_keys = feed.groupBy(key).count().filter("count > 1")
    possible_duplicates, unique_rows = prefilter_by_keys(
        feed.dropna(subset=key), duplicate_keys, key
    )
    return possible_duplicates.union(feed.filter(F.isnull(key))), unique_rows


def _call_events(calls: DataFrame) -> DataFrame:
    constants = {"feed": F.lit("desk_requests"), "row_count": F.lit(1).cast("bigint")}
    return calls.withColumnsRenamed(_CALL_TO_EVENT_COLUMNS).withColumns(constants)


def _statement_events(
    possible_duplicates: DataFrame, unique_rows: DataFrame
) -> DataFrame:
    earliest = F.min("changed_at").alias("changed_at")
    changes = possible_duplicates.groupBy("statement_id", "kind", "change_id").agg(
        earliest
    )
    changes = changes.union(unique_rows.select(*changes.columns)).withColumn(
        "feed", F.lit("row_changes")
    )
    statements = changes.groupBy("feed", "statement_id", "kind")
    return statements.agg(earliest, F.count("change_id")).toDF(*_EVENT_COLUMNS)
