"""Derived relations shared by jobs across the project."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.dates import as_date, month_label
from turnstile.functions.passes import first_pass_to_charge, remaining_uses
from turnstile.functions.text import is_active_booking, full_name, identity_keys
from turnstile.functions.visits import PASS_DAY_COLUMNS
from turnstile.operators.intervals import days_in_ranges
from turnstile.operators.joins import flag_matches, lookup
from turnstile.sources.database import Database


def members_with_people(db: Database, how: str = "inner") -> DataFrame:
    """Join members to people to add their national id and names."""
    return lookup(db.table("members"), db.table("people"), "person_id", how)


def member_names(db: Database, separator: str = " ") -> DataFrame:
    """Return ``member_id`` and ``member_name`` for every member with a matching person."""
    return members_with_people(db).select(
        "member_id", full_name(separator).alias("member_name")
    )


def flag_existing_identities(rows: DataFrame, db: Database) -> DataFrame:
    """Add ``id_taken`` and ``email_taken``: whether a stored member has the row's identity key."""
    key_sources = {"id": members_with_people(db), "email": db.table("members")}
    for kind, members in key_sources.items():
        key = f"{kind}_key"
        existing_keys = members.select(identity_keys()[key].alias(key)).distinct()
        rows = flag_matches(rows, existing_keys, key, f"{kind}_taken")
    return rows


def with_seat_counts(sessions: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Add ``enrolled`` and ``seats_left`` to the sessions, counting all the given enrollments."""
    counts = enrollments.groupBy("session_id").agg(F.count("*").alias("enrolled"))
    enrolled = F.zeroifnull("enrolled")
    return sessions.join(counts, "session_id", "left").withColumns(
        {"enrolled": enrolled, "seats_left": F.col("capacity") - enrolled}
    )


def active_session_seats(db: Database) -> DataFrame:
    """Return the active sessions with seat counts based on active bookings."""
    sessions = db.table("class_sessions").filter("is_active")
    return with_seat_counts(
        sessions, db.table("enrollments").filter(is_active_booking())
    )


def visits_on(db: Database, rows: DataFrame) -> DataFrame:
    """Return stored visits on any ``visit_date`` in ``rows``, pruning other month partitions."""
    dates = (
        rows.select(F.unix_date("visit_date"), month_label("visit_date"))
        .dropna()
        .distinct()
    )
    month_by_day = dict(dates.collect())
    visits = db.table("visits", months=month_by_day.values())
    visits = visits.withColumn("visit_date", as_date("entered_at"))
    first_day, last_day = (
        F.date_from_unix_date(F.lit(agg_fn(month_by_day, default=0)))
        for agg_fn in (min, max)
    )
    in_range = F.col("visit_date").between(first_day, last_day)
    return visits.filter(in_range & F.unix_date("visit_date").isin(list(month_by_day)))


def existing_visit_days(
    visits: DataFrame, key: str, requested_days: DataFrame
) -> DataFrame:
    """Return the distinct (``key``, ``visit_date``) pairs in ``requested_days`` that have a visit.

    When few pairs are requested, Spark pushes the semi join into the scan and shuffles few visits.
    """
    join_keys = [key, "visit_date"]
    return lookup(
        visits.select(*join_keys),
        requested_days.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
    ).distinct()


def flag_existing_visits(rows: DataFrame, db: Database) -> DataFrame:
    """Add ``taken``: whether a stored visit has the row's pass and ``visit_date``."""
    return flag_matches(
        rows,
        existing_visit_days(visits_on(db, rows), "pass_id", rows),
        PASS_DAY_COLUMNS,
        "taken",
    )


def with_covering_pass(rows: DataFrame, passes: DataFrame) -> DataFrame:
    """Add the count of the member's passes covering ``visit_date``, and the one ``chosen`` to charge.

    Passes are pre-aggregated to one per date range and selected once per member and day, which
    avoids a join explosion for members with many rows and many passes.
    """
    ranges = passes.groupBy("member_id", "start_date", "end_date").agg(
        F.count("*").alias("candidate_count"),
        first_pass_to_charge("type_id", remaining_uses().alias("remaining_uses")).alias(
            "chosen"
        ),
    )
    join_keys = ["member_id", "visit_date"]
    chosen_passes = (
        days_in_ranges(
            rows.select(*join_keys).distinct(), ranges, "member_id", "visit_date"
        )
        .groupBy(*join_keys)
        .agg(
            F.sum("candidate_count").alias("candidate_count"),
            F.min("chosen").alias("chosen"),
        )
    )
    return lookup(rows, chosen_passes, join_keys).fillna({"candidate_count": 0})
