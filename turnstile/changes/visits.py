"""Apply visit inserts from the change feed to the visits table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.logic import first_match
from turnstile.functions.visits import PASS_DAY_COLUMNS, pass_day_key
from turnstile.operators.claims import flag_lost_claims, grant_claims
from turnstile.operators.joins import flag_matches, lookup
from turnstile.operators.ordering import assign_ids
from turnstile.relations import flag_existing_visits
from turnstile.schema import VISITS
from turnstile.sources.database import Database, FolderPath
from turnstile.sources.feeds import visit_inserts
from turnstile.sources.ledger import HANDLED_CHANGES
from turnstile.sources.scratch import materialize
from turnstile.sources.writes import Append

STATEMENT_OUTCOMES_TABLE = "visit_statement_outcomes"
REJECTED_TABLE = "rejected_visit_changes"


def insert_visit_statements(
    spark: SparkSession, data_dir: FolderPath, *, out_dir: FolderPath | None = None
) -> DataFrame:
    """Apply pending visit insert statements in order, each one atomically.

    A statement is rejected if any row is invalid or it would give a pass two visits on one day.
    Rejected statements do not block later ones. Returns the outcome of every statement.
    """
    db = Database(spark, data_dir, out_dir)
    pending = materialize(
        HANDLED_CHANGES.pending(db, visit_inserts(db.table("row_changes")))
    )
    outcomes = materialize(
        _resolve_statement_outcomes(materialize(_with_validation_flags(db, pending)))
    )
    validated = lookup(
        pending, outcomes.select("statement_id", "status"), "statement_id"
    )
    is_committed = F.col("status") == "COMMITTED"
    order = ["statement_id", "change_id"]
    visits = assign_ids(
        validated.filter(is_committed), "visit_id", order, after=db.highest_id(VISITS)
    )
    db.publish(
        Append("visits", visits.select(*VISITS.columns)),
        Append(
            REJECTED_TABLE,
            validated.filter(~is_committed).withColumnRenamed("status", "reason"),
        ),
        Append(STATEMENT_OUTCOMES_TABLE, outcomes),
        HANDLED_CHANGES.record(pending),
    )
    return db.table(STATEMENT_OUTCOMES_TABLE)


def is_invalid_visit() -> Column:
    """Return whether a visit has no entry time or references an unknown member or pass."""
    has_unknown_pass = F.isnotnull("pass_id") & ~F.col("known_pass")
    return F.isnull("entered_at") | ~F.col("known_member") | has_unknown_pass


def build_pass_day_claims(df: DataFrame, statement_col: str) -> DataFrame:
    """Build one claim per statement, pass and day.

    ``hopeless`` is true if the pass-day already has a visit or is duplicated within the statement.
    """
    grouped = df.dropna(subset=PASS_DAY_COLUMNS).groupBy(
        F.col(statement_col).alias("claimant"), *PASS_DAY_COLUMNS
    )
    return grouped.agg(
        pass_day_key().alias("key"),
        F.min("change_id").alias("change_id"),
        (F.bool_or("taken") | (F.count("*") > 1)).alias("hopeless"),
    )


def _with_validation_flags(db: Database, df: DataFrame) -> DataFrame:
    """Add the ``taken``, ``known_member`` and ``known_pass`` flags."""
    df = flag_existing_visits(df, db)
    df = flag_matches(df, db.table("members"), "member_id", "known_member")
    return flag_matches(df, db.table("passes"), "pass_id", "known_pass")


def _resolve_statement_outcomes(df: DataFrame) -> DataFrame:
    """Return one outcome per statement, resolving pass-day conflicts between valid statements."""
    statements = df.groupBy("statement_id").agg(
        F.count("*").alias("row_count"),
        F.min(F.when(is_invalid_visit(), F.col("change_id"))).alias("first_invalid"),
    )
    claims = build_pass_day_claims(df, "statement_id")
    invalid = df.filter(is_invalid_visit()).select("statement_id")
    ineligible = claims.filter("hopeless").select("claimant").union(invalid)
    conflicts = (
        flag_lost_claims(claims, grant_claims(claims, ineligible))
        .filter("hopeless OR outranked")
        .groupBy(F.col("claimant").alias("statement_id"))
        .agg(F.min("change_id").alias("first_clash"))
    )
    status = first_match(
        INVALID_ROW=F.isnotnull("first_invalid"),
        DUPLICATE_DAY=F.isnotnull("first_clash"),
        otherwise="COMMITTED",
    )
    return statements.join(conflicts, "statement_id", "left").select(
        "statement_id",
        status.alias("status"),
        "row_count",
        F.coalesce("first_invalid", "first_clash").alias("first_change_id"),
    )
