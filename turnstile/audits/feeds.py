"""Audits of the change feed before it is applied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.dates import as_date
from turnstile.functions.logic import is_true
from turnstile.functions.passes import covers_date, date_range_error
from turnstile.functions.text import match_key
from turnstile.operators.joins import lookup
from turnstile.operators.ordering import as_of_join
from turnstile.operators.rows import union_all, within_range_of
from turnstile.sources.database import Database, FolderPath
from turnstile.sources.feeds import member_changes, pass_changes, visit_inserts


def duplicate_national_ids(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return inserted members who share a national id with another stored or new member.

    Duplicates are counted per national id, which avoids a pairwise self-join.
    """
    db = Database(spark, data_dir)
    inserts = member_changes(db.table("row_changes"), ["member_insert"]).dropna(
        subset="member_id"
    )
    people = db.table("people").withColumn("key", match_key("national_id"))
    all_members = union_all([db.table("members"), inserts])
    member_keys = (
        lookup(all_members, people, "person_id", "inner")
        .select("key", "member_id")
        .distinct()
    )
    min_ids = member_keys.groupBy("key").agg(F.min("member_id").alias("lowest"))
    duplicate_keys = (
        lookup(member_keys, min_ids, "key", "inner")
        .filter(F.col("member_id") > F.col("lowest"))
        .groupBy("key", "lowest")
        .agg(F.count("*").alias("other_members"), F.min("member_id").alias("second"))
    )
    first_other_id = F.coalesce(F.nullif("lowest", "member_id"), "second").alias(
        "first_other_id"
    )
    duplicates = lookup(
        lookup(inserts, people, "person_id", "inner"), duplicate_keys, "key", "inner"
    )
    return duplicates.select(
        "change_id", "member_id", "national_id", "other_members", first_other_id
    )


def duplicate_daily_visits(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return inserted visits with the same pass and date as another stored or new visit."""
    db = Database(spark, data_dir)
    key_columns = ["pass_id", "visit_date"]
    inserts = (
        visit_inserts(db.table("row_changes"))
        .select("change_id", *key_columns)
        .dropna()
    )
    stored = db.table("visits").select(
        "pass_id", as_date("entered_at").alias("visit_date")
    )
    stored = stored.filter(
        F.isnotnull("pass_id") & within_range_of(inserts, "visit_date")
    )
    duplicate_keys = (
        union_all([inserts, stored])
        .groupBy(*key_columns)
        .agg(
            F.count_if(F.isnull("change_id")).alias("stored_visits"),
            (F.count("change_id") - 1).alias("other_new_visits"),
        )
        .filter("other_new_visits >= 0 AND stored_visits + other_new_visits > 0")
    )
    duplicates = lookup(inserts, duplicate_keys, key_columns, "inner")
    return duplicates.select(
        "change_id", *key_columns, "stored_visits", "other_new_visits"
    )


def invalid_pass_dates(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return feed passes that do not end after they start, with their statement's row count."""
    changes = pass_changes(Database(spark, data_dir).table("row_changes"))
    statement_sizes = changes.groupBy("statement_id").agg(
        F.count("*").alias("statement_rows")
    )
    invalid = changes.withColumn("reason", date_range_error()).filter(
        F.isnotnull("reason")
    )
    return lookup(invalid, statement_sizes, "statement_id", "inner").select(
        "change_id",
        "statement_id",
        "pass_id",
        "start_date",
        "end_date",
        "reason",
        "statement_rows",
    )


def pass_state_at_visit(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return the state and validity of each inserted visit's pass as of the entry time.

    Uses the feed's latest version of the pass at that time, falling back to the stored pass.
    """
    db = Database(spark, data_dir)
    feed = db.table("row_changes")
    visits = visit_inserts(feed).select("change_id", "pass_id", "entered_at").dropna()
    version = F.struct(
        F.col("change_id").alias("version_change_id"),
        F.col("member_id").alias("owner_id"),
        "start_date",
        "end_date",
        "is_active",
    )
    versions = (
        pass_changes(feed)
        .dropna(subset="pass_id")
        .groupBy("pass_id", F.col("changed_at").alias("entered_at"))
        .agg(F.max_by(version, "change_id").alias("written"))
    )
    stored = db.table("passes").withColumn("change_id", F.lit(None).cast("bigint"))
    matched = as_of_join(visits, versions, "pass_id", ["entered_at"], "written")
    effective_versions = (
        lookup(matched, stored.select("pass_id", version.alias("stored")), "pass_id")
        .withColumn("version", F.coalesce("written", "stored"))
        .select(*visits.columns, "version.*")
    )
    was_valid = is_true(F.col("is_active") & covers_date(as_date("entered_at")))
    return effective_versions.withColumn("was_valid", was_valid).drop("start_date")
