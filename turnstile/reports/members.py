"""Member rosters and lookups by national ID."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.clock import SNAPSHOT_TIME
from turnstile.functions.dates import age_years
from turnstile.functions.text import full_name, match_key
from turnstile.operators.joins import lookup
from turnstile.relations import members_with_people
from turnstile.schema import PEOPLE
from turnstile.sources.database import Database, FolderPath

_ROSTER_COLUMNS = ("member_id", "national_id", "last_name", "first_name", "email")


def members_active(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return active members with their national ID, name and email exactly as stored."""
    return (
        members_with_people(Database(spark, data_dir))
        .filter("is_active")
        .select(*_ROSTER_COLUMNS)
    )


def members_with_age(
    spark: SparkSession, data_dir: FolderPath, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return active members with their age in whole years (null if the birth date is unknown)."""
    active_members = members_with_people(Database(spark, data_dir)).filter("is_active")
    return active_members.select(
        *_ROSTER_COLUMNS, age_years("birth_date", as_of.date()).alias("age")
    )


def member_lookup(
    spark: SparkSession, data_dir: FolderPath, *, national_ids: DataFrame | None = None
) -> DataFrame:
    """Return the name, email and status label of members with the requested national IDs.

    ``national_ids`` must have a ``national_id`` column. It defaults to the front-desk lookup
    requests.
    """
    return _find_members(Database(spark, data_dir), national_ids).select(
        "member_id",
        "national_id",
        full_name().alias("member_name"),
        "email",
        F.when(F.col("is_active"), "Activo").otherwise("Inactivo").alias("status"),
    )


def member_lookup_detail(
    spark: SparkSession, data_dir: FolderPath, *, national_ids: DataFrame | None = None
) -> DataFrame:
    """Look up members as in ``member_lookup``, with their active flag, sign-up time and notes."""
    return _find_members(Database(spark, data_dir), national_ids).select(
        "member_id",
        "last_name",
        "first_name",
        "national_id",
        "is_active",
        "created_at",
        "notes",
    )


def _find_members(db: Database, national_ids: DataFrame | None) -> DataFrame:
    """Find members by national ID, truncating IDs to the column width and deduplicating them."""
    if national_ids is None:
        national_ids = db.table("desk_requests").filter(F.col("kind") == "lookup")
    truncated_id = F.substring("national_id", 1, PEOPLE.field("national_id").width)
    lookup_keys = national_ids.select(
        match_key(truncated_id).alias("id_key")
    ).distinct()
    people = db.table("people").withColumn("id_key", match_key("national_id"))
    matched_people = lookup(people, lookup_keys, "id_key", "left_semi")
    return db.table("members").join(matched_people, "person_id")
