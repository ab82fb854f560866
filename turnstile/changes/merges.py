"""Deduplicate members by merging accounts that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.logic import is_true
from turnstile.functions.text import is_active_booking, match_key
from turnstile.operators.joins import lookup
from turnstile.operators.rows import union_all, update_from
from turnstile.relations import members_with_people
from turnstile.schema import ENROLLMENTS
from turnstile.sources.database import Database, FolderPath
from turnstile.sources.scratch import materialize
from turnstile.sources.writes import Append, Replace, ReplaceWithDeletes

MERGED_MEMBERS_TABLE = "merged_members"
DROPPED_ENROLLMENTS_TABLE = "dropped_enrollments"


def merge_duplicate_members(
    spark: SparkSession, data_dir: FolderPath, *, out_dir: FolderPath | None = None
) -> DataFrame:
    """Merge members sharing a national id into the lowest member id, reassigning passes and visits.

    The surviving member is active if any in the group was, and keeps one enrollment per session,
    preferring active bookings and then the lowest id. Members without a national id are never
    merged. Removed members and enrollments are archived in separate tables.

    Returns every original member with their ``kept_id``, counts of the rows that now reference
    them, and the number of their enrollments that were dropped.
    """
    db = Database(spark, data_dir, out_dir)
    members = db.table("members")
    duplicates = materialize(_find_duplicate_members(db))
    id_mapping = duplicates.filter("member_id != kept_id").drop("any_active")
    dropped = materialize(
        _find_duplicate_enrollments(db.table("enrollments"), duplicates)
    )
    remaining = db.table("enrollments").join(dropped, "enrollment_id", "left_anti")
    updated_members = update_from(
        members, duplicates, "member_id", {"is_active": F.col("any_active")}
    )

    def remap_member_ids(df: DataFrame) -> DataFrame:
        return update_from(df, id_mapping, "member_id", {"member_id": F.col("kept_id")})

    if not id_mapping.isEmpty() or not db.has(MERGED_MEMBERS_TABLE):
        db.publish(
            ReplaceWithDeletes(
                "members", updated_members.join(id_mapping, "member_id", "left_anti")
            ),
            Replace("passes", remap_member_ids(db.table("passes"))),
            Replace("visits", remap_member_ids(db.table("visits"))),
            ReplaceWithDeletes("enrollments", remap_member_ids(remaining)),
            Append(MERGED_MEMBERS_TABLE, members.join(id_mapping, "member_id")),
            Append(DROPPED_ENROLLMENTS_TABLE, dropped),
        )

    count_sources = {
        "pass_count": db.table("passes"),
        "visit_count": db.table("visits"),
        "enrollment_count": db.table("enrollments"),
        "dropped_enrollments": dropped,
    }
    references = union_all(
        df.select("member_id", F.lit(1).alias(name))
        for name, df in count_sources.items()
    )
    counts = references.groupBy("member_id").agg(
        *(F.count(name).alias(name) for name in count_sources)
    )
    merge_results = updated_members.join(id_mapping, "member_id", "left").select(
        "member_id",
        F.coalesce("kept_id", "member_id").alias("kept_id"),
        F.when(F.isnull("kept_id"), F.col("is_active")).alias("is_active"),
    )
    return merge_results.join(counts, "member_id", "left").fillna(
        0, list(count_sources)
    )


def _find_duplicate_members(db: Database) -> DataFrame:
    """Return members who share a national id, with their group's ``kept_id`` and ``any_active``."""
    keyed = (
        members_with_people(db)
        .withColumn("key", match_key("national_id"))
        .filter("key != ''")
    )
    groups = keyed.groupBy("key").agg(
        F.min("member_id").alias("kept_id"),
        F.bool_or("is_active").alias("any_active"),
        F.count("*").alias("size"),
    )
    duplicates = lookup(keyed, groups.filter("size > 1"), "key", "inner")
    return duplicates.select("member_id", "kept_id", "any_active")


def _find_duplicate_enrollments(
    enrollments: DataFrame, duplicate_members: DataFrame
) -> DataFrame:
    dedup_key = ["kept_id", "session_id"]
    candidates = lookup(enrollments, duplicate_members, "member_id", "inner")
    sort_key = F.struct(~is_true(is_active_booking()), "enrollment_id")
    preferred = candidates.groupBy(*dedup_key).agg(
        F.min(sort_key)["enrollment_id"].alias("best")
    )
    return (
        lookup(candidates, preferred, dedup_key)
        .filter("enrollment_id != best")
        .select(*ENROLLMENTS.columns)
    )
