"""Audits of passes against each other and against the visits recorded on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.dates import as_date
from turnstile.functions.logic import first_match
from turnstile.functions.passes import covers_date
from turnstile.operators.intervals import overlapping_pairs
from turnstile.operators.joins import lookup
from turnstile.operators.ordering import with_running_values
from turnstile.sources.database import Database, FolderPath


def pass_usage_mismatches(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return passes whose usage counter is inconsistent with their cap or their visit count."""
    db = Database(spark, data_dir)
    counts = (
        db.table("visits").groupBy("pass_id").agg(F.count("*").alias("visit_count"))
    )
    passes = (
        db.table("passes").join(counts, "pass_id", "left").fillna({"visit_count": 0})
    )
    is_capped = F.isnotnull("max_uses")
    uses = F.col("uses")
    visit_count = F.col("visit_count")
    finding = first_match(
        USES_ON_UNLIMITED=~is_capped & (uses != 0),
        OVER_CAP=F.greatest(uses, visit_count) > F.col("max_uses"),
        UNDERCOUNTED=is_capped & (uses < visit_count),
        OVERCOUNTED=is_capped & (uses > visit_count),
    )
    usage = passes.select("pass_id", "member_id", "max_uses", "uses", "visit_count")
    return usage.withColumn("finding", finding).filter(F.isnotnull("finding"))


def overlapping_active_passes(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return pairs of a member's active passes whose dates overlap; only one should be active."""
    active = Database(spark, data_dir).table("passes").filter("is_active")
    start = F.unix_date("start_date")
    end = F.unix_date("end_date")
    return overlapping_pairs(
        active, "member_id", "pass_id", start=start, end=end, cell=32
    ).select(
        "pass_id",
        "other_pass_id",
        "member_id",
        F.date_from_unix_date("shared_from").alias("overlap_start"),
        F.date_from_unix_date("shared_to").alias("overlap_end"),
        (F.col("shared_to") - F.col("shared_from") + 1).alias("overlap_days"),
    )


def visit_pass_violations(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return stored visits that check-in should have rejected, with their per-pass use number."""
    db = Database(spark, data_dir)
    visit_date = as_date("entered_at")
    numbered_visits = with_running_values(
        db.table("visits").filter(F.isnotnull("pass_id")),
        "pass_id",
        ["entered_at", "visit_id"],
        totals={"use_number": F.lit(1)},
        previous={"previous_day": visit_date},
    )
    passes = db.table("passes").withColumnRenamed("member_id", "owner_id")
    finding = first_match(
        UNKNOWN_PASS=F.isnull("owner_id"),
        OTHER_MEMBER=F.col("member_id") != F.col("owner_id"),
        OUTSIDE_DATES=~covers_date(visit_date),
        OVER_CAP=F.col("use_number") > F.col("max_uses"),
        DUPLICATE_DAY=F.col("previous_day") == visit_date,
    )
    return (
        lookup(numbered_visits, passes, "pass_id")
        .select(
            "visit_id", "member_id", "pass_id", "use_number", finding.alias("finding")
        )
        .filter(F.isnotnull("finding"))
    )
