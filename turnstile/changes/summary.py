"""Incrementally refresh the monthly attendance summary from the visit log and the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.dates import month_label, month_start
from turnstile.functions.visits import combined_visit_totals, visit_totals
from turnstile.operators.rows import distinct_months, union_all
from turnstile.schema import VISITS
from turnstile.sources.database import Database, FolderPath
from turnstile.sources.feeds import visit_inserts
from turnstile.sources.ledger import HANDLED_CHANGES, Ledger
from turnstile.sources.scratch import materialize
from turnstile.sources.writes import Replace, ReplaceMonths, Write

SUMMARY_TABLE = "monthly_attendance"

# Track what the summary includes: pending feed visits, and stored visits up to a watermark id.
FEED_VISITS_LEDGER = Ledger("summarised_feed_visits", "change_id")
LOG_WATERMARK_TABLE = "last_summarised_visit"


def refresh_monthly_attendance(
    spark: SparkSession, data_dir: FolderPath, *, out_dir: FolderPath | None = None
) -> DataFrame:
    """Refresh and return the summary of visits per member and month.

    It covers stored visits and, as ``new_visits``, those still pending in the feed. The first run
    scans the full visit log. Later runs add new feed and log rows incrementally, and recompute a
    month only if a job has since stored or rejected one of its pending visits. Other month
    partitions are neither read nor written.
    """
    db = Database(spark, data_dir, out_dir)
    if not db.has(SUMMARY_TABLE):
        initial_summary = _aggregate_monthly_visits(db.table("visits"), new=False)
        db.publish(
            Replace(SUMMARY_TABLE, initial_summary, month_of="month_start"),
            _build_log_watermark_write(db),
        )

    feed = visit_inserts(db.table("row_changes")).select(
        "change_id", "member_id", "entered_at"
    )
    feed_delta = materialize(
        FEED_VISITS_LEDGER.pending(db, HANDLED_CHANGES.pending(db, feed.dropna()))
    )
    pending, stale_months = feed_delta, []
    if db.has(FEED_VISITS_LEDGER.table):
        already_counted = db.table(FEED_VISITS_LEDGER.table)
        pending = feed_delta.unionByName(HANDLED_CHANGES.pending(db, already_counted))
        stale_months = distinct_months(
            already_counted.join(pending, "change_id", "left_anti"), "entered_at"
        )

    log_delta = db.table("visits").filter(
        F.col("visit_id") > db.table(LOG_WATERMARK_TABLE).first().visit_id
    )
    existing_totals = db.table(
        SUMMARY_TABLE,
        months=distinct_months(union_all([feed_delta, log_delta]), "entered_at"),
    )
    incremental = union_all(
        [
            existing_totals,
            _aggregate_monthly_visits(log_delta, new=False),
            _aggregate_monthly_visits(feed_delta, new=True),
        ]
    )
    stored = db.table("visits", months=stale_months)
    recomputed = _aggregate_monthly_visits(stored, new=False).union(
        _aggregate_monthly_visits(pending, new=True)
    )
    is_stale = month_label("month_start").isin(stale_months)
    merged = (
        union_all([incremental.filter(~is_stale), recomputed.filter(is_stale)])
        .groupBy("member_id", "month_start")
        .agg(*combined_visit_totals(), F.sum("new_visits").alias("new_visits"))
    )
    db.publish(
        ReplaceMonths(
            SUMMARY_TABLE, merged.select(*existing_totals.columns), stale_months
        ),
        Replace(FEED_VISITS_LEDGER.table, pending),
        _build_log_watermark_write(db),
    )
    return db.table(SUMMARY_TABLE)


def _build_log_watermark_write(db: Database) -> Write:
    max_visit_id = F.lit(db.highest_id(VISITS)).cast("bigint").alias("visit_id")
    return Replace(
        LOG_WATERMARK_TABLE, db.spark.range(1, numPartitions=1).select(max_visit_id)
    )


def _aggregate_monthly_visits(visits: DataFrame, new: bool) -> DataFrame:
    visit_count, first_visit, last_visit = visit_totals()
    by_month = visits.groupBy(
        "member_id", month_start("entered_at").alias("month_start")
    )
    return by_month.agg(
        visit_count, F.count_if(F.lit(new)).alias("new_visits"), first_visit, last_visit
    )
