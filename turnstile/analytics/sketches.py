"""Approximate distinct counts and quantiles using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.dates import as_date, interval_to_hours, explode_periods
from turnstile.operators.joins import lookup
from turnstile.operators.ordering import with_running_values
from turnstile.sources.database import Database, FolderPath
from turnstile.sources.writes import Replace

DAILY_SKETCHES_TABLE = "daily_visitor_sketches"

# Theta sketches of 2^13 entries: exact up to 8,192 visitors, and about 1.1% standard error above.
_SKETCH_LG_NOM_ENTRIES = 13

# The relative rank error is at most 1 / 10,000.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def approx_distinct_visitors(
    spark: SparkSession, data_dir: FolderPath, *, out_dir: FolderPath | None = None
) -> DataFrame:
    """Write daily visitor sketches and roll them up with ``estimate_visitors_by_period``."""
    db = Database(spark, data_dir, out_dir)
    sketches = (
        db.table("visits")
        .groupBy(as_date("entered_at").alias("visit_date"))
        .agg(
            F.count("*").alias("visit_count"),
            F.theta_sketch_agg("member_id", _SKETCH_LG_NOM_ENTRIES).alias("sketch"),
        )
    )
    db.publish(Replace(DAILY_SKETCHES_TABLE, sketches))
    return estimate_visitors_by_period(db.table(DAILY_SKETCHES_TABLE))


def estimate_visitors_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Return exact visit counts and estimated distinct visitors per day, week, month and year.

    Weeks start on Monday. A theta sketch union depends only on the set of members, so unlike a
    running HyperLogLog estimate it is unaffected by repeat visits or row order.
    """
    periods = explode_periods("visit_date", ["day", "week", "month", "year"])
    return (
        daily_sketches.select(periods, "visit_count", "sketch")
        .groupBy("period", "period_start")
        .agg(
            F.sum("visit_count").alias("visit_count"),
            F.theta_sketch_estimate(
                F.theta_union_agg("sketch", _SKETCH_LG_NOM_ENTRIES)
            ).alias("visitors"),
        )
    )


def approx_visit_gap_quantiles(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Estimate the p50, p90 and p99 hours between a member's consecutive visits, per pass type.

    Each gap is attributed to the pass type of the later visit, and dropped if it has no pass.
    """
    db = Database(spark, data_dir)
    order_by = ["entered_at", "visit_id"]
    lag_cols = {"previous_at": F.col("entered_at")}
    lagged = with_running_values(
        db.table("visits"), "member_id", order_by, previous=lag_cols
    )
    gap = F.col("entered_at") - F.col("previous_at")
    gaps = lagged.select("pass_id", gap.alias("gap")).dropna()
    gaps_with_type = lookup(
        gaps, db.table("passes").select("pass_id", "type_id"), "pass_id", "inner"
    )
    summary = gaps_with_type.groupBy("type_id").agg(
        F.count("*").alias("gap_count"),
        F.percentile_approx("gap", list(_QUANTILES.values()), _QUANTILE_ACCURACY).alias(
            "gaps"
        ),
    )
    quantile_cols = (
        interval_to_hours(F.col("gaps")[index]).alias(name)
        for index, name in enumerate(_QUANTILES)
    )
    return summary.select("type_id", "gap_count", *quantile_cols)
