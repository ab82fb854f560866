"""Pass revenue and renewal rates."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.clock import SNAPSHOT_TIME
from turnstile.functions.dates import month_start
from turnstile.functions.logic import is_true
from turnstile.operators.joins import lookup
from turnstile.sources.database import Database, FolderPath

# A pass is renewed if the member's next one starts at most this many days after it ends.
GRACE_DAYS = 14

# Aggregation level names for the revenue cube, indexed by grouping id.
_GRAINS = ["month_type", "month", "type", "total"]


def with_next_pass(passes: DataFrame) -> DataFrame:
    """Add the member's next pass (``successor``) and prior pass count (``earlier_passes``).

    The window runs over one row per member and start date, so partition size is bounded by the
    number of calendar days.
    """
    pass_starts = passes.groupBy("member_id", "start_date").agg(
        F.min_by("type_id", "pass_id").alias("type_id"), F.count("*").alias("started")
    )
    member_window = Window.partitionBy("member_id").orderBy("start_date")
    pass_sequence = pass_starts.select(
        "member_id",
        "start_date",
        F.lead(F.struct("start_date", "type_id"))
        .over(member_window)
        .alias("successor"),
        (F.sum("started").over(member_window) - F.col("started")).alias(
            "earlier_passes"
        ),
    )
    return lookup(passes, pass_sequence, ["member_id", "start_date"])


def is_renewed() -> Column:
    return is_true(F.datediff("successor.start_date", "end_date") <= GRACE_DAYS)


def pass_renewals(
    spark: SparkSession, data_dir: FolderPath, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count renewals and type changes per expiry month and pass type.

    A pass is included only after its grace period has ended.
    """
    passes = with_next_pass(Database(spark, data_dir).table("passes"))
    switched_type = is_renewed() & (F.col("successor.type_id") != F.col("type_id"))
    return (
        passes.filter(F.col("end_date") < as_of.date() - timedelta(GRACE_DAYS))
        .groupBy(month_start("end_date").alias("month_start"), "type_id")
        .agg(
            F.count("*").alias("ended"),
            F.count_if(is_renewed()).alias("renewed"),
            F.count_if(switched_type).alias("switched"),
        )
        .withColumn("renewal_rate", F.col("renewed") / F.col("ended"))
    )


def pass_revenue_rollup(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Aggregate sales, distinct buyers and list-price revenue by month and type, with subtotals."""
    db = Database(spark, data_dir)
    sales = db.table("passes").join(db.table("pass_types"), "type_id")
    return (
        sales.withColumn("month_start", month_start("start_date"))
        .cube("month_start", "type_id")
        .agg(
            F.get(F.lit(_GRAINS), F.grouping_id().cast("int")).alias("grain"),
            F.count("*").alias("passes_sold"),
            F.count_distinct("member_id").alias("buyers"),
            F.sum("price").cast("decimal(20,2)").alias("revenue"),
        )
        .select("grain", "month_start", "type_id", "passes_sold", "buyers", "revenue")
    )
