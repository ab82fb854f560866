"""Date and daily attendance helpers.

Visits are aggregated to at most one row per member and day, even for hot keys.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.bits import bit_mask, shift_right_unsigned, shift_left
from turnstile.functions.dates import as_date
from turnstile.operators.joins import lookup


def get_date_bounds(df: DataFrame, date_col: str) -> tuple[Column, Column]:
    """Return the min and max of ``date_col`` as literals, or null literals if ``df`` is empty."""
    bounds = df.agg(F.unix_date(F.min(date_col)), F.unix_date(F.max(date_col))).first()
    return tuple(F.date_from_unix_date(F.lit(bound)) for bound in bounds)


def build_date_spine(
    spark: SparkSession, start_date: Column, end_date: Column
) -> DataFrame:
    """Return one ``calendar_day`` row per date from ``start_date`` to ``end_date``, inclusive."""
    dates = F.when(start_date <= end_date, F.sequence(start_date, end_date))
    return spark.range(1, numPartitions=1).select(
        F.explode(dates).alias("calendar_day")
    )


def with_recent_days_bitmap(
    df: DataFrame, visits: DataFrame, date_col: str
) -> DataFrame:
    """Add ``recent_days``, the member's attendance bitmap for the 64 days ending on ``date_col``.

    The most significant bit represents ``date_col`` itself. Visits are aggregated to one bitmap
    per member and 64-day block before the shuffle, and each row needs only two blocks.
    """
    epoch_day = F.unix_date(as_date("entered_at"))
    blocks = visits.groupBy("member_id", F.floor(epoch_day / 64).alias("block")).agg(
        F.bit_or(bit_mask(F.pmod(epoch_day, F.lit(64)))).alias("days")
    )
    block = F.floor(F.unix_date(date_col) / 64)
    offset = F.pmod(F.unix_date(date_col), F.lit(64))
    joined = df
    for col_name, block_key in {"this_block": block, "block_before": block - 1}.items():
        bitmaps = blocks.withColumnRenamed("days", col_name)
        joined = lookup(
            joined.withColumn("block", block_key), bitmaps, ["member_id", "block"]
        )
    high_bits = shift_left(F.zeroifnull("this_block"), 63 - offset)
    low_bits = shift_right_unsigned(
        shift_right_unsigned(F.zeroifnull("block_before"), offset), 1
    )
    return joined.select(
        *df.columns, high_bits.bitwiseOR(low_bits).alias("recent_days")
    )


def visited_on_day() -> Column:
    return F.bit_get("recent_days", F.lit(63)) == 1
