"""Forecast hourly visit counts."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.analytics.calendar import build_date_spine
from turnstile.functions.dates import as_date, seconds_to_interval
from turnstile.sources.database import Database, FolderPath
from turnstile.sources.scratch import materialize

# Weekly seasonality changes slowly but is noisy; the overall level changes fast with little noise.
_PATTERN_HALF_LIFE_DAYS = 56
_LEVEL_HALF_LIFE_DAYS = 7

_SLOT_KEY = ["weekday", "hour"]


def forecast_hourly_visits(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    first_day: date = date(2025, 2, 14),
    days: int = 14
) -> DataFrame:
    """Return hourly ``forecast`` and ``actual`` visits for ``days`` days from ``first_day``.

    The forecast is weekly seasonality times a level, both exponentially weighted means over the
    days before ``first_day``. Later visits do not affect it.
    """
    visits = Database(spark, data_dir).table("visits")
    by_hour = visits.groupBy(as_date("entered_at"), F.hour("entered_at")).count()
    counts = materialize(by_hour.toDF("calendar_day", "hour", "actual"))
    history_start = counts.agg(F.min("calendar_day")).first()[0] or first_day
    history = _fill_missing_hours(counts, history_start, first_day - timedelta(days=1))

    weight = _recency_weight(first_day, _PATTERN_HALF_LIFE_DAYS)
    weighted_mean = F.try_divide(F.sum(weight * F.col("actual")), F.sum(weight))
    seasonality = history.groupBy(*_SLOT_KEY).agg(weighted_mean.alias("usual"))

    weight = _recency_weight(first_day, _LEVEL_HALF_LIFE_DAYS)
    ratio = F.try_divide(
        F.sum(weight * F.col("actual")), F.sum(weight * F.col("usual"))
    )
    level = history.join(seasonality, _SLOT_KEY).agg(F.zeroifnull(ratio)).first()[0]

    horizon = _fill_missing_hours(counts, first_day, first_day + timedelta(days - 1))
    hour_start = F.col("calendar_day").cast("timestamp_ntz") + seconds_to_interval(
        F.col("hour") * 3600
    )
    return horizon.join(seasonality, _SLOT_KEY, "left").select(
        hour_start.alias("hour_start"),
        "actual",
        (F.zeroifnull("usual") * level).alias("forecast"),
    )


def _fill_missing_hours(
    counts: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the visit count for every hour in the date range, filling gaps with 0."""
    hours = build_date_spine(
        counts.sparkSession, F.lit(first_day), F.lit(last_day)
    ).select(
        "calendar_day",
        F.weekday("calendar_day").alias("weekday"),
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"),
    )
    return hours.join(counts, ["calendar_day", "hour"], "left").fillna({"actual": 0})


def _recency_weight(as_of: date, half_life_days: int) -> Column:
    return F.pow(0.5, F.datediff(F.lit(as_of), "calendar_day") / half_life_days)
