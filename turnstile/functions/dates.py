"""Date arithmetic on timezone-naive values, independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnstile.functions.logic import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400

_EPOCH = date(1970, 1, 1)
_SECONDS_DECIMAL_TYPE = "decimal(18,6)"

# Full month names in calendar order, for each language supported in period labels.
MONTH_NAMES = {
    "en": "January February March April May June "
    "July August September October November December",
    "es": "Enero Febrero Marzo Abril Mayo Junio "
    "Julio Agosto Septiembre Octubre Noviembre Diciembre",
}


def timestamp_literal(value: datetime | date) -> Column:
    """Return a ``timestamp_ntz`` literal. A date becomes midnight at the start of that day."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return F.lit(value.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def as_date(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    return F.trunc(as_date(timestamp), "month")


def month_label(timestamp: ColumnOrName) -> Column:
    """Format the month as yyyy-MM."""
    return F.substring_index(as_date(timestamp).cast("string"), "-", 2)


def explode_periods(timestamp: ColumnOrName, units: Iterable[str]) -> Column:
    """Generate one row of ``period`` and ``period_start`` per unit: day, week, month or year."""
    day = as_date(timestamp)
    periods = (
        F.struct(
            F.lit(unit).alias("period"),
            (day if unit == "day" else F.trunc(day, unit)).alias("period_start"),
        )
        for unit in units
    )
    return F.inline(F.array(*periods))


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def in_date_range(timestamp: ColumnOrName, start_date: date, end_date: date) -> Column:
    """Return whether a timestamp is in the inclusive date range. Supports predicate pushdown."""
    timestamp = as_column(timestamp)
    return (timestamp >= timestamp_literal(start_date)) & (
        timestamp < timestamp_literal(end_date + timedelta(days=1))
    )


def interval_to_hours(interval: Column) -> Column:
    """Convert the interval between two timestamps to fractional hours."""
    return (interval.cast(_SECONDS_DECIMAL_TYPE) * 1_000_000).cast("bigint") / 3.6e9


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timezone-naive timestamp to exact decimal seconds since 1970-01-01."""
    return (as_column(timestamp) - timestamp_literal(_EPOCH)).cast(
        _SECONDS_DECIMAL_TYPE
    )


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    return timestamp_literal(_EPOCH) + seconds_to_interval(seconds)


def seconds_to_interval(seconds: ColumnOrName) -> Column:
    return as_column(seconds) * F.expr("INTERVAL 1 SECOND")


def format_month_name(day: date, language: str = "en") -> str:
    """Format a date as its month name and year, such as "February 2025"."""
    if language not in MONTH_NAMES:
        raise ValueError(
            f"language must be one of {sorted(MONTH_NAMES)}, not {language!r}"
        )
    return f"{MONTH_NAMES[language].split()[day.month - 1]} {day.year}"


def age_years(birth_date: ColumnOrName, as_of: date) -> Column:
    """Return age in whole years. In non-leap years, a 29 February birthday falls on the 28th."""
    years = as_of.year - F.year(birth_date)
    is_before_birthday = F.add_months(birth_date, years * 12) > F.lit(as_of)
    return years - is_before_birthday.cast("int")
