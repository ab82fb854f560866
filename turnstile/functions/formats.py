"""Strict parsing of strings into the declared types.

Spark's casts are lenient: they accept "2025-1-5" as a date and "y" as true. Here a string is
parsed only if it exactly matches the documented format, and becomes null otherwise.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnstile.functions.logic import ColumnOrName, as_column
from turnstile.schema import TIME

_INTEGER_PATTERN = r"-?[0-9]+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

_PATTERNS_BY_TYPE = {
    "bigint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "boolean": r"(?i:0|1|true|false)",
    "date": _DATE_PATTERN,
    TIME: _TIME_PATTERN,
    "timestamp_ntz": f"{_DATE_PATTERN} {_TIME_PATTERN}",
}


def has_format(text: ColumnOrName, declared_type: str) -> Column:
    return as_column(text).rlike(rf"\A{_PATTERNS_BY_TYPE[declared_type]}\z")


def try_parse(text: Column, declared_type: str) -> Column:
    """Parse text as the declared type, or return null. Spaces are trimmed for non-string types."""
    if declared_type == "string":
        return text
    text = F.trim(text)
    value = text if declared_type == TIME else text.try_cast(declared_type)
    return F.when(has_format(text, declared_type), value)


def combine_date_time(day: ColumnOrName, time_of_day: ColumnOrName) -> Column:
    """Combine a date and an HH:mm:ss time into a timestamp; null if the time is invalid."""
    text = F.concat_ws(" ", as_column(day).cast("string"), time_of_day)
    return F.when(has_format(time_of_day, TIME), text.try_cast("timestamp_ntz"))
