"""Features of a member's recent attendance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnstile.functions.bits import leading_zeros, shift_right_unsigned

_WINDOW_DAYS = (7, 14, 30, 60)

ATTENDANCE_FEATURES = (
    *(f"visit_days_{window}" for window in _WINDOW_DAYS),
    "days_away",
)


def build_attendance_features(recent_days: Column) -> list[Column]:
    """Build the log-scaled ``ATTENDANCE_FEATURES`` from a bitmap of attended days.

    The most significant bit of ``recent_days`` is the most recent day.
    """
    day_counts = [
        F.bit_count(shift_right_unsigned(recent_days, 64 - window))
        for window in _WINDOW_DAYS
    ]
    values = [*day_counts, leading_zeros(recent_days)]
    return [
        F.log1p(value).alias(name) for name, value in zip(ATTENDANCE_FEATURES, values)
    ]
