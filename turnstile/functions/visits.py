"""Keys and aggregates for the visit log."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A pass may be used once per value of this key.
PASS_DAY_COLUMNS = ["pass_id", "visit_date"]


def pass_day_key() -> Column:
    """Concatenate ``PASS_DAY_COLUMNS`` into a single key."""
    return F.concat_ws("/", *PASS_DAY_COLUMNS)


def visit_totals() -> list[Column]:
    """Return aggregates for the visit count and the first and last visit times."""
    return [
        F.count("*").alias("visit_count"),
        F.min("entered_at").alias("first_visit"),
        F.max("entered_at").alias("last_visit"),
    ]


def combined_visit_totals() -> list[Column]:
    """Return aggregates that merge partial ``visit_totals`` results."""
    return [
        F.sum("visit_count").alias("visit_count"),
        F.min("first_visit").alias("first_visit"),
        F.max("last_visit").alias("last_visit"),
    ]
