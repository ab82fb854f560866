"""Column expressions derived from a pass's own columns."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnstile.functions.logic import ColumnOrName, as_column, first_match, is_true
from turnstile.functions.text import match_key

# When several passes are valid, the first in this sort order is charged.
CHARGE_ORDER = ("end_date", "pass_id")


@dataclass(frozen=True)
class PassRules:
    """Business rules for a gym's pass types.

    ``daily_type_id`` allows one entry per day under every check-in policy. ``uses_by_type_name``
    maps case-insensitive type names to a new pass's usage limit; all other types are unlimited.
    """

    daily_type_id: int = 1
    uses_by_type_name: Mapping[str, int] = field(
        default_factory=lambda: {"diario": 1, "ocho": 8}
    )

    def is_daily(self) -> Column:
        return F.col("type_id") == self.daily_type_id

    def max_uses(self) -> Column:
        """Return the usage limit of a new pass based on its ``type_name``."""
        limit = F.lit(None).cast("int")
        for name, uses in self.uses_by_type_name.items():
            limit = F.when(
                match_key("type_name") == match_key(F.lit(name)), uses
            ).otherwise(limit)
        return limit


def remaining_uses(
    max_uses: ColumnOrName = "max_uses", uses: ColumnOrName = "uses"
) -> Column:
    """Return the remaining uses: null for an unlimited pass, negative for one over its limit."""
    return as_column(max_uses) - as_column(uses)


def is_exhausted() -> Column:
    return is_true(F.col("uses") >= F.col("max_uses"))


def covers_date(day: Column | date) -> Column:
    """Return whether ``day`` is within the pass's date range, inclusive."""
    return F.lit(day).between(F.col("start_date"), F.col("end_date"))


def is_expired(today: Column | date) -> Column:
    """Return whether the pass's end date is before ``today``."""
    return F.col("end_date") < F.lit(today)


def date_range_error() -> Column:
    """Return an error code if ``end_date`` is on or before ``start_date``, otherwise null."""
    return first_match(
        INVALID_DATES=F.col("end_date") < F.col("start_date"),
        SAME_DAY_RANGE=F.col("end_date") == F.col("start_date"),
    )


def first_pass_to_charge(*columns: ColumnOrName) -> Column:
    """Aggregate to a struct with the end date, id and ``columns`` of the pass to charge first."""
    return F.min(F.struct(*CHARGE_ORDER, *columns))
