"""Name formatting and text normalization for matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnstile.functions.logic import ColumnOrName

# The enrollment status of an active booking, normalized as a match key.
ACTIVE_BOOKING_STATUS = "activa"


def match_key(text: ColumnOrName) -> Column:
    """Normalize text for comparison, ignoring only case and trailing spaces."""
    return F.lower(F.rtrim(text))


def full_name(separator: str = " ") -> Column:
    """Concatenate ``last_name`` and ``first_name``; null if the person is missing."""
    return F.concat("last_name", F.lit(separator), "first_name")


def is_active_booking() -> Column:
    """Return whether an enrollment's ``status`` is active, meaning it holds a seat."""
    return match_key("status") == ACTIVE_BOOKING_STATUS


def identity_keys() -> dict[str, Column]:
    """Return match keys for ``national_id`` and ``email``, prefixed so the two cannot collide."""
    return {
        "id_key": F.concat(F.lit("id:"), match_key("national_id")),
        "email_key": F.concat(F.lit("email:"), match_key("email")),
    }
