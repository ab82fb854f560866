"""Select and deduplicate feed events. Feeds may redeliver rows as exact duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.schema import PASSES

MEMBER_KINDS = ("member_insert", "member_update")
PASS_KINDS = ("pass_insert", "pass_update")
ENROLLMENT_KINDS = ("enrollment_insert", "enrollment_update", "enrollment_delete")

_REQUEST_COLUMNS = ("request_id", "requested_at")
_CHANGE_COLUMNS = ("change_id", "statement_id", "changed_at", "kind")


def _select_distinct_events(
    feed: DataFrame, kinds: Sequence[str], *columns: str
) -> DataFrame:
    return feed.filter(F.col("kind").isin(*kinds)).select(*columns).distinct()


def check_in_requests(desk_requests: DataFrame) -> DataFrame:
    """Return deduplicated check-in requests with a ``visit_date`` column."""
    return with_entry_time(
        _select_distinct_events(
            desk_requests, ["check_in"], *_REQUEST_COLUMNS, "member_id", "entered_at"
        )
    )


def with_entry_time(check_ins: DataFrame) -> DataFrame:
    """Fill null ``entered_at`` values with ``requested_at`` and add ``visit_date``."""
    entered_at = F.coalesce("entered_at", "requested_at")
    return check_ins.withColumns(
        {"entered_at": entered_at, "visit_date": entered_at.cast("date")}
    )


def activation_requests(desk_requests: DataFrame) -> DataFrame:
    """Return deduplicated pass activation requests."""
    payload_columns = ("member_id", "type_id", "start_date", "end_date")
    return _select_distinct_events(
        desk_requests, ["activate_pass"], *_REQUEST_COLUMNS, *payload_columns
    )


def sign_up_requests(desk_requests: DataFrame) -> DataFrame:
    """Return deduplicated sign-up requests."""
    payload_columns = ("national_id", "last_name", "first_name", "email")
    return _select_distinct_events(
        desk_requests, ["register"], *_REQUEST_COLUMNS, *payload_columns
    )


def member_changes(
    row_changes: DataFrame, kinds: Sequence[str] = MEMBER_KINDS
) -> DataFrame:
    """Return deduplicated change records for members."""
    return _select_distinct_events(
        row_changes,
        kinds,
        *_CHANGE_COLUMNS,
        "member_id",
        "person_id",
        "email",
        "is_active"
    )


def pass_changes(
    row_changes: DataFrame, kinds: Sequence[str] = PASS_KINDS
) -> DataFrame:
    """Return deduplicated change records for passes."""
    return _select_distinct_events(
        row_changes, kinds, *_CHANGE_COLUMNS, *PASSES.columns
    )


def visit_inserts(row_changes: DataFrame) -> DataFrame:
    """Return deduplicated visit inserts with a ``visit_date`` column."""
    inserts = _select_distinct_events(
        row_changes,
        ["visit_insert"],
        *_CHANGE_COLUMNS,
        "member_id",
        "entered_at",
        "pass_id"
    )
    return inserts.withColumn("visit_date", F.col("entered_at").cast("date"))


def enrollment_changes(
    row_changes: DataFrame, kinds: Sequence[str] = ENROLLMENT_KINDS
) -> DataFrame:
    """Return deduplicated change records for enrollments, including deletes by default."""
    payload_columns = ("enrollment_id", "member_id", "session_id", "status")
    return _select_distinct_events(
        row_changes, kinds, *_CHANGE_COLUMNS, *payload_columns
    )
