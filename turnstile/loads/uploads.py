"""Load uploaded lines: parse, apply defaults, validate, assign ids and append.

Every load returns one outcome per line. Its ``status`` is LOADED or the first check that failed:
MALFORMED, MISSING_FIELD, BAD_VALUE, UNKNOWN_PARENT, then table-specific rules. Rejected lines are
stored with their payload in ``rejected_lines``. Lines that already have an outcome are skipped.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.clock import BACKLOG_TIME
from turnstile.functions.dates import as_date
from turnstile.functions.logic import first_match
from turnstile.functions.passes import date_range_error
from turnstile.functions.text import identity_keys
from turnstile.functions.visits import PASS_DAY_COLUMNS
from turnstile.lifecycle.history import build_pass_writes, load_passes_with_before_image
from turnstile.lifecycle.rules import deactivate_expired, deactivate_superseded
from turnstile.operators.joins import Keys, flag_matches, key_list, lookup
from turnstile.operators.ordering import assign_ids
from turnstile.operators.rows import apply_defaults, union_all
from turnstile.relations import flag_existing_visits, flag_existing_identities
from turnstile.schema import CLASS_SESSIONS, IMPORT_ROWS, MEMBERS, PASSES, VISITS, Table
from turnstile.sources.database import Database, FolderPath
from turnstile.sources.ledger import Ledger
from turnstile.sources.scratch import materialize
from turnstile.sources.uploads import UPLOAD_FIELDS, parse_lines
from turnstile.sources.writes import Append, Write

REJECTED = "rejected_lines"


def load_members(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    out_dir: FolderPath | None = None,
    as_of: datetime = BACKLOG_TIME,
) -> DataFrame:
    """Load members, rejecting duplicates with status DUPLICATE.

    A line is a duplicate if its email, or its person's national id, matches an existing member or
    an earlier valid line.
    """
    db = Database(spark, data_dir, out_dir)
    lines = materialize(with_identity_keys(db, pending_lines(db, MEMBERS, as_of)))
    flagged = _flag_duplicates(lines, lines, "id_key", "id_repeats")
    flagged = _flag_duplicates(flagged, lines, "email_key", "email_repeats")
    is_duplicate = (
        F.col("id_taken")
        | F.col("email_taken")
        | F.col("id_repeats")
        | F.col("email_repeats")
    )
    return _append(db, MEMBERS, _reject_lines(flagged, DUPLICATE=is_duplicate))


def load_passes(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    out_dir: FolderPath | None = None,
    as_of: datetime = BACKLOG_TIME,
) -> DataFrame:
    """Load passes as one batch insert, rejecting invalid date ranges with status INVALID_DATES.

    New passes supersede their members' existing passes but not each other. Expired passes, existing
    or new, are deactivated, and every change is logged in the history.
    """
    db = Database(spark, data_dir, out_dir)
    lines = pending_lines(db, PASSES, as_of)
    lines = _assign_row_ids(
        db, PASSES, materialize(deactivate_expired(lines, as_of.date()))
    )
    new_passes = loaded_rows(PASSES, lines)
    existing = deactivate_expired(
        deactivate_superseded(load_passes_with_before_image(db), new_passes),
        as_of.date(),
    )
    return _publish(
        db,
        PASSES,
        lines,
        *build_pass_writes(db, union_all([existing, new_passes]), as_of),
    )


def load_class_sessions(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    out_dir: FolderPath | None = None,
    as_of: datetime = BACKLOG_TIME,
) -> DataFrame:
    """Load class sessions, rejecting invalid capacities with status INVALID_CAPACITY.

    Each file loads atomically: if any line is rejected, its valid lines are marked FILE_REJECTED.
    """
    db = Database(spark, data_dir, out_dir)
    lines = materialize(pending_lines(db, CLASS_SESSIONS, as_of))
    rejected_files = lines.filter(~_is_valid()).select("source_file").distinct()
    flagged = flag_matches(lines, rejected_files, "source_file", "spoiled")
    return _append(
        db, CLASS_SESSIONS, _reject_lines(flagged, FILE_REJECTED=F.col("spoiled"))
    )


def load_visits(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    out_dir: FolderPath | None = None,
    as_of: datetime = BACKLOG_TIME,
) -> DataFrame:
    """Load entry logs, rejecting repeat visits for the same pass and day as DUPLICATE_DAY."""
    db = Database(spark, data_dir, out_dir)
    lines = pending_lines(db, VISITS, as_of)
    lines = materialize(lines.withColumn("visit_date", as_date("entered_at")))
    flagged = _flag_duplicates(
        flag_existing_visits(lines, db), lines, PASS_DAY_COLUMNS, "repeats"
    )
    return _append(
        db,
        VISITS,
        _reject_lines(flagged, DUPLICATE_DAY=F.col("taken") | F.col("repeats")),
    )


def pending_lines(db: Database, table: Table, as_of: datetime) -> DataFrame:
    """Parse the table's unprocessed lines and set ``status`` from row-level validation."""
    uploaded = db.table("import_rows").filter(F.col("target_table") == table.name)
    pending = Ledger(_outcome_table(table), "line_id").pending(db, uploaded)
    lines = parse_lines(pending, table, as_of)
    for field in UPLOAD_FIELDS[table.name]:
        if field.parent:
            flagged = flag_matches(
                lines, db.table(field.parent), field.name, "has_parent"
            )
            is_orphan = F.isnotnull(field.name) & ~F.col("has_parent")
            lines = _reject_lines(flagged, UNKNOWN_PARENT=is_orphan).drop("has_parent")
    if table is PASSES:
        return _reject_lines(lines, INVALID_DATES=date_range_error().isNotNull())
    if table is CLASS_SESSIONS:
        return _reject_lines(
            lines, INVALID_CAPACITY=~F.expr(table.field("capacity").check)
        )
    return lines


def with_identity_keys(db: Database, member_lines: DataFrame) -> DataFrame:
    """Add each line's identity keys and flag those already used by existing members."""
    lines = lookup(
        member_lines, db.table("people").select("person_id", "national_id"), "person_id"
    )
    return flag_existing_identities(lines.withColumns(identity_keys()), db)


def loaded_rows(table: Table, lines: DataFrame) -> DataFrame:
    return apply_defaults(lines.filter(_is_valid()), table)


def rejected_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~_is_valid()).select(*IMPORT_ROWS.columns, "status")


def build_outcomes_write(table: Table, lines: DataFrame) -> Write:
    """Build the outcomes append for lines with assigned ids, so that later loads skip them."""
    field_names = [field.name for field in UPLOAD_FIELDS[table.name]]
    outcomes = lines.select(
        "line_id",
        F.coalesce("status", F.lit("LOADED")).alias("status"),
        table.key,
        *(F.when(_is_valid(), F.col(name)).alias(name) for name in field_names),
    )
    return Append(_outcome_table(table), outcomes)


def _outcome_table(table: Table) -> str:
    return f"{table.name}_load_outcomes"


def _is_valid() -> Column:
    """Return whether a line has passed every check so far."""
    return F.isnull("status")


def _reject_lines(lines: DataFrame, **conditions: Column) -> DataFrame:
    return lines.withColumn("status", F.coalesce("status", first_match(**conditions)))


def _flag_duplicates(
    df: DataFrame, lines: DataFrame, keys: Keys, flag_column: str
) -> DataFrame:
    """Add ``flag_column``: whether an earlier valid line in ``lines`` has the same key."""
    first_line_ids = (
        lines.filter(_is_valid())
        .groupBy(*key_list(keys))
        .agg(F.min("line_id").alias(flag_column))
    )
    return lookup(df, first_line_ids, keys).withColumn(
        flag_column, F.col(flag_column) < F.col("line_id")
    )


def _assign_row_ids(db: Database, table: Table, lines: DataFrame) -> DataFrame:
    return assign_ids(
        lines, table.key, ["line_id"], after=db.highest_id(table), where=_is_valid()
    )


def _append(db: Database, table: Table, lines: DataFrame) -> DataFrame:
    lines = _assign_row_ids(db, table, lines)
    return _publish(db, table, lines, Append(table.name, loaded_rows(table, lines)))


def _publish(db: Database, table: Table, lines: DataFrame, *writes: Write) -> DataFrame:
    db.publish(
        *writes,
        Append(REJECTED, rejected_lines(lines)),
        build_outcomes_write(table, lines),
    )
    return db.table(_outcome_table(table))
