"""Audits that report every error in an uploaded line, whereas a load reports only the first."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.audits.findings import RowCheck, run_row_checks
from turnstile.sources.database import Database, FolderPath
from turnstile.sources.uploads import (
    UPLOAD_FIELDS,
    is_missing,
    is_unfit,
    with_payload_entries,
)

# Deduplicate by name: a column has the same type and width in every table that contains it.
_FIELDS = {
    field.name: field for fields in UPLOAD_FIELDS.values() for field in fields
}.values()


def not_null_violations(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Find required values that are null, or that are omitted and have no default."""
    checks = []
    for target, fields in UPLOAD_FIELDS.items():
        is_applicable = (F.col("target_table") == target) & ~F.col("malformed")
        required_fields = [field for field in fields if not field.optional]
        checks += [
            RowCheck("NOT_NULL", f.name, is_applicable & is_missing(f))
            for f in required_fields
        ]
    return _check_lines(Database(spark, data_dir), checks)


def type_violations(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Find MALFORMED lines and values that are too long (WIDTH) or cannot be cast (TYPE)."""
    checks = [RowCheck("MALFORMED", "payload", F.col("malformed"))]
    checks += [
        RowCheck("WIDTH" if f.width else "TYPE", f.name, is_unfit(f)) for f in _FIELDS
    ]
    return _check_lines(Database(spark, data_dir), checks)


def _check_lines(db: Database, checks: list[RowCheck]) -> DataFrame:
    lines = with_payload_entries(db.table("import_rows"), _FIELDS)
    return run_row_checks(lines, F.col("target_table"), "line_id", checks)
