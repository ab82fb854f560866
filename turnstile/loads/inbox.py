"""Load all uploaded files in one batch, committing or rejecting each file atomically."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.clock import BACKLOG_TIME
from turnstile.functions.dates import as_date
from turnstile.functions.logic import first_match
from turnstile.functions.visits import pass_day_key
from turnstile.lifecycle.history import build_pass_writes, load_passes_with_before_image
from turnstile.lifecycle.rules import (
    DEACTIVATION_VALUES,
    deactivate_expired,
    deactivate_superseded,
)
from turnstile.loads import uploads
from turnstile.operators.claims import flag_lost_claims, grant_claims
from turnstile.operators.joins import flag_matches, lookup
from turnstile.operators.ordering import assign_ids
from turnstile.operators.parallel import run_in_parallel
from turnstile.operators.rows import union_all, update_where
from turnstile.relations import flag_existing_visits
from turnstile.schema import CLASS_SESSIONS, MEMBERS, PASSES, VISITS, Table
from turnstile.sources.database import Database, FolderPath
from turnstile.sources.scratch import materialize
from turnstile.sources.writes import Append, Write

OUTCOMES = "file_outcomes"

_TARGET_TABLES = (MEMBERS, PASSES, CLASS_SESSIONS, VISITS)
_FILE_KEY = ["source_file", "target_table"]


def load_upload_inbox(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    out_dir: FolderPath | None = None,
    as_of: datetime = BACKLOG_TIME,
) -> DataFrame:
    """Load pending files in order of their first line id, and return each file's outcome.

    Lines are validated with the same rules as their table's own load. A file with an invalid line
    is ROLLED_BACK: the whole file is quarantined, its other lines are marked FILE_REJECTED, and it
    does not block later files. Rows from a COMMITTED file are visible to later files' duplicate
    checks, but not to their foreign key checks. Each passes file deactivates its members' earlier
    passes, and expired passes are also deactivated.
    """
    db = Database(spark, data_dir, out_dir)
    validated = run_in_parallel(
        spark, *(partial(_validate_lines, db, table, as_of) for table in _TARGET_TABLES)
    )
    conflicts = materialize(_find_key_conflicts(union_all(validated)))
    tasks = (
        partial(_assign_status_and_ids, db, table, df, conflicts)
        for table, df in zip(_TARGET_TABLES, validated)
    )
    lines = dict(zip(_TARGET_TABLES, run_in_parallel(spark, *tasks)))

    all_lines = union_all(
        df.withColumn("new_id", F.col(t.key)) for t, df in lines.items()
    )
    db.publish(
        *(
            write
            for table, df in lines.items()
            for write in _build_writes(db, table, df, as_of)
        ),
        *(uploads.build_outcomes_write(table, df) for table, df in lines.items()),
        Append(uploads.REJECTED, uploads.rejected_lines(all_lines)),
        Append(OUTCOMES, _file_outcomes(all_lines)),
    )
    return db.table(OUTCOMES)


def _validate_lines(db: Database, table: Table, as_of: datetime) -> DataFrame:
    """Return pending lines with ``file`` (the file's first line id) and any unique ``keys``."""

    def build_claim(key, exists_col):
        return F.struct(key.alias("key"), F.col(exists_col).alias("taken"))

    lines = uploads.pending_lines(db, table, as_of)
    if table is MEMBERS:
        keys = F.array(
            *(
                build_claim(F.col(f"{kind}_key"), f"{kind}_taken")
                for kind in ("id", "email")
            )
        )
        lines = uploads.with_identity_keys(db, lines).withColumn("keys", keys)
    lines = materialize(lines)
    if table is VISITS:
        keys = F.when(
            F.isnotnull("pass_id"), F.array(build_claim(pass_day_key(), "taken"))
        )
        visits = lines.withColumn("visit_date", as_date("entered_at"))
        lines = flag_existing_visits(visits, db).withColumn("keys", keys)
    files = lines.groupBy(*_FILE_KEY).agg(F.min("line_id").alias("file"))
    return materialize(lookup(lines, files, _FILE_KEY, "inner"))


def _find_key_conflicts(lines: DataFrame) -> DataFrame:
    """Return the ids of otherwise valid lines that violate a unique key.

    A line can conflict with a stored row, an earlier line in its file, or an earlier committed file.
    """
    line_keys = lines.filter(F.isnull("status")).select(
        "line_id", F.col("file").alias("claimant"), F.inline("keys")
    )
    claims = line_keys.groupBy("claimant", "key").agg(
        F.min("line_id").alias("first"),
        (F.bool_or("taken") | (F.count("*") > 1)).alias("hopeless"),
    )
    claims = materialize(claims)
    invalid_files = lines.filter(F.isnotnull("status")).select("file")
    excluded_files = claims.filter("hopeless").select("claimant").union(invalid_files)
    claims = flag_lost_claims(claims, grant_claims(claims, excluded_files))
    flagged = lookup(line_keys, claims, ["claimant", "key"])
    return (
        flagged.filter("taken OR outranked OR line_id > first")
        .select("line_id")
        .distinct()
    )


def _assign_status_and_ids(
    db: Database, table: Table, lines: DataFrame, clashes: DataFrame
) -> DataFrame:
    """Set each line's final ``status`` (null if committed) and assign ids to committed lines."""
    duplicate_status = F.when(
        F.col("clashes"), "DUPLICATE_DAY" if table is VISITS else "DUPLICATE"
    )
    lines = flag_matches(lines, clashes, "line_id", "clashes")
    lines = lines.withColumn("status", F.coalesce("status", duplicate_status))
    rejected_files = lines.filter(F.isnotnull("status")).select("file").distinct()
    status = F.coalesce("status", first_match(FILE_REJECTED=F.col("spoiled")))
    lines = flag_matches(lines, rejected_files, "file", "spoiled").withColumn(
        "status", status
    )
    order_by = ["file", "line_id"]
    return assign_ids(
        lines, table.key, order_by, db.highest_id(table), F.isnull("status")
    )


def _build_writes(
    db: Database, table: Table, lines: DataFrame, as_of: datetime
) -> list[Write]:
    if table is not PASSES:
        return [Append(table.name, uploads.loaded_rows(table, lines))]
    new_passes = lines.filter(F.isnull("status"))
    last_files = new_passes.groupBy("member_id").agg(F.max("file").alias("last_file"))
    is_superseded = F.col("file") < F.col("last_file")
    new_passes = update_where(
        lookup(new_passes, last_files, "member_id"), is_superseded, DEACTIVATION_VALUES
    )
    passes = union_all(
        [
            deactivate_superseded(load_passes_with_before_image(db), last_files),
            uploads.loaded_rows(table, new_passes),
        ]
    )
    return build_pass_writes(db, deactivate_expired(passes, as_of.date()), as_of)


def _file_outcomes(lines: DataFrame) -> DataFrame:
    invalid_line_id = F.when(F.col("status") != "FILE_REJECTED", F.col("line_id"))
    return lines.groupBy(*_FILE_KEY).agg(
        first_match(
            ROLLED_BACK=F.count(invalid_line_id) > 0, otherwise="COMMITTED"
        ).alias("outcome"),
        F.count("*").alias("line_count"),
        F.count(invalid_line_id).alias("offending_lines"),
        F.min(invalid_line_id).alias("first_offender"),
        F.min_by("status", invalid_line_id).alias("reason"),
        F.min("new_id").alias("first_id"),
    )
