"""Audits of the stored tables against the constraints declared in ``turnstile.schema``."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.audits.findings import RowCheck, build_findings, run_row_checks
from turnstile.functions.bits import bit_mask
from turnstile.functions.formats import has_format
from turnstile.functions.text import match_key
from turnstile.lifecycle.history import build_feed_history_write
from turnstile.operators.id_sets import BITS, has_id, missing_ids, join_on_id_block
from turnstile.operators.joins import lookup
from turnstile.operators.parallel import run_in_parallel
from turnstile.operators.rows import union_all
from turnstile.schema import PASS_HISTORY, PASSES, STORED_TABLES, TIME, Field, Table
from turnstile.sources.database import Database, FolderPath
from turnstile.sources.feeds import pass_changes
from turnstile.sources.scratch import materialize

# Maps each audited table's definition to its DataFrame.
AuditedTables = Mapping[Table, DataFrame]


def unique_violations(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return every duplicate primary key and every row that violates a unique constraint."""
    return _find_duplicate_keys(_load_stored_tables(Database(spark, data_dir)))


def foreign_key_violations(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return a finding for each non-null foreign key with no matching parent row."""
    tables = _load_stored_tables(Database(spark, data_dir))
    return _find_orphan_rows(tables, tables)


def check_violations(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Find stored values that fail a CHECK, are invalid times (TYPE) or are too long (WIDTH)."""
    return _check_rows(_load_stored_tables(Database(spark, data_dir)), value_checks)


def pass_history_violations(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return the uniqueness, foreign key and row-level violations in the feed's pass history.

    The history matches ``pass_history_rows`` but is not written. Referenced passes may be stored
    or inserted by the feed; referenced members and pass types must already be stored.
    """
    db = Database(spark, data_dir)
    stored_history = db.table(PASS_HISTORY.name, or_empty=PASS_HISTORY.ddl).dropna(
        subset="change_id"
    )
    history = {
        PASS_HISTORY: stored_history.unionByName(build_feed_history_write(db).rows)
    }
    inserts = pass_changes(db.table("row_changes"), ["pass_insert"])
    return _find_all_violations(
        history,
        _load_stored_tables(db) | {PASSES: union_all([db.table("passes"), inserts])},
    )


def constraint_summary(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Count ``violations`` for each declared constraint of the stored tables and pass history.

    NOT_NULL is included. Constraints with no violations are listed with 0, so results can be
    compared across runs.
    """
    db = Database(spark, data_dir)
    tables = _load_stored_tables(db) | {
        PASS_HISTORY: db.table(PASS_HISTORY.name, or_empty=PASS_HISTORY.ddl)
    }
    declared = [
        (table.name, *rule)
        for table in tables
        for rule in _list_declared_constraints(table)
    ]
    constraint_key = ["table_name", "rule", "column_names"]
    violations = _find_all_violations(tables, tables)
    counts = violations.groupBy(*constraint_key).agg(F.count("*").alias("violations"))
    constraints = spark.createDataFrame(
        pa.table(list(zip(*declared)), names=constraint_key)
    )
    return constraints.join(counts, constraint_key, "left").fillna({"violations": 0})


def _load_stored_tables(db: Database) -> dict[Table, DataFrame]:
    return {table: db.table(table.name) for table in STORED_TABLES}


def _find_all_violations(tables: AuditedTables, parents: AuditedTables) -> DataFrame:
    row_violations = _check_rows(tables, _value_and_null_checks)
    return union_all(
        [
            _find_duplicate_keys(tables),
            _find_orphan_rows(tables, parents),
            row_violations,
        ]
    )


def _find_duplicate_keys(tables: AuditedTables) -> DataFrame:
    findings = [_find_duplicate_primary_keys(tables)]
    for table, df in tables.items():
        for columns in table.unique:
            string_columns = [
                name for name in columns if table.field(name).type == "string"
            ]
            normalized = df.withColumns(
                {name: match_key(name) for name in string_columns}
            )
            duplicates = lookup(
                normalized, _count_duplicates(normalized, columns), columns, "left_semi"
            )
            findings.append(build_findings(duplicates, table, "UNIQUE", columns))
    return union_all(findings)


def _find_orphan_rows(tables: AuditedTables, parents: AuditedTables) -> DataFrame:
    """Find foreign key violations by comparing id sets, which avoids sorting the child rows."""
    parents_by_name = {table.name: df for table, df in parents.items()}

    def check_foreign_key(table: Table, field: Field) -> DataFrame:
        missing = materialize(
            missing_ids(tables[table], parents_by_name[field.parent], field.name)
        )
        candidates = join_on_id_block(tables[table], missing, field.name, "inner")
        return build_findings(
            candidates.filter(has_id(BITS, field.name)),
            table,
            "FOREIGN_KEY",
            [field.name],
        )

    foreign_keys = [
        (table, field) for table in tables for field in table.fields if field.parent
    ]
    spark = next(iter(tables.values())).sparkSession
    return union_all(
        run_in_parallel(
            spark, *(partial(check_foreign_key, *pair) for pair in foreign_keys)
        )
    )


def _count_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*columns).count().filter(F.col("count") > 1)


def _find_duplicate_primary_keys(tables: AuditedTables) -> DataFrame:
    """Find duplicate ids: shuffle 64-id bitmaps, then search only blocks with more rows than ids."""
    ids = union_all(
        build_findings(df, table, "PRIMARY_KEY", [table.key])
        for table, df in tables.items()
    )
    blocks = ids.withColumn("block", F.shiftright("row_key", 6))
    distinct_count = F.bit_count(
        F.bit_or(bit_mask(F.pmod("row_key", F.lit(64)).cast("int")))
    )
    block_key = ["table_name", "block"]
    block_flags = blocks.groupBy(*block_key).agg(
        (F.count("*") > distinct_count).alias("has_repeat")
    )
    candidates = lookup(
        blocks, materialize(block_flags.filter("has_repeat")), block_key, "left_semi"
    )
    return _count_duplicates(candidates, ids.columns).drop("count")


def _check_rows(
    tables: AuditedTables, get_checks: Callable[[Table], Iterator[RowCheck]]
) -> DataFrame:
    return union_all(
        run_row_checks(df, F.lit(table.name), table.key, checks)
        for table, df in tables.items()
        if (checks := list(get_checks(table)))
    )


def value_checks(table: Table) -> Iterator[RowCheck]:
    """Yield row checks for the table's CHECK constraints, time formats and column widths."""
    for field in table.fields:
        if field.check:
            yield RowCheck("CHECK", field.name, ~F.expr(field.check))
        if field.type == TIME:
            yield RowCheck("TYPE", field.name, ~has_format(field.name, TIME))
        if field.width:
            yield RowCheck(
                "WIDTH", field.name, F.length(F.rtrim(field.name)) > field.width
            )


def _value_and_null_checks(table: Table) -> Iterator[RowCheck]:
    yield from value_checks(table)
    for field in table.fields:
        if not field.optional:
            yield RowCheck("NOT_NULL", field.name, F.isnull(field.name))


def _list_declared_constraints(table: Table) -> list[tuple[str, str]]:
    return [
        ("PRIMARY_KEY", table.key),
        *(("UNIQUE", ",".join(columns)) for columns in table.unique),
        *(("FOREIGN_KEY", field.name) for field in table.fields if field.parent),
        *((check.rule, check.column) for check in _value_and_null_checks(table)),
    ]
