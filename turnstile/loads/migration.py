"""Migrate all stored tables into an empty database, enforcing every constraint."""

from datetime import date
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.audits.constraints import value_checks
from turnstile.functions.bits import shift_left
from turnstile.functions.dates import as_date
from turnstile.functions.logic import any_of, first_match
from turnstile.functions.passes import date_range_error
from turnstile.functions.text import match_key
from turnstile.operators.claims import grant_claims
from turnstile.operators.id_sets import (
    BLOCK,
    flag_ids,
    has_id,
    id_bit,
    id_block,
    id_place,
    join_on_id_block,
)
from turnstile.operators.joins import flag_matches, lookup
from turnstile.operators.ordering import assign_ids, with_running_values
from turnstile.operators.parallel import run_in_parallel
from turnstile.operators.rows import union_all, update_where
from turnstile.schema import INPUT_TABLES, MEMBERS, PASSES, STORED_TABLES, VISITS, Table
from turnstile.sources.database import Database, FolderPath
from turnstile.sources.scratch import materialize
from turnstile.sources.writes import Replace

ID_MAP = "migrated_ids"
REJECTED = "refused_migration_rows"

_LOSSLESS_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


def migrate_database(
    spark: SparkSession, data_dir: FolderPath, *, out_dir: FolderPath | None = None
) -> DataFrame:
    """Load the stored tables into an empty ``out_dir`` with new ids from 1, and return the id map.

    Rows are rejected as BAD_VALUE, UNKNOWN_PARENT, PARENT_REFUSED or DUPLICATE (sharing a unique
    key with a loaded row that has a lower id). In addition to the declared constraints, a pass must
    end after it starts, ``person_id`` must be unique among members, and a pass allows one visit per
    day. Rejected rows are quarantined as JSON, and foreign keys in loaded rows are remapped. Reruns
    are idempotent and return the same map.
    """
    source = Database(spark, data_dir)
    target = Database(spark, data_dir, out_dir)
    if published := Database(spark, target.out_dir).published:
        if ID_MAP not in published:
            raise ValueError(f"{target.out_dir} is not empty")
        return target.table(ID_MAP)

    validated: dict[str, DataFrame] = {}
    sorter = TopologicalSorter(
        {t.name: _foreign_keys(t).values() for t in STORED_TABLES}
    )
    sorter.prepare()
    while names := sorter.get_ready():
        tasks = (
            partial(_validate_rows, source.table(n), INPUT_TABLES[n], validated)
            for n in names
        )
        validated |= zip(names, run_in_parallel(spark, *tasks))
        sorter.done(*names)

    outcomes = union_all(
        _build_outcomes(validated[table.name], table) for table in STORED_TABLES
    )
    rejected = outcomes.filter(F.isnull("new_id")).drop("new_id", "new_member_id")
    target.publish(
        *(
            Replace(table.name, _select_loaded_rows(validated[table.name], table))
            for table in STORED_TABLES
        ),
        Replace(REJECTED, rejected),
        Replace(ID_MAP, outcomes.drop("row_values")),
    )
    return target.table(ID_MAP)


def _foreign_keys(table: Table) -> dict[str, str]:
    return {field.name: field.parent for field in table.fields if field.parent}


def _validate_rows(
    rows: DataFrame, table: Table, judged: dict[str, DataFrame]
) -> DataFrame:
    """Add ``refusal`` (null if loaded) and ``new_<key>``, and remap loaded rows' foreign keys."""
    foreign_keys = _foreign_keys(table)
    for name, parent in foreign_keys.items():
        rows = _remap_foreign_key(rows, judged[parent], name)
    violations = [check.broken for check in value_checks(table)]
    if table is PASSES:
        violations.append(date_range_error().isNotNull())
    status = first_match(
        BAD_VALUE=any_of(violations),
        UNKNOWN_PARENT=any_of(
            F.isnotnull(name) & ~F.col(f"has_{name}") for name in foreign_keys
        ),
        PARENT_REFUSED=any_of(
            F.isnotnull(name) & F.isnull(f"new_{name}") for name in foreign_keys
        ),
    )
    remapped_cols = (f"new_{name}" for name in foreign_keys)
    rows = materialize(
        rows.select(*table.columns, *remapped_cols, status.alias("refusal"))
    )
    rows = _reject_duplicates(rows, table)
    is_loaded = F.isnull("refusal")
    rows = update_where(
        rows, is_loaded, {name: F.col(f"new_{name}") for name in foreign_keys}
    )
    rows = rows.select(*table.columns, "refusal")
    return assign_ids(rows, f"new_{table.key}", [table.key], where=is_loaded)


def _remap_foreign_key(rows: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Add ``has_<key>`` (whether the parent exists) and ``new_<key>`` (its new id, if loaded).

    New ids preserve the order of the old ones, so each id block needs only its first new id and a
    bitmap of its loaded rows. This keeps the mapping small enough to broadcast.
    """
    new_id_col = f"new_{key}"
    exists_col = f"has_{key}"
    blocks = parent.groupBy(id_block(key).alias(BLOCK)).agg(
        F.bit_or(id_bit(key)).alias("stored"),
        F.bit_or(F.when(F.isnotnull(new_id_col), id_bit(key))).alias("loaded"),
        F.min(new_id_col).alias("first"),
        _has_duplicate_ids(key),
    )
    blocks = materialize(blocks)
    if not blocks.filter("has_repeat").isEmpty():
        id_map = parent.select(key, new_id_col, F.lit(True).alias(exists_col))
        return lookup(rows, id_map, key).fillna({exists_col: False})
    lower_bits = F.bitwise_not(shift_left(F.lit(-1).cast("bigint"), id_place(key)))
    new_id = F.col("first") + F.bit_count(F.col("loaded").bitwiseAND(lower_bits))
    lookup_cols = {
        exists_col: has_id("stored", key),
        new_id_col: F.when(has_id("loaded", key), new_id),
    }
    return (
        join_on_id_block(rows, blocks, key)
        .withColumns(lookup_cols)
        .select(*rows.columns, *lookup_cols)
    )


def _has_duplicate_ids(key: str) -> Column:
    """Return an aggregate expression that checks whether an id block contains duplicate ids."""
    return (F.count(key) > F.bit_count(F.bit_or(id_bit(key)))).alias("has_repeat")


def _unique_keys(table: Table) -> list[list[Column]]:
    """Return the expressions for each unique key. A key with a null component is not enforced."""

    def normalize(name: str) -> Column:
        return match_key(name) if table.field(name).type == "string" else F.col(name)

    keys = [[F.concat_ws("/", *map(normalize, columns))] for columns in table.unique]
    if table is MEMBERS:
        keys.append([F.col("person_id")])
    if table is VISITS:
        keys.append(
            [F.col("pass_id"), F.ifnull(as_date("entered_at"), F.lit(date.max))]
        )
    return keys


def _reject_duplicates(rows: DataFrame, table: Table) -> DataFrame:
    """Mark otherwise valid rows that violate a unique key as DUPLICATE.

    Multiple keys are claimed atomically, so a row rejected on one key does not reserve another.
    """
    keys = _unique_keys(table)
    valid_rows = rows.filter(F.isnull("refusal"))
    if not keys:
        return rows
    if len(keys) == 1:
        flagged = _flag_duplicates(rows, keys[0], table.key)
        is_duplicate = F.col("later")
    else:
        string_keys = (key.cast("string") for (key,) in keys)
        prefixed_keys = F.array(
            *(F.concat(F.lit(f"{n}:"), key) for n, key in enumerate(string_keys))
        )
        granted = grant_claims(
            valid_rows.select(table.key, F.explode(prefixed_keys)).toDF(
                "claimant", "key"
            )
        )
        accepted_ids = granted.select(F.col("claimant").alias(table.key))
        flagged = flag_ids(rows, accepted_ids, table.key, "won")
        is_duplicate = ~F.col("won")
    rejection_reason = F.coalesce("refusal", first_match(DUPLICATE=is_duplicate))
    return flagged.withColumn("refusal", rejection_reason).select(*rows.columns)


def _flag_duplicates(rows: DataFrame, key: list[Column], id_col: str) -> DataFrame:
    """Add ``later``, flagging valid rows that share their key with a valid row with a lower id.

    Only the key and id columns are sorted, not the full rows.
    """
    key_cols = {f"key_{n}": expr for n, expr in enumerate(key)}
    keyed_rows = rows.withColumns(key_cols)
    join_keys = [*key_cols, id_col]
    valid_keys = keyed_rows.filter(F.isnull("refusal")).select(*join_keys).dropna()
    with_prev_id = with_running_values(
        valid_keys, list(key_cols), [id_col], previous={"before": F.col(id_col)}
    )
    duplicates = with_prev_id.filter(F.col("before") < F.col(id_col))
    if (
        rows.groupBy(id_block(id_col))
        .agg(_has_duplicate_ids(id_col))
        .filter("has_repeat")
        .isEmpty()
    ):
        return flag_ids(rows, duplicates, id_col, "later")
    return flag_matches(keyed_rows, duplicates, join_keys, "later")


def _select_loaded_rows(rows: DataFrame, table: Table) -> DataFrame:
    loaded = rows.filter(F.isnull("refusal")).withColumn(
        table.key, F.col(f"new_{table.key}")
    )
    return loaded.select(*table.columns)


def _build_outcomes(rows: DataFrame, table: Table) -> DataFrame:
    member_id = F.expr(
        "member_id" if "member_id" in _foreign_keys(table) else "bigint(NULL)"
    )
    return rows.select(
        F.lit(table.name).alias("table_name"),
        F.col(table.key).alias("row_key"),
        F.coalesce("refusal", F.lit("LOADED")).alias("status"),
        F.col(f"new_{table.key}").alias("new_id"),
        F.when(F.isnull("refusal"), member_id).alias("new_member_id"),
        F.to_json(F.struct(*table.columns), _LOSSLESS_JSON_OPTIONS).alias("row_values"),
    )
