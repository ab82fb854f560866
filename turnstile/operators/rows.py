"""Insert, update, delete and diff operations on immutable tables. Each returns a new DataFrame."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.dates import timestamp_literal, month_label
from turnstile.functions.logic import ColumnOrName, as_column, first_match
from turnstile.operators.joins import Keys, key_list, lookup
from turnstile.schema import NOW, Field, Table

_MATCHED = "_matched"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def default_value(field: Field, as_of: datetime) -> Column:
    """Return the value for a column omitted from an insert: its default, or null if it has none."""
    return (
        timestamp_literal(as_of)
        if field.default is NOW
        else F.lit(field.default).cast(field.spark_type)
    )


def apply_defaults(
    df: DataFrame, table: Table, as_of: datetime | None = None
) -> DataFrame:
    """Select ``table``'s columns, filling missing ones with defaults. Explicit nulls are preserved.

    ``as_of`` is required only if a missing column defaults to the insert timestamp.
    """
    input_columns = set(df.columns)
    missing_fields = [
        field for field in table.fields if field.name not in input_columns
    ]
    for field in missing_fields:
        if (field.default is None and not field.optional) or (
            field.default is NOW and not as_of
        ):
            raise ValueError(f"{table.name}.{field.name} needs a value")
    defaults = {field.name: default_value(field, as_of) for field in missing_fields}
    return df.withColumns(defaults).select(*table.columns)


def update_where(
    target: DataFrame, condition: Column, values: Mapping[str, object]
) -> DataFrame:
    """Set ``values`` in rows matching ``condition``. All expressions use the pre-update values."""
    return target.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def update_from(
    target: DataFrame, source: DataFrame, keys: Keys, values: Mapping[str, object]
) -> DataFrame:
    """Set ``values`` in rows whose key is in ``source``, which must be unique on ``keys``.

    The expressions may reference other source columns, which are dropped from the result.
    """
    joined = lookup(target, source.withColumn(_MATCHED, F.lit(True)), keys)
    return update_where(joined, F.col(_MATCHED), values).select(*target.columns)


def upsert_rows(target: DataFrame, source: DataFrame, keys: Keys) -> DataFrame:
    """Upsert ``source`` into ``target``, replacing all target rows with a matching key."""
    source_keys = source.select(*key_list(keys)).distinct()
    unchanged = lookup(target, source_keys, keys, "left_anti")
    return unchanged.select(*target.columns).unionByName(source.select(*target.columns))


def delete_rows(
    target: DataFrame, deletes: DataFrame, keys: Keys
) -> tuple[DataFrame, DataFrame]:
    """Return the remaining rows, and the deleted rows joined to their matches in ``deletes``."""
    return lookup(target, deletes, keys, "left_anti"), lookup(
        target, deletes, keys, "inner"
    )


def change_set(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Diff two versions of a table, returning the key, ``op``, ``old`` and ``new`` per changed row.

    The before and after images are structs of the non-key columns, null where the row is missing.
    """
    row_image = F.struct(*(column for column in before.columns if column != key))
    old, new = F.col("old"), F.col("new")
    joined = before.select(key, row_image.alias("old")).join(
        after.select(key, row_image.alias("new")), key, "full"
    )
    op = first_match(INSERT=old.isNull(), DELETE=new.isNull(), otherwise="UPDATE")
    return joined.filter(~old.eqNullSafe(new)).select(key, op.alias("op"), old, new)


def latest_per_key(df: DataFrame, keys: Keys, order: Sequence[str]) -> DataFrame:
    """Return the latest row per key. Partial aggregation reduces hot keys before the shuffle."""
    return _one_per_key(df, keys, order, F.max_by)


def earliest_per_key(df: DataFrame, keys: Keys, order: Sequence[str]) -> DataFrame:
    """Return the earliest row per key. Partial aggregation reduces hot keys before the shuffle."""
    return _one_per_key(df, keys, order, F.min_by)


def _one_per_key(df: DataFrame, keys: Keys, order: Sequence[str], agg_fn) -> DataFrame:
    keys = key_list(keys)
    payload = F.struct(*(column for column in df.columns if column not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(payload, F.struct(*order)).alias("picked")
    )
    return deduplicated.select(*keys, "picked.*")


def within_range_of(
    df: DataFrame, column: str, value: ColumnOrName | None = None
) -> Column:
    """Build a predicate that checks a value is between the min and max of ``column`` in ``df``.

    Applied to the other side of a join, it lets the scan skip files that cannot match.
    """
    data_type = df.schema[column].dataType
    bounds = df.agg(F.min(column).cast("string"), F.max(column).cast("string")).first()
    lower, upper = (F.lit(bound).cast(data_type) for bound in bounds)
    return as_column(column if value is None else value).between(lower, upper)


def distinct_months(df: DataFrame, column: str) -> list[str]:
    """Return the distinct months in a date or timestamp column, formatted as yyyy-MM."""
    return [month for (month,) in df.select(month_label(column)).distinct().collect()]
