"""Helpers for building small test datasets and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from turnstile.schema import INPUT_TABLES, TIME, Table

# Maps each declared type to its Arrow type and the default for required columns that a test omits.
_ARROW_TYPES_AND_DEFAULTS = {
    "bigint": (pa.int64(), 1),
    "int": (pa.int32(), 0),
    "string": (pa.string(), "x"),
    "boolean": (pa.bool_(), True),
    "date": (pa.date32(), date(2025, 3, 1)),
    "timestamp_ntz": (pa.timestamp("us"), datetime(2025, 3, 1, 9)),
    "decimal(10,2)": (pa.decimal128(10, 2), Decimal(10)),
    TIME: (pa.string(), "09:00:00"),
}


class Gym:
    """A folder of Parquet tables that can be read without Spark."""

    def __init__(self, folder: Path):
        self.folder = folder

    @classmethod
    def write(cls, folder: Path, **tables: list[dict]) -> "Gym":
        """Write all input tables. Omitted tables are written empty; those set to None are skipped."""
        folder.mkdir(exist_ok=True)
        for name, table in INPUT_TABLES.items():
            if (rows := tables.get(name, [])) is not None:
                write_rows(folder / f"{name}.parquet", table, rows)
        return cls(folder)

    def rows(self, name: str, *kinds: str) -> list[dict]:
        """Return the table's rows deduplicated and sorted by key, optionally filtered by kind."""
        rows = self.by_id(name)
        return [
            rows[key] for key in sorted(rows) if not kinds or rows[key]["kind"] in kinds
        ]

    def by_id(self, name: str) -> dict[int, dict]:
        rows = pq.read_table(self.folder / f"{name}.parquet").to_pylist()
        return {row[INPUT_TABLES[name].key]: row for row in rows}

    def sql(self, statement: str) -> pa.Table:
        with duckdb.connect() as connection:
            for name in INPUT_TABLES:
                connection.read_parquet(
                    str(self.folder / f"{name}.parquet")
                ).create_view(name)
            return connection.sql(statement).to_arrow_table()


def write_rows(path: Path, table: Table, rows: list[dict]) -> None:
    """Write a Parquet file, defaulting omitted required fields. Keys default to 1-based row numbers."""
    defaults = {
        field.name: _ARROW_TYPES_AND_DEFAULTS[field.type][1]
        for field in table.fields
        if not field.optional
    }
    schema = pa.schema(
        {field.name: _ARROW_TYPES_AND_DEFAULTS[field.type][0] for field in table.fields}
    )
    filled_rows = [
        defaults | {table.key: row_number} | row
        for row_number, row in enumerate(rows, 1)
    ]
    pq.write_table(pa.Table.from_pylist(filled_rows, schema), path)


def records(rows: DataFrame | pa.Table) -> list[dict]:
    return (rows.toArrow() if isinstance(rows, DataFrame) else rows).to_pylist()


def to_sorted_tuples(rows: pa.Table) -> list[tuple]:
    return sorted(tuple(row.values()) for row in records(rows))


def values(rows: DataFrame, *columns: str) -> list:
    """Collect column values sorted by the DataFrame's first column, as tuples for multiple columns."""
    sorted_rows = sorted(records(rows), key=lambda row: row[rows.columns[0]])
    selected = [tuple(row[name] for name in columns) for row in sorted_rows]
    return selected if len(columns) > 1 else [value for (value,) in selected]


def assert_same_rows(actual: DataFrame | pa.Table, expected) -> None:
    """Assert that the rows match in any order, comparing only the columns in ``actual``."""
    columns = actual.schema.names

    def to_multiset(rows) -> Counter:
        row_values = ([row[name] for name in columns] for row in rows)
        return Counter(
            tuple(f"{v:.9f}" if isinstance(v, float) else v for v in row)
            for row in row_values
        )

    actual_counts = to_multiset(records(actual))
    expected_counts = to_multiset(expected)
    extra, missing = (
        sorted(rows, key=str)[:4]
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert not (extra or missing), f"{columns}\nunexpected: {extra}\nmissing: {missing}"


@contextmanager
def settings(spark, changed: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
