"""Common output schema for constraint audits: table_name, rule, column_names, row_key."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.schema import Table


class RowCheck(NamedTuple):
    """A row-level validation rule on one column. ``broken`` is true for rows that violate it."""

    rule: str
    column: str
    broken: Column


def build_findings(
    invalid_rows: DataFrame, table: Table, rule: str, columns: Iterable[str]
) -> DataFrame:
    """Return one finding for each row in ``invalid_rows``."""
    return invalid_rows.select(
        F.lit(table.name).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.lit(",".join(columns)).alias("column_names"),
        F.col(table.key).alias("row_key"),
    )


def run_row_checks(
    df: DataFrame, table_name: Column, key: str, checks: Iterable[RowCheck]
) -> DataFrame:
    """Run all checks in a single scan and return one finding per row and failed check."""
    results = (
        F.when(
            is_violated,
            F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_names")),
        )
        for rule, column, is_violated in checks
    )
    violations = df.withColumn("finding", F.explode(F.array(*results))).filter(
        F.isnotnull("finding")
    )
    return violations.select(
        table_name.alias("table_name"), "finding.*", F.col(key).alias("row_key")
    )
