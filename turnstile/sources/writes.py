"""Table write operations accepted by ``Database.publish``.

``month_of`` names a date or timestamp column used to partition the rows by month.
Once a table is partitioned or clustered, later writes preserve that layout.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Write:
    table: str
    rows: DataFrame
    month_of: str | None = field(default=None, kw_only=True)


@dataclass(frozen=True)
class Append(Write):
    """Append rows without reading or rewriting the table's existing files."""


@dataclass(frozen=True)
class Replace(Write):
    """Overwrite the table, range-partitioning and sorting by ``cluster_by`` if set."""

    cluster_by: Sequence[str] = ()


@dataclass(frozen=True)
class ReplaceWithDeletes(Replace):
    """Overwrite a stored table, keeping its ID high-water mark so deleted IDs are never reused."""


@dataclass(frozen=True)
class ReplaceMonths(Write):
    """Overwrite only the monthly partitions listed in ``months`` or present in the rows."""

    months: Sequence[str] = ()


@dataclass(frozen=True)
class Upsert(Write):
    """Upsert rows by ``key`` without rewriting the rest of the table."""

    key: Sequence[str]
