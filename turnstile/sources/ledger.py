"""Track which feed rows have been processed.

A job commits its processed keys in the same ``publish`` call as its other writes. This gives
exactly-once processing across restarts and reruns, even if the feed grows between runs.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from turnstile.operators.rows import within_range_of
from turnstile.sources.database import Database
from turnstile.sources.writes import Append, Write


@dataclass(frozen=True)
class Ledger:
    """A table that stores the ``key`` of every processed row."""

    table: str
    key: str

    def pending(self, db: Database, df: DataFrame) -> DataFrame:
        """Return unprocessed rows, reading only the ledger files in the key range of ``df``."""
        if not db.has(self.table):
            return df
        processed_keys = db.table(self.table).filter(within_range_of(df, self.key))
        return df.join(processed_keys, self.key, "left_anti")

    def record(self, df: DataFrame) -> Write:
        return Append(self.table, df.select(self.key))


# Shared by all jobs that process desk requests or apply row changes, so a row processed by one
# job is skipped by the others.
HANDLED_CALLS = Ledger("handled_calls", "request_id")
HANDLED_CHANGES = Ledger("handled_changes", "change_id")
