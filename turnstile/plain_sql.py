"""Load the reference SQL queries stored alongside the jobs.

If a single query can express a job's output for its default arguments, it is stored as
``<job>.sql`` in the job's directory. The queries use DuckDB's dialect and are not optimized for
scale. Tests compare job output against them.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def plain_sql(job: Callable) -> str | None:
    """Return the reference SQL for a job, or None if it has none."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
