"""Persist intermediate results to shared storage so that they survive executor loss."""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from turnstile.sources.files import COMPRESSION, ManagedFolder

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{_local_folder()}"


@cache
def _local_folder() -> str:
    """Return a temporary directory for local sessions that is deleted on process exit."""
    temp_dir = tempfile.TemporaryDirectory(
        prefix="turnstile-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def new_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Allocate a unique directory path in shared storage."""
    return ManagedFolder(spark, f"{shared_folder(spark)}/turnstile/{purpose}")


def scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Allocate a directory that is deleted when the enclosing ``scratch_scope`` exits.

    Outside a scope, it is deleted on application exit.
    """
    folder = new_folder(spark, "scratch")
    scope = _scoped_folders.get()
    if scope is None:
        folder.remove_on_exit()
    else:
        scope.append(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in a ``scratch_folder`` and read them back.

    This truncates the lineage, avoids recomputation for multiple consumers and gives the optimizer
    accurate size statistics.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark)
    rows.write.parquet(folder.path, compression=COMPRESSION)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch tables created in the block on exit. Required for streaming jobs."""
    folders: list[ManagedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()
