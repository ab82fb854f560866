"""Run file streams against the database with exactly-once semantics.

The streams must accept arbitrarily late data, so no watermark could evict rows from a state store.
State is kept in tables instead, and each micro-batch writes only the rows it affects.
A batch's writes and its ID are committed in one manifest. On restart, Spark replays the last
batch, which is either skipped or applied for the first time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from turnstile.schema import Table
from turnstile.sources.database import Database
from turnstile.sources.files import FileSystem
from turnstile.sources.scratch import scratch_scope
from turnstile.sources.writes import Write


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings. Files are processed in order of modification time.

    By default the stream processes all available files and then stops. With a trigger
    ``interval``, such as "1 minute", it keeps running.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def read_stream(db: Database, feed: Table, pace: Pace) -> DataFrame:
    """Read the feed as a stream with its declared schema, from a single file or a directory."""
    file_name = f"{feed.name}.parquet"
    if file_name not in FileSystem(db.spark, db.source_dir).names(db.source_dir):
        raise FileNotFoundError(f"{db.source_dir} has no {file_name}")
    reader = db.spark.readStream.schema(feed.ddl)
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    # The braces make the path a glob, which unlike a plain path may match a single file.
    return reader.parquet(f"{db.source_dir}/{{{file_name}}}")


def run_stream(
    db: Database,
    stream_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], Sequence[Write]],
    pace: Pace,
) -> None:
    """Commit the writes from ``process_batch`` per micro-batch, resuming from the checkpoint."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > db.last_batch(stream_name):
            with scratch_scope():
                db.publish(*process_batch(batch_df), batches={stream_name: batch_id})

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(commit_batch)
        .trigger(**trigger)
        .option("checkpointLocation", f"{db.out_dir}/streams/{stream_name}")
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
