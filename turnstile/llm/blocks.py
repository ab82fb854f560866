"""DataFrames that pack many entries into each row as compressed arrays.

One Spark row per n-gram or graph edge takes several times the size of the corpus in shuffle files.
Operators that work at that grain therefore store their entries in task-sized *blocks* and exchange
them in *messages*: one row with all the entries that one block sends to another. Spark shuffles the
messages and cogroups them with the stored blocks, which are bucketed and need no shuffle.

Blocks and messages share a schema: the owning or destination ``block``, a ``topic`` that
identifies the kind of entries, the entry count ``size``, and the encoded arrays in ``data``.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from turnstile.llm.arrays import is_run_start, mix64, concat_ranges
from turnstile.llm.frames import releasing_shuffles, get_shuffle_partitions
from turnstile.sources.files import ManagedFolder
from turnstile.sources.scratch import scratch_folder

BLOCK_ENTRIES_SETTING = "spark.turnstile.llm.blockEntries"
FAN_OUT_SETTING = "spark.turnstile.llm.fanOut"

_ARROW_SCHEMA = pa.schema(
    {"block": pa.int64(), "topic": pa.string(), "size": pa.int64(), "data": pa.binary()}
)
MESSAGE_SCHEMA = from_arrow_schema(_ARROW_SCHEMA)

# Values are large and already compressed, so let Parquet start a new page after any row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}

# Each bucket is one task. A few blocks per bucket amortize the task startup overhead.
_BLOCKS_PER_BUCKET = 5

ColumnArrays = dict[str, np.ndarray]


class BlockMessage(NamedTuple):
    block: int
    topic: str
    size: int
    data: bytes


def get_entries_per_block(spark: SparkSession) -> int:
    """Return the target number of words, n-grams or vector components per block."""
    return int(spark.conf.get(BLOCK_ENTRIES_SETTING, str(1 << 20)))


def take(columns: ColumnArrays, rows: np.ndarray | slice) -> ColumnArrays:
    return {name: values[rows] for name, values in columns.items()}


def encode_message(block_id: int, topic: str, columns: ColumnArrays) -> BlockMessage:
    """Compress arrays into a message as byte planes, omitting leading all-zero planes."""
    layout, planes = {}, []
    for name, values in columns.items():
        bits = np.ascontiguousarray(values).reshape(-1).view(f"<u{values.itemsize}")
        width = math.ceil(int(bits.max(initial=0)).bit_length() / 8)
        layout[name] = values.dtype.str, values.shape, width
        planes += [
            bits.view(np.uint8)[byte :: values.itemsize].copy() for byte in range(width)
        ]
    stream = zstandard.ZstdCompressor(level=1).compressobj(sum(map(len, planes)))
    data = [json.dumps(layout).encode(), b"\n"]
    for plane in planes:
        data += stream.compress(plane), stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
    size = len(next(iter(columns.values())))
    return BlockMessage(int(block_id), topic, size, b"".join([*data, stream.flush()]))


def _decode_columns(data: bytes) -> ColumnArrays:
    layout, _, frame = data.partition(b"\n")
    planes = np.frombuffer(zstandard.decompress(frame), np.uint8)
    columns = {}
    for name, (dtype, shape, width) in json.loads(layout).items():
        values = columns[name] = np.zeros(shape, dtype)
        for byte in range(width):
            values.reshape(-1).view(np.uint8)[byte :: values.itemsize] = planes[
                : values.size
            ]
            planes = planes[values.size :]
    return columns


def messages_to_arrow(messages: Iterator[BlockMessage]) -> pa.Table:
    return pa.Table.from_pylist(
        [message._asdict() for message in messages], _ARROW_SCHEMA
    )


class BlockContents(Mapping):
    """One block's entries by topic. Columns missing from some messages are zero-filled."""

    def __init__(self, *tables: pa.Table):
        self._parcels = defaultdict(list)
        for table in tables:
            for topic, data in zip(table["topic"].to_pylist(), table["data"]):
                self._parcels[topic].append(data)
        self._parcels.default_factory = None

    def __getitem__(self, topic: str) -> ColumnArrays:
        # Messages arrive in arbitrary order; sort them so that task retries are deterministic.
        parts = [
            _decode_columns(data)
            for data in sorted(payload.as_py() for payload in self._parcels[topic])
        ]
        if len(parts) == 1:
            return parts[0]
        dtypes = {name: values.dtype for part in parts for name, values in part.items()}
        sizes = [len(next(iter(part.values()))) for part in parts]
        for part, size in zip(parts, sizes):
            part.update(
                {name: np.zeros(size, dtypes[name]) for name in dtypes.keys() - part}
            )
        return {
            name: np.concatenate([part.pop(name) for part in parts]) for name in dtypes
        }

    def __contains__(self, topic: object) -> bool:
        return topic in self._parcels

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._parcels))

    def __len__(self) -> int:
        return len(self._parcels)


# A function that processes one block, yielding messages or dicts of output columns.
BlockFunction = Callable[[int, BlockContents], Iterator]


@dataclass(frozen=True)
class BlockRouter:
    """Routes entries to one of approximately ``blocks`` blocks.

    Each sender emits at most about ``fan_out`` messages, so messages stay large regardless of the
    block count. With more blocks than that, entries are regrouped at intermediate hops, costing
    one extra shuffle for each additional factor of ``fan_out``.
    """

    blocks: int
    fan_out: int

    def send(
        self,
        sender: int,
        topic: str,
        targets: np.ndarray,
        columns: ColumnArrays,
        hop: int = 1,
    ) -> Iterator[BlockMessage]:
        """Yield messages that route each entry towards its destination block in ``targets``."""
        stride = self.fan_out**hop
        if stride < self.blocks:
            relay = int(mix64(np.array([sender]))[0]) % math.ceil(self.blocks / stride)
            columns = columns | {"to": targets}
            targets = targets % stride + stride * relay
        if (targets[1:] < targets[:-1]).any():
            run_starts = np.flatnonzero(is_run_start(targets))
            run_order = np.argsort(targets[run_starts], kind="stable")
            order = concat_ranges(
                run_starts[run_order],
                np.diff(run_starts, append=len(targets))[run_order],
            )
            columns = take(columns, order)
            targets = targets[order]
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start(targets)), len(targets)]
        ):
            yield encode_message(
                targets[start], topic, take(columns, slice(start, end))
            )

    def relay(self, hop: int) -> BlockFunction:
        def forward_messages(block_id, contents):
            for topic, columns in contents.items():
                if "to" in columns:
                    yield from self.send(
                        block_id, topic, columns.pop("to"), columns, hop
                    )
                else:
                    yield encode_message(block_id, topic, columns)

        return forward_messages


def create_router(spark: SparkSession, num_entries: float) -> BlockRouter:
    """Create a router sized for ``num_entries``, using smaller blocks if cores would be idle."""
    min_blocks = num_entries / get_entries_per_block(spark)
    num_blocks = max(
        1, min_blocks, min(8 * min_blocks, spark.sparkContext.defaultParallelism)
    )
    return BlockRouter(
        math.ceil(num_blocks), max(2, int(spark.conf.get(FAN_OUT_SETTING, "1024")))
    )


def deliver(messages: DataFrame, router: BlockRouter) -> DataFrame:
    """Forward messages from ``router.send`` through any intermediate hops."""
    hop = 1
    while router.fan_out**hop < router.blocks:
        hop += 1
        messages = map_blocks(messages, router.relay(hop))
    return messages


def map_blocks(
    df: DataFrame,
    func: BlockFunction,
    messages: DataFrame | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Apply ``func`` to each block of ``df``, cogrouped with the ``messages`` delivered to it.

    Without a ``schema``, ``func`` must yield messages.
    """
    arrow_schema = schema and to_arrow_schema(schema)

    def process_block(key, *tables):
        outputs = func(key[0].as_py(), BlockContents(*tables))
        if arrow_schema is None:
            return messages_to_arrow(outputs)
        batches = [pa.record_batch(columns, schema=arrow_schema) for columns in outputs]
        return pa.Table.from_batches(batches, arrow_schema)

    grouped = df.groupBy("block")
    if messages is None:
        return grouped.applyInArrow(
            lambda key, table: process_block(key, table), schema or MESSAGE_SCHEMA
        )
    cogrouped = grouped.cogroup(messages.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda key, table, incoming: process_block(key, table, incoming),
        schema or MESSAGE_SCHEMA,
    )


@dataclass(frozen=True)
class Blocks:
    """Blocks stored in the shared scratch folder. As a context manager, deletes them on exit."""

    rows: DataFrame
    router: BlockRouter
    folders: tuple[ManagedFolder, ...]

    def apply(
        self,
        func: BlockFunction,
        messages: DataFrame | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block, together with the ``messages`` sent to it by the router."""
        delivered = None if messages is None else deliver(messages, self.router)
        return map_blocks(self.rows, func, delivered, schema)

    def only(self, *topics: str) -> "Blocks":
        """Filter the blocks to ``topics`` so that other topics are not read."""
        return Blocks(
            self.rows.where(F.col("topic").isin(*topics)), self.router, self.folders
        )

    def size(self, topic: str) -> int:
        """Return the number of entries in a topic."""
        return (
            self.rows.where(F.col("topic") == topic).agg(F.sum("size")).first()[0] or 0
        )

    def save(self, path: str) -> None:
        self.rows.write.options(**_PARQUET_OPTIONS).partitionBy("topic").parquet(path)

    def drop(self) -> None:
        for folder in self.folders:
            folder.remove()

    def __or__(self, other: "Blocks") -> "Blocks":
        # Spark preserves bucketing in a union of filtered scans, but fails on unfiltered scans.
        combined = self.rows.union(other.rows).where(F.col("size") > 0)
        return Blocks(combined, self.router, self.folders + other.folders)

    def __enter__(self) -> "Blocks":
        return self

    def __exit__(self, *_) -> None:
        self.drop()


def store_blocks(df: DataFrame, router: BlockRouter) -> Blocks:
    """Write blocks to a scratch table, bucketed by block to avoid shuffling them again."""
    spark = df.sparkSession
    folder = scratch_folder(spark)
    table_name = f"turnstile_{uuid4().hex}"
    num_tasks = max(
        router.blocks // _BLOCKS_PER_BUCKET, 2 * spark.sparkContext.defaultParallelism
    )
    num_buckets = min(2 * router.blocks - 1, num_tasks, get_shuffle_partitions(spark))
    writer = df.write.format("parquet").options(path=folder.path, **_PARQUET_OPTIONS)
    with releasing_shuffles(spark):
        writer.bucketBy(num_buckets, "block").saveAsTable(table_name)
    # Bucketing metadata is only in the catalog, but Spark needs the entry only to plan the read.
    stored = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return Blocks(stored, router, (folder,))
