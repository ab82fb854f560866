"""A tokenized corpus stored as blocks, for operators that scan it several times.

Each block has two topics. ``words`` holds the block's ``distinct`` word hashes, every word as an
``index`` into them, and each document's word ``count``. ``rows`` holds the documents' packed
columns.
"""

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.arrays import group_hashes
from turnstile.llm.blocks import (
    MESSAGE_SCHEMA,
    Blocks,
    BlockContents,
    get_entries_per_block,
    encode_message,
    messages_to_arrow,
    create_router,
    store_blocks,
)
from turnstile.llm.words import split_batches, word_hashes

_BYTES_PER_WORD = 6

# A prime larger than any task's block count, so block ids are unique and evenly distributed.
_BLOCKS_PER_TASK = 1_000_003


def estimate_word_count(docs: DataFrame) -> float:
    """Estimate the total word count from the text size in bytes."""
    total_bytes = docs.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 1)).first()[0]
    return (total_bytes or 0) / _BYTES_PER_WORD


def build_word_blocks(docs: DataFrame, estimated_words: float) -> Blocks:
    """Tokenize documents and store them as blocks. Expects ``text`` and, optionally, ``row``."""
    block_bytes = get_entries_per_block(docs.sparkSession) * _BYTES_PER_WORD

    def encode_partition(batches):
        first_block_id = TaskContext.get().partitionId() * _BLOCKS_PER_TASK
        for block_id, batch in enumerate(
            split_batches(batches, block_bytes), first_block_id
        ):
            yield from messages_to_arrow(_encode_block(block_id, batch)).to_batches()

    return store_blocks(
        docs.mapInArrow(encode_partition, MESSAGE_SCHEMA),
        create_router(docs.sparkSession, estimated_words),
    )


def read_packed_rows(contents: BlockContents) -> pa.Array:
    """Deserialize the packed ``row`` of each document in a block."""
    return pa.ipc.open_stream(contents["rows"]["stream"].tobytes()).read_next_batch()[
        "row"
    ]


def _encode_block(block_id: int, batch: pa.RecordBatch):
    hashes, counts = word_hashes(batch["text"])
    word_groups = group_hashes(hashes)
    columns = {
        "index": word_groups.numbers(),
        "distinct": word_groups.keys,
        "count": counts,
    }
    yield encode_message(block_id, "words", columns)
    if "row" in batch.schema.names:
        rows = batch.select(["row"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema) as stream:
            stream.write_batch(rows)
        yield encode_message(
            block_id, "rows", {"stream": np.frombuffer(sink.getvalue(), np.uint8)}
        )
