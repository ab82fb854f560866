"""Pack document pieces into training sequences using first-fit decreasing bin packing.

The pieces are shuffled and split into fixed-size groups, and each group is packed independently. A
random group has the same length distribution as the corpus, so it packs about as well as the whole
corpus would, while a task never holds more than one group in memory.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from turnstile.llm.arrays import is_run_start, concat_ranges, start_offsets
from turnstile.llm.frames import (
    pack_row,
    packed_row_schema,
    get_shuffle_partitions,
    unpack_row,
)
from turnstile.llm.tokens import TOKEN_DTYPE, ids_to_binary

# A sequence id has the partition id in its high bits and a per-task counter in this many low bits.
_SEQUENCE_BITS = 33


@dataclass(frozen=True)
class Packing:
    """Configuration for packing groups of ``group_size`` pieces into ``capacity``-token sequences.

    ``documents`` is the approximate document count. When set, a small corpus is not spread over
    more partitions than it has groups, which would leave each task too few pieces to pack well.
    """

    capacity: int = 2048
    group_size: int = 4096
    documents: int | None = None
    seed: int = 0


def first_fit_decreasing(
    lengths: Sequence[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Return each item's bin and offset, placing items longest first in the first bin that fits.

    The bins are the leaves of a tournament tree, whose inner nodes hold the maximum free space in
    their subtree.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(f"a piece is longer than the capacity of {capacity}")
    num_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins = [0] * len(lengths)
    offsets = [0] * len(lengths)
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length, node = lengths[item], 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins[item], offsets[item] = node - num_leaves, capacity - free_space[node]
        free_space[node] -= length
        while node > 1 and free_space[node // 2] != (
            max_free := max(free_space[node], free_space[node ^ 1])
        ):
            node //= 2
            free_space[node] = max_free
    return bins, offsets


def place_pieces(pieces: DataFrame, config: Packing = Packing()) -> DataFrame:
    """Assign each piece from ``tokenize_into_pieces`` a ``sequence_id`` and an ``offset`` in it.

    Only ``doc_id``, ``start`` and ``length`` are required. Offsets leave no gaps, and sequence ids
    are unique but not consecutive. Null ids and duplicate rows are packed like any others.
    """
    shuffled = _shuffle_pieces(pieces, config)

    def assign_positions(batches):
        for rows, sequence_ids, offsets in _pack_groups(batches, config):
            yield pa.record_batch(
                {"row": rows, "sequence_id": sequence_ids, "offset": offsets}
            )

    return unpack_row(
        shuffled.mapInArrow(
            assign_positions,
            packed_row_schema(shuffled, "sequence_id long, offset long"),
        )
    )


def pack_sequences(
    pieces: DataFrame, config: Packing = Packing(), pad_id: int = 0
) -> DataFrame:
    """Build the training sequences that ``place_pieces`` describes, using the same single shuffle.

    Each row has a ``sequence_id``, its unpadded ``length``, its ``ids`` padded to ``capacity``,
    and the ``starts``, ``lengths`` and ``doc_ids`` of its pieces, in order.
    """
    shuffled = _shuffle_pieces(
        pieces.select("doc_id", "start", "length", "ids"), config
    )

    def assemble_sequences(batches):
        for rows, sequence_ids, offsets in _pack_groups(batches, config):
            sort_order = np.lexsort((offsets, sequence_ids))
            sequence_starts = np.flatnonzero(is_run_start(sequence_ids[sort_order]))
            for indices in np.split(sort_order, sequence_starts[256::256]):
                yield _build_sequences(
                    rows.take(indices), sequence_ids[indices], config.capacity, pad_id
                )

    columns = "sequence_id long, length long, ids binary, starts array<long>, lengths array<long>"
    schema = StructType.fromDDL(columns).add(
        "doc_ids", ArrayType(pieces.schema["doc_id"].dataType)
    )
    return shuffled.mapInArrow(assemble_sequences, schema)


def _shuffle_pieces(pieces: DataFrame, config: Packing) -> DataFrame:
    """Repartition the pieces round-robin as ``row`` structs, in random order in each partition."""
    num_partitions = get_shuffle_partitions(pieces.sparkSession)
    if config.documents is not None:
        num_partitions = min(num_partitions, config.documents // config.group_size + 1)
    sort_key = F.xxhash64(F.lit(config.seed), "row.doc_id", "row.start")
    return (
        pieces.select(pack_row(pieces))
        .repartition(num_partitions)
        .sortWithinPartitions(sort_key)
    )


def _iter_groups(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.StructArray]:
    """Yield groups of ``size`` rows. The last includes any remainder too small to pack well."""
    buffer = []
    for batch in batches:
        buffer.append(batch["row"])
        while sum(map(len, buffer)) > size + size // 4:
            rows = pa.chunked_array(buffer)
            yield rows[:size].combine_chunks()
            buffer = rows[size:].chunks
    if buffer:
        yield pa.concat_arrays(buffer)


def _pack_groups(
    batches: Iterable[pa.RecordBatch], config: Packing
) -> Iterator[tuple[pa.StructArray, np.ndarray, np.ndarray]]:
    next_sequence_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
    for rows in _iter_groups(batches, max(1, config.group_size)):
        bins, offsets = first_fit_decreasing(
            rows.field("length").to_pylist(), config.capacity
        )
        yield rows, next_sequence_id + np.array(bins), np.array(offsets)
        next_sequence_id += max(bins) + 1


def _build_sequences(
    pieces: pa.StructArray, sequence_ids: np.ndarray, capacity: int, pad_id: int
) -> pa.RecordBatch:
    sequence_starts = np.flatnonzero(is_run_start(sequence_ids))
    lengths = np.add.reduceat(pieces.field("length").to_numpy(), sequence_starts)
    padded_lengths = np.full(len(sequence_starts), capacity)
    ids = np.full(padded_lengths.sum(), pad_id, TOKEN_DTYPE)
    token_bytes = b"".join(pieces.field("ids").to_pylist())
    ids[concat_ranges(start_offsets(padded_lengths), lengths)] = np.frombuffer(
        token_bytes, TOKEN_DTYPE
    )
    list_offsets = pa.array(np.append(sequence_starts, len(pieces)), pa.int32())
    piece_columns = {
        f"{name}s": pa.ListArray.from_arrays(list_offsets, pieces.field(name))
        for name in ("start", "length", "doc_id")
    }
    sequence_columns = {
        "sequence_id": sequence_ids[sequence_starts],
        "length": lengths,
        "ids": ids_to_binary(ids, padded_lengths),
    }
    return pa.record_batch(sequence_columns | piece_columns)
