"""Aggregation and equi-joins for block tables sharded by key.

A ``key`` column holds 64-bit hashes, or is a matrix whose rows are hashed. Each shard owns a hash
range and keeps its entries sorted by hash. A block sends each distinct key only once, so frequent
keys do not cause shard skew.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from turnstile.llm.arrays import (
    is_run_start,
    search_sorted_keys,
    group_hashes,
    hash_rows,
)
from turnstile.llm.blocks import (
    Blocks,
    ColumnArrays,
    BlockContents,
    BlockMessage,
    BlockRouter,
    deliver,
    encode_message,
    map_blocks,
    store_blocks,
    take,
)

_ASKED, _ANSWERED = "asked ", "answered "


def hash_to_shard(hashes: np.ndarray, router: BlockRouter) -> np.ndarray:
    return ((hashes >> 32) * router.blocks >> 32).view(np.int64)


def sum_by_key(columns: ColumnArrays) -> tuple[np.ndarray, ColumnArrays]:
    """Sum the value columns by key. Return the sorted key hashes and the keys with their sums."""
    groups = group_hashes(_hash_keys(columns["key"]))
    sums = {
        name: groups.sums(values) for name, values in columns.items() if name != "key"
    }
    return groups.keys, {"key": columns["key"].take(groups.firsts(), axis=0)} | sums


def send_partial_sums(
    router: BlockRouter, sender: int, topic: str, columns: ColumnArrays
) -> Iterator[BlockMessage]:
    """Sum a block's entries by key, and send each partial sum to its key's shard."""
    hashes, sums = sum_by_key(columns)
    return router.send(sender, topic, hash_to_shard(hashes, router), sums)


def add_up(shard: int, contents: BlockContents) -> Iterator[BlockMessage]:
    """Sum a shard's existing and incoming entries by key, for each topic."""
    for topic in contents:
        yield encode_message(shard, topic, sum_by_key(contents[topic])[1])


def store_sums(messages: DataFrame, router: BlockRouter) -> Blocks:
    """Aggregate the messages from ``send_partial_sums`` and store the totals as a sharded table."""
    return store_blocks(map_blocks(deliver(messages, router), add_up), router)


def reshard(table: Blocks, router: BlockRouter) -> Blocks:
    """Copy a table into a different number of shards."""

    def redistribute_shard(shard, contents):
        for topic in contents:
            yield from send_partial_sums(router, shard, topic, contents[topic])

    return store_sums(table.apply(redistribute_shard), router)


def join_table(
    blocks: Blocks,
    table: Blocks,
    keys_of: Callable[[BlockContents], Iterator[tuple[str, np.ndarray]]],
    then: Callable[[int, BlockContents, dict[str, ColumnArrays]], Iterator],
    schema: StructType | None = None,
) -> DataFrame:
    """Look up each block's keys in a sharded table, and call ``then`` on the block with the results.

    ``keys_of`` yields (topic, keys) pairs to look up in the table. For each topic, ``then`` receives
    the table's columns in the order of those keys, with zeros for missing keys.
    """
    request_router = table.router
    reply_router = blocks.router

    def send_requests(block, contents):
        for topic, keys in keys_of(contents):
            hashes = np.sort(_hash_keys(keys))
            distinct_hashes = hashes[is_run_start(hashes)]
            columns = {"key": distinct_hashes} | build_reply_address(
                block, len(distinct_hashes)
            )
            yield from request_router.send(
                block,
                _ASKED + topic,
                hash_to_shard(distinct_hashes, request_router),
                columns,
            )

    def handle_requests(shard, contents):
        for topic in contents:
            if _ASKED + topic in contents:
                request = contents[_ASKED + topic]
                entries = contents[topic]
                rows, found = search_sorted_keys(
                    _hash_keys(entries.pop("key")), request["key"]
                )
                hits = np.flatnonzero(found)
                reply = take(entries, rows[hits]) | {"slot": request["slot"][hits]}
                yield from reply_router.send(
                    shard, _ANSWERED + topic, request["sender"][hits], reply
                )

    def handle_replies(block, contents):
        results = {
            topic: _restore_key_order(contents.get(_ANSWERED + topic, {}), keys)
            for topic, keys in keys_of(contents)
        }
        return then(block, contents, results)

    return blocks.apply(
        handle_replies,
        table.apply(handle_requests, blocks.apply(send_requests)),
        schema,
    )


def build_reply_address(block: int, num_entries: int) -> ColumnArrays:
    """Build the columns used to route replies: the ``sender`` block and each entry's ``slot``."""
    return {
        "sender": np.full(num_entries, block),
        "slot": np.arange(num_entries, dtype=np.int32),
    }


def _restore_key_order(reply: ColumnArrays, keys: np.ndarray) -> ColumnArrays:
    num_keys = len(keys)
    results = defaultdict(lambda: np.zeros(num_keys, np.int64))
    groups = group_hashes(_hash_keys(keys))
    slots = reply.pop("slot", None)
    group_ids = groups.numbers().astype(np.intp)
    for name, values in reply.items():
        values_by_slot = np.zeros((len(groups.keys), *values.shape[1:]), values.dtype)
        values_by_slot[slots] = values
        results[name] = values_by_slot.take(group_ids, axis=0)
    return results


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    return keys if keys.ndim == 1 else hash_rows(keys)
