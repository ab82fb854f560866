"""Tests for the array utilities and sharded tables that the operators are built on."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.gyms import records
from tests.llm.corpora import tokenize_words
from turnstile.llm.arrays import group_hashes
from turnstile.llm.blocks import (
    BlockContents,
    BlockRouter,
    encode_message,
    messages_to_arrow,
)
from turnstile.llm.corpus import estimate_word_count, build_word_blocks
from turnstile.llm.frames import with_cumulative_offset
from turnstile.llm.keyed import join_table, send_partial_sums, store_sums
from turnstile.llm.words import split_batches, word_hashes

TEXTS = st.lists(
    st.none() | st.text("abAB é\t\n\x0b\x00\x1c\u00a0", max_size=40), min_size=1
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_hashes_match_iff_words_match(texts):
    hashes, counts = word_hashes(pa.array([None, *texts], pa.string())[1:])
    words = [word for text in texts for word in tokenize_words(text)]
    assert counts.tolist() == [len(tokenize_words(text)) for text in texts]
    assert (
        len(set(zip(words, hashes.tolist())))
        == len(set(words))
        == len(set(hashes.tolist()))
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 60))
def test_split_batches_preserves_rows(texts, batch_size):
    batches = list(
        split_batches(
            [pa.record_batch({"text": pa.array(texts, pa.string())})], batch_size
        )
    )
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert all(len(batch) for batch in batches)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9) | st.integers(2**64 - 3, 2**64 - 1)))
def test_group_hashes_sorts_stably_when_only_low_bits_differ(numbers):
    values = np.array(numbers, np.uint64)
    groups = group_hashes(values)
    assert groups.order.tolist() == np.argsort(values, kind="stable").tolist()
    assert groups.keys[groups.numbers()].tolist() == numbers


def test_message_encoding_round_trips_arrays():
    columns = {
        "key": np.array([[1, -2], [3, 2**40]]),
        "none": np.zeros((2, 0), np.int64),
        "zero": np.zeros(2, np.int32),
        "real": np.array([0.1, np.inf], np.float32),
        "flag": np.array([True, False]),
    }
    decoded = BlockContents(messages_to_arrow([encode_message(0, "topic", columns)]))[
        "topic"
    ]
    for name, values in columns.items():
        np.testing.assert_array_equal(decoded[name], values, strict=True)


def test_router_limits_messages_per_sender_to_fan_out():
    router = BlockRouter(blocks=60, fan_out=4)
    destinations = np.arange(600) % 60
    messages = [
        msg
        for sender in range(60)
        for msg in router.send(sender, "t", destinations, {"goal": destinations})
    ]
    for hop in (2, 3):
        assert len(messages) <= 4 * 64
        inboxes = {
            msg.block: [other for other in messages if other.block == msg.block]
            for msg in messages
        }
        relayed = (
            router.relay(hop)(block, BlockContents(messages_to_arrow(inbox)))
            for block, inbox in inboxes.items()
        )
        messages = [msg for outbox in relayed for msg in outbox]
    assert sum(msg.size for msg in messages) == 60 * 600
    assert all(
        (BlockContents(messages_to_arrow([msg]))["t"]["goal"] == msg.block).all()
        for msg in messages
    )


def test_sums_and_joins_shuffle_only_messages(odd_docs, odd_rows):
    texts = odd_docs.select("text")
    with build_word_blocks(texts, estimate_word_count(texts)) as blocks:
        router = blocks.router

        def get_join_keys(contents):
            words = contents["words"]
            yield "counts", words["distinct"][words["index"]]

        def count_words(block, contents):
            topic, keys = next(get_join_keys(contents))
            return send_partial_sums(
                router, block, topic, {"key": keys, "n": np.ones(len(keys), np.int64)}
            )

        def emit_counts(block, contents, lookup_results):
            yield {"n": lookup_results["counts"]["n"]}

        with store_sums(blocks.apply(count_words), router) as table:
            joined = join_table(
                blocks, table, get_join_keys, emit_counts, StructType.fromDDL("n long")
            )
            plan = joined._jdf.queryExecution().executedPlan().toString()
            actual = Counter(row["n"] for row in records(joined))

    counts = Counter(word for row in odd_rows for word in tokenize_words(row["text"]))
    assert actual == Counter(n for n in counts.values() for _ in range(n))
    assert plan.count("Exchange") == (4 if router.blocks > router.fan_out else 2)
    assert all(
        folder.names(folder.path) == [] for folder in blocks.folders + table.folders
    )


def test_offsets_accumulate_across_slices_of_hot_key(cluster):
    df = cluster.range(200).withColumn("key", F.expr("if(id % 4 = 0, id, -1)"))
    actual = records(with_cumulative_offset(df, F.col("id"), ["id"], ["key"]))
    assert len(actual) == 200
    for row in actual:
        preceding_ids = [
            other["id"]
            for other in actual
            if other["key"] == row["key"] and other["id"] < row["id"]
        ]
        assert row["offset"] == sum(preceding_ids)
