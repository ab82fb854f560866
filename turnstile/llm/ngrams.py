"""Sharded tables of discounted n-gram counts, and their join to every token of a corpus.

A document is tokenized into its words, with A-Z lower-cased, followed by one end token. Start
markers pad the context of its first tokens. Words are encoded as ids, with smaller ids for frequent
words, so that an n-gram takes about two bytes per word in shuffles and tables.

The table of order n has one row per n-gram, with its ``count``. If the n-gram is the context of
longer n-grams, the row also has three sums over those: their counts (``total``), the mass removed
by discounting (``spare``), and the discounted counts of their suffixes (``covered``). The last two
are the numerator and the denominator of the context's backoff weight. They are fixed-point integers
in units of ``1 / FIXED_POINT_SCALE``, so their sums are exact and independent of aggregation order.
"""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import astuple, dataclass, replace
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnstile.llm.arrays import concat_ranges, start_offsets
from turnstile.llm.blocks import (
    MESSAGE_SCHEMA,
    Blocks,
    ColumnArrays,
    BlockContents,
    BlockRouter,
    deliver,
    encode_message,
    map_blocks,
    create_router,
    store_blocks,
)
from turnstile.llm.corpus import (
    read_packed_rows,
    estimate_word_count,
    build_word_blocks,
)
from turnstile.llm.frames import (
    pack_row,
    packed_row_schema,
    materialize_to_scratch,
    unpack_row,
)
from turnstile.llm.keyed import (
    add_up,
    join_table,
    reshard,
    send_partial_sums,
    store_sums,
    sum_by_key,
)
from turnstile.operators.rows import union_all
from turnstile.sources.files import FileSystem

FIXED_POINT_SCALE = 1 << 16

# Reserved token ids. Out-of-vocabulary words map to 0.
_START, _END, _FIRST_WORD = 1, 2, 3

# Discounts are estimated from the counts of counts below this threshold.
_FREQUENT_THRESHOLD = 16

# Minimum number of words that justifies a separate pass.
_WORDS_PER_PASS = 20_000_000

# Tokens scored per batch, sized so that their statistics stay in the CPU cache.
_TOKENS_PER_BATCH = 32_768


class Smoothing(NamedTuple):
    """Training configuration for a smoothing method.

    ``discounts`` takes an order's counts of counts (the number of n-grams seen 0, 1, 2, ... times)
    and returns the discount for each count; the last value applies to all higher counts. With
    ``continuations``, lower orders count the distinct words that precede an n-gram instead of its
    occurrences. With ``backs_off``, the tables include the ``covered`` sums.
    """

    discounts: Callable[[Sequence[int]], Sequence[float]]
    continuations: bool
    backs_off: bool


class OrderStats(NamedTuple):
    """Per-token statistics at one order. All but ``count`` are scaled by ``FIXED_POINT_SCALE``.

    ``count`` and its discounted value ``kept`` describe the n-gram that ends in the token; the
    other fields describe its context. A context with no discount mass, such as an unseen one, gets
    a pseudo-count of one added to ``spare`` and ``total``, so that no token has zero probability.
    """

    count: np.ndarray
    kept: np.ndarray
    total: np.ndarray
    spare: np.ndarray
    covered: np.ndarray


@dataclass(frozen=True)
class NgramTables:
    """A trained model's tables in the scratch directory. Exiting a ``with`` block drops them."""

    vocabulary: Blocks
    grams: Blocks
    discounts: dict[int, np.ndarray]
    tokens: int
    distinct_tokens: int

    def save(self, path: str) -> None:
        """Write the model to a new directory, partitioned by table, for later jobs to ``load``."""
        (self.vocabulary | self.grams).save(f"{path}/tables")
        metadata = {
            "router": astuple(self.grams.router),
            "discounts": [self.discounts[n].tolist() for n in sorted(self.discounts)],
            "sizes": [self.tokens, self.distinct_tokens],
        }
        fs = FileSystem(self.grams.rows.sparkSession, path)
        fs.create_text(f"{path}/model.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NgramTables":
        """Load a working copy of a saved model into the scratch directory."""
        metadata = json.loads(FileSystem(spark, path).read_text(f"{path}/model.json"))
        messages = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{path}/tables")
        router = BlockRouter(*metadata["router"])
        is_vocabulary = F.col("topic") == "vocabulary"
        vocabulary, ngrams = (
            store_blocks(
                messages.filter(predicate)
                .select(*MESSAGE_SCHEMA.names)
                .repartition("block"),
                router,
            )
            for predicate in (is_vocabulary, ~is_vocabulary)
        )
        discounts = dict(enumerate(map(np.array, metadata["discounts"]), 1))
        return cls(vocabulary, ngrams, discounts, *metadata["sizes"])

    def __enter__(self) -> "NgramTables":
        return self

    def __exit__(self, *_) -> None:
        self.vocabulary.drop()
        self.grams.drop()


def train(docs: DataFrame, order: int, smoothing: Smoothing) -> NgramTables:
    """Count and discount all n-grams of the documents' ``text``, up to ``order``."""
    if order < 1:
        raise ValueError("order must be at least 1")
    texts = docs.select("text")
    with build_word_blocks(texts, estimate_word_count(texts)) as word_blocks:
        vocabulary = _build_vocabulary(word_blocks)
        tables = {order: _count_highest_order(word_blocks, vocabulary, order)}
    for n in range(order, 1, -1):
        tables[n - 1] = _count_suffixes(tables[n], n, smoothing.continuations)

    counts_of_counts, num_tokens = _counts_of_counts(
        reduce(or_, tables.values()), order
    )
    discounts = {
        n: np.rint(
            np.multiply(
                smoothing.discounts(counts_of_counts[n][:_FREQUENT_THRESHOLD]),
                FIXED_POINT_SCALE,
            )
        ).astype(np.int64)
        for n in sorted(tables)
    }
    tables[0] = store_sums(
        _context_sums(tables[1], None, 1, discounts), vocabulary.router
    )
    for n in range(2, order + 1):
        with tables[n - 1] as lower_table:
            sums = _context_sums(
                tables[n], lower_table if smoothing.backs_off else None, n, discounts
            )
            tables[n - 1] = store_blocks(
                lower_table.apply(add_up, sums), lower_table.router
            )
    return NgramTables(
        vocabulary,
        reduce(or_, tables.values()),
        discounts,
        num_tokens,
        sum(counts_of_counts[1]),
    )


def sum_over_tokens(
    docs: DataFrame,
    tables: NgramTables,
    score_fn: Callable[[list[OrderStats]], ColumnArrays],
    columns: str,
    passes: int,
) -> DataFrame:
    """Replace each document's ``text`` with ``n_tokens`` and the sums of its per-token scores.

    ``score_fn`` takes the ``OrderStats`` from order 1 up and returns the ``columns``, given in DDL,
    with one value per token. The joins need scratch space of about three times the corpus size, so
    a large corpus is split into up to ``passes`` parts that are processed sequentially. The number
    of passes does not affect the results.
    """
    texts = docs.select(pack_row(docs, "text"), "text")
    num_words = estimate_word_count(texts)
    passes = max(1, min(passes, math.ceil(num_words / _WORDS_PER_PASS)))
    schema = packed_row_schema(texts, f"n_tokens long, {columns}")
    router = create_router(docs.sparkSession, num_words / passes)
    with ExitStack() as stack:
        # Reshard a small model, or each shard would receive more lookup keys than fit in a task.
        if router.blocks > 1.25 * tables.grams.router.blocks:
            vocabulary = stack.enter_context(reshard(tables.vocabulary, router))
            ngrams = stack.enter_context(reshard(tables.grams, router))
            tables = replace(tables, vocabulary=vocabulary, grams=ngrams)
        parts = (
            texts.filter(F.pmod(F.xxhash64("text"), passes) == n) for n in range(passes)
        )
        scored_parts = [
            _score_documents(part, num_words / passes, tables, score_fn, schema)
            for part in parts
        ]
    return unpack_row(union_all(scored_parts))


def _ngram_topic(order: int) -> str:
    return f"{order}-grams"


def _build_vocabulary(word_blocks: Blocks) -> Blocks:
    """Assign each word an ``id``. Shards assign disjoint ids, in descending order of frequency."""
    router = word_blocks.router

    def count_words(block, contents):
        words = contents["words"]
        counts = {"key": words["distinct"], "count": np.bincount(words["index"])}
        return send_partial_sums(router, block, "vocabulary", counts)

    def assign_word_ids(shard, contents):
        keys, sums = sum_by_key(contents["vocabulary"])
        ranks = np.argsort(np.argsort(-sums["count"], kind="stable"))
        ids = _FIRST_WORD + ranks * router.blocks + shard
        yield encode_message(shard, "vocabulary", {"key": keys, "id": ids})

    return store_blocks(
        map_blocks(deliver(word_blocks.apply(count_words), router), assign_word_ids),
        router,
    )


def _distinct_words(contents: BlockContents) -> Iterator[tuple[str, np.ndarray]]:
    yield "vocabulary", contents["words"]["distinct"]


def _encode(
    contents: BlockContents, lookups: dict[str, ColumnArrays], order: int
) -> ColumnArrays:
    """Encode a block's documents as one array of ``ids``, with a word ``count`` per document."""
    words = contents["words"]
    counts = words["count"]
    starts = _first_token_positions(counts, order)
    ids = np.full((counts + order).sum(), _START)
    ids[concat_ranges(starts, counts)] = lookups["vocabulary"]["id"].take(
        words["index"]
    )
    ids[starts + counts] = _END
    return {"ids": ids, "count": counts}


def _first_token_positions(counts: np.ndarray, order: int) -> np.ndarray:
    return start_offsets(counts + order) + order - 1


def _token_positions(counts: np.ndarray, order: int) -> np.ndarray:
    return concat_ranges(_first_token_positions(counts, order), counts + 1)


def _count_highest_order(word_blocks: Blocks, vocabulary: Blocks, order: int) -> Blocks:
    router = word_blocks.router

    def count_ngrams(block, contents, lookups):
        encoded = _encode(contents, lookups, order)
        ends = _token_positions(encoded["count"], order)
        ngrams = sliding_window_view(encoded["ids"], order)[ends - order + 1]
        counts = {"key": ngrams, "count": np.ones(len(ngrams), np.int64)}
        return send_partial_sums(router, block, _ngram_topic(order), counts)

    return store_sums(
        join_table(word_blocks, vocabulary, _distinct_words, count_ngrams), router
    )


def _count_suffixes(higher_table: Blocks, order: int, continuations: bool) -> Blocks:
    router = higher_table.router

    def emit_suffix_counts(shard, contents):
        ngrams = contents[_ngram_topic(order)]
        counts = np.ones_like(ngrams["count"]) if continuations else ngrams["count"]
        suffixes = {"key": ngrams["key"][:, 1:], "count": counts}
        return send_partial_sums(router, shard, _ngram_topic(order - 1), suffixes)

    return store_sums(higher_table.apply(emit_suffix_counts), router)


def _counts_of_counts(tables: Blocks, order: int) -> tuple[dict[int, list[int]], int]:
    """Return each order's counts of counts (the last bucket is open-ended) and the token count."""
    order_by_topic = {_ngram_topic(n): n for n in range(1, order + 1)}

    def build_histograms(_, contents):
        for topic in contents:
            counts, num_ngrams = np.unique(contents[topic]["count"], return_counts=True)
            yield {
                "n": np.full(len(counts), order_by_topic[topic]),
                "times": counts,
                "grams": num_ngrams,
            }

    histograms = tables.apply(
        build_histograms, schema=StructType.fromDDL("n long, times long, grams long")
    )
    buckets = histograms.groupBy("n", F.least("times", F.lit(_FREQUENT_THRESHOLD)))
    counts_of_counts = {
        n: [0] * (_FREQUENT_THRESHOLD + 1) for n in order_by_topic.values()
    }
    num_tokens = 0
    sums = buckets.agg(F.sum("grams"), F.expr("sum(times * grams)"))
    for n, frequency, num_ngrams, total in sums.collect():
        counts_of_counts[n][frequency] = num_ngrams
        num_tokens += total if n == order else 0
    return counts_of_counts, num_tokens


def _taken(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return discounts.take(counts, mode="clip")


def _discounted_counts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * FIXED_POINT_SCALE - _taken(counts, discounts)


def _context_sums(
    table: Blocks,
    lower_table: Blocks | None,
    order: int,
    discounts: dict[int, np.ndarray],
) -> DataFrame:
    """Return messages with one order's sums by context. ``covered`` requires ``lower_table``."""
    router = table.router
    topic = _ngram_topic(order)
    lower_topic = _ngram_topic(order - 1)

    def get_suffix_keys(contents):
        yield lower_topic, contents[topic]["key"][:, 1:]

    def emit_context_sums(shard, contents, lookups=None):
        ngrams = contents[topic]
        discount_mass = _taken(ngrams["count"], discounts[order])
        sums = {
            "key": ngrams["key"][:, :-1],
            "total": ngrams["count"],
            "spare": discount_mass,
        }
        if lookups:
            sums["covered"] = _discounted_counts(
                lookups[lower_topic]["count"], discounts[order - 1]
            )
        return send_partial_sums(router, shard, lower_topic, sums)

    return (
        table.apply(emit_context_sums)
        if lower_table is None
        else join_table(table, lower_table, get_suffix_keys, emit_context_sums)
    )


def _score_documents(
    texts: DataFrame,
    num_words: float,
    tables: NgramTables,
    score_fn: Callable[[list[OrderStats]], ColumnArrays],
    schema: StructType,
) -> DataFrame:
    """Join the tokens of ``texts`` to the n-gram tables and sum their scores by document.

    Highest-order n-grams make up half of all keys, so they are joined first and only their counts
    are kept. That join's shuffle files are freed before those for the lower orders are written.
    """
    discounts = tables.discounts
    order = len(tables.discounts)
    highest_topic = _ngram_topic(order)
    lower_topics = [_ngram_topic(n) for n in range(order)]

    def encode_block(block, contents, lookups):
        yield encode_message(block, "tokens", _encode(contents, lookups, order))
        yield encode_message(block, "rows", contents["rows"])

    def get_highest_order_keys(contents):
        yield highest_topic, sliding_window_view(contents["tokens"]["ids"], order)

    def emit_counts(block, _, lookups):
        yield encode_message(
            block, highest_topic, {"count": lookups[highest_topic]["count"]}
        )

    def get_lower_order_keys(contents):
        ids = contents["tokens"]["ids"]
        yield _ngram_topic(0), np.empty((1, 0), ids.dtype)
        for n in range(1, order):
            yield _ngram_topic(n), sliding_window_view(ids, n)

    def sum_by_document(_, contents, lookups):
        counts, lookups = contents["tokens"]["count"], lookups | {
            highest_topic: contents[highest_topic]
        }
        positions = _token_positions(counts, order)
        batch_scores = [
            score_fn(
                [_level(lookups, ends, n, discounts[n]) for n in range(1, order + 1)]
            )
            for ends in np.array_split(
                positions, math.ceil(len(positions) / _TOKENS_PER_BATCH)
            )
        ]
        doc_starts = start_offsets(counts + 1)
        sums = {
            name: np.add.reduceat(
                np.concatenate([batch[name] for batch in batch_scores]), doc_starts
            )
            for name in batch_scores[0]
        }
        yield {"row": read_packed_rows(contents), "n_tokens": counts + 1} | sums

    with build_word_blocks(texts, num_words) as word_blocks:
        with_ids = join_table(
            word_blocks, tables.vocabulary, _distinct_words, encode_block
        )
        encoded = store_blocks(with_ids, word_blocks.router)
    with encoded:
        counts = join_table(
            encoded,
            tables.grams.only(highest_topic),
            get_highest_order_keys,
            emit_counts,
        )
        with store_blocks(counts, encoded.router) as count_blocks:
            lower_tables = tables.grams.only(*lower_topics)
            return materialize_to_scratch(
                join_table(
                    encoded | count_blocks,
                    lower_tables,
                    get_lower_order_keys,
                    sum_by_document,
                    schema,
                )
            )


def _level(
    lookups: dict[str, ColumnArrays], ends: np.ndarray, n: int, discounts: np.ndarray
) -> OrderStats:
    """Return order-``n`` statistics for the tokens at ``ends``. Unigrams share the empty context."""
    starts = ends - n + 1
    count = lookups[_ngram_topic(n)]["count"][starts]
    context = lookups[_ngram_topic(n - 1)]
    sums = (
        context[name].take(starts, mode="clip")
        for name in ("total", "spare", "covered")
    )
    total, discount_mass, suffix_mass = sums
    pseudo_count = FIXED_POINT_SCALE * (discount_mass == 0)
    return OrderStats(
        count,
        _discounted_counts(count, discounts),
        total * FIXED_POINT_SCALE + pseudo_count,
        discount_mass + pseudo_count,
        suffix_mass,
    )
