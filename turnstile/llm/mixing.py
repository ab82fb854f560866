"""Mix data sources to target weights by sampling fixed-size blocks of words.

1. Each source's documents are concatenated in pseudorandom order and split into blocks.
2. Each output shard samples its block count per source from a multinomial distribution. A source's
   samples are indexed consecutively across shards; these indices are its *slots*. Samples beyond
   the target are dropped and any shortfall is assigned to random shards, so targets are met exactly.
3. A pseudorandom permutation per source and epoch maps slots to blocks, so blocks are sampled
   without replacement within each epoch.
4. Slots are joined to blocks on the permuted index.

Sources and blocks stay in DataFrames throughout, so there is no limit on the number of either.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.frames import (
    pack_row,
    materialize_to_scratch,
    get_shuffle_partitions,
    unpack_row,
    with_cumulative_offset,
)
from turnstile.llm.words import WHITESPACE, word_count
from turnstile.operators.joins import lookup
from turnstile.operators.ordering import assign_ids

_SHUFFLE_ROUNDS = 48

# Number of equal-width buckets in the range join that matches samples to sources.
_SAMPLING_BUCKETS = 4096


@dataclass(frozen=True)
class Mixture:
    """Size and layout settings for the mixed dataset.

    The mix targets ``scale`` times the corpus word count, with each source capped at
    ``max_epochs`` epochs. Any excess is redistributed by weight to the other sources, up to their
    own caps. Each shard has about ``shard_blocks`` blocks of ``block_words`` words.
    """

    scale: float = 1.0
    max_epochs: int = 2
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self):
        if (
            self.scale < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "scale must not be negative, and the other sizes must be positive"
            )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select("source", F.isnull("source").alias("last")).distinct()
    indexed_sources = assign_ids(sources, "number", ["last", "source"], after=-1)
    weight_index = (F.col("number") % len(weight_cycle)).cast("int")
    return indexed_sources.select(
        "source", F.get(F.lit(list(weight_cycle)), weight_index).alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: Mixture = Mixture()
) -> DataFrame:
    """Return each document with its sampling plan in place of ``text``.

    Adds ``size`` (word count, 0 for null text), the source's ``source_size`` and ``target``,
    ``taken`` (sampled words, including repeats) and the sampled ``spans``. Each span has an
    ``epoch``, a ``start`` and ``length`` in the document, and an output ``shard``, ``slot`` and
    ``offset``.

    ``weights`` maps each ``source`` to a ``weight``; null is treated as a separate source. Sources
    without a positive weight are not sampled, and multiple weights for a source are summed. Each
    source contributes its target, rounded to a whole word. Duplicate rows count as separate
    documents. The result is deterministic regardless of input partitioning.
    """
    sized_docs = _compute_document_sizes(docs, "text")
    plan = _build_plan(sized_docs, weights, config)
    return unpack_row(
        sized_docs.select("number", "row").join(plan, "number").drop("number")
    )


def build_mixed_documents(
    docs: DataFrame, weights: DataFrame, config: Mixture = Mixture()
) -> DataFrame:
    """Return the ``plan_mix`` sample as rows of ``docs``, one per contiguous span and epoch.

    Fully sampled documents are unchanged. If an epoch samples only part of a document, ``text`` is
    trimmed to the sampled words. Documents with no words are excluded.
    """
    sized_docs = _compute_document_sizes(docs)
    merged_spans = _build_plan(sized_docs, weights, config).select(
        "number", _merge_adjacent_spans("spans").alias("spans")
    )
    span_texts = _extract_span_texts(sized_docs, merged_spans)
    return span_texts.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def build_mixed_blocks(
    docs: DataFrame, weights: DataFrame, config: Mixture = Mixture()
) -> DataFrame:
    """Return the ``plan_mix`` sample with one row per block.

    The columns are ``shard``, ``source``, ``slot``, ``doc_ids`` and ``texts``. Every block has
    ``block_words`` words, except that the last of each source and epoch may be shorter.
    """
    sized_docs = _compute_document_sizes(docs.select("doc_id", "source", "text"))
    span_texts = _extract_span_texts(
        sized_docs, _build_plan(sized_docs, weights, config).select("number", "spans")
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("span.offset", "row.doc_id", "text"))
    )
    blocks = span_texts.groupBy("span.shard", "row.source", "span.slot")
    return blocks.agg(
        sorted_spans["doc_id"].alias("doc_ids"), sorted_spans["text"].alias("texts")
    )


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``range(count)`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table.
    """

    def swap_or_not(position, round_number):
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), count) - position, count)
        should_swap = F.xxhash64(key, round_number, F.greatest(position, partner)) < 0
        return F.when(should_swap, partner).otherwise(position)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index, swap_or_not)


def _source_key() -> Column:
    """Encode ``source`` as a non-null string join key."""
    return F.ifnull(F.concat(F.lit("+"), "source"), F.lit("")).alias("key")


def _compute_document_sizes(docs: DataFrame, *excluded_columns: str) -> DataFrame:
    return materialize_to_scratch(
        docs.select(
            pack_row(docs, *excluded_columns),
            _source_key(),
            word_count("text").alias("size"),
            F.xxhash64("doc_id", "text").alias("hash"),
            F.monotonically_increasing_id().alias("number"),
        )
    )


def _build_plan(
    sized_docs: DataFrame, weights: DataFrame, config: Mixture
) -> DataFrame:
    block_words = config.block_words
    sources = _compute_source_targets(sized_docs, weights, config)
    sort_key = F.xxhash64(F.lit(config.seed), "hash").alias("lot")
    doc_offsets = with_cumulative_offset(
        sized_docs.select("number", "key", "size", sort_key),
        F.col("size"),
        ["lot", "number"],
        ["key"],
    )
    block_ids = F.expr(
        f"sequence(offset div {block_words}, (offset + greatest(size, 1) - 1) div {block_words})"
    )
    doc_blocks = doc_offsets.withColumn("block", F.explode(block_ids))
    # Force a sort-merge join: slots are exploded from a few rows, so Spark would broadcast them.
    joined = lookup(
        doc_blocks, _assign_slots(sources, config).hint("merge"), ["key", "block"]
    )

    block_start = F.col("block") * block_words
    start = F.greatest("offset", block_start)
    end = F.least(F.col("offset") + F.col("size"), block_start + F.zeroifnull("words"))
    span = F.struct(
        "epoch",
        (start - F.col("offset")).alias("start"),
        (end - start).alias("length"),
        "shard",
        "slot",
        (start - block_start).alias("offset"),
    )
    doc_spans = joined.groupBy("number", "key", "size").agg(
        F.sum(F.greatest(end - start, F.lit(0))).alias("taken"),
        F.sort_array(F.collect_list(F.when(end > start, span))).alias("spans"),
    )
    with_targets = lookup(
        doc_spans, sources.select("key", "source_size", "target"), "key", "inner"
    )
    plan = with_targets.select(
        "number", "size", "source_size", "target", "taken", "spans"
    )
    return plan.hint("merge")


def _compute_source_targets(
    sized_docs: DataFrame, weights: DataFrame, config: Mixture
) -> DataFrame:
    """Compute each source's size (in words and ``blocks``) and target (in words and ``slots``)."""
    # Sum as decimals so the result does not depend on row order.
    weight = F.sum(F.col("weight").cast("decimal(28, 12)")).alias("weight")
    positive_weights = (
        weights.filter(F.col("weight") > 0).groupBy(_source_key()).agg(weight)
    )
    source_sizes = sized_docs.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = materialize_to_scratch(
        source_sizes.join(positive_weights, "key", "left").fillna(0)
    )

    # Water-filling: raise the words per unit weight until uncapped sources use the remaining budget.
    cap = F.col("source_size") * config.max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight").cast("double") * words_per_weight >= cap
        sum_columns = (
            "source_size",
            F.when(is_capped, cap),
            F.when(~is_capped, F.col("weight")),
        )
        total_words, capped_words, uncapped_weight = sources.agg(
            *map(F.sum, sum_columns)
        ).first()
        next_words_per_weight = (
            (total_words * config.scale - (capped_words or 0)) / float(uncapped_weight)
            if uncapped_weight
            else 0
        )
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = F.least(
        F.col("weight").cast("double") * words_per_weight, cap.cast("double")
    )
    sources = sources.withColumns(
        {"target": target, "quota": F.round(target).cast("long")}
    )
    num_blocks = F.ceil(F.col("source_size") / config.block_words)
    full_epochs = F.expr("quota div source_size")
    remaining_words = F.col("quota") % F.col("source_size")
    num_slots = F.when(
        F.col("quota") > 0,
        full_epochs * num_blocks + F.ceil(remaining_words / config.block_words),
    )
    return sources.withColumns({"blocks": num_blocks, "slots": num_slots.otherwise(0)})


def _sample_shard_counts(
    sources: DataFrame, total_slots: int, config: Mixture
) -> DataFrame:
    """Sample a multinomial block ``count`` for each source ``key`` and ``shard``.

    Each source owns an integer range as long as its slot count. Each position in a shard samples
    an integer (``ticket``) and is assigned to the source whose range contains it.
    """
    bucket_width = total_slots // _SAMPLING_BUCKETS + 1
    source_ranges = with_cumulative_offset(
        sources.select("key", "slots"), F.col("slots"), ["key"]
    )
    bucket_id = F.expr(
        f"explode(sequence(offset div {bucket_width}, (offset + slots - 1) div {bucket_width}))"
    )
    samples = sources.sparkSession.range(total_slots).select(
        F.expr(f"id div {config.shard_blocks}").alias("shard"),
        F.pmod(F.xxhash64(F.lit(config.seed), "id"), max(total_slots, 1)).alias(
            "ticket"
        ),
    )
    samples = samples.withColumn("range", F.expr(f"ticket div {bucket_width}"))
    candidates = lookup(
        samples, source_ranges.withColumn("range", bucket_id), "range", "inner"
    )
    matches = candidates.filter(
        (F.col("ticket") - F.col("offset")).between(0, F.col("slots") - 1)
    )
    return materialize_to_scratch(matches.groupBy("key", "shard").count())


def _assign_slots(sources: DataFrame, config: Mixture) -> DataFrame:
    """Assign ``shard``, ``epoch``, ``block`` and ``words`` to each source ``key`` and ``slot``."""
    block_words = config.block_words
    seed = F.lit(config.seed)
    sources = sources.filter(F.col("slots") > 0)
    total_slots = sources.agg(F.sum("slots")).first()[0] or 0
    shard_counts = _sample_shard_counts(sources, total_slots, config)

    # Each source has at most one row per shard, plus a final null-shard row for any shortfall.
    slot_ranges = shard_counts.unionByName(
        sources.select("key"), allowMissingColumns=True
    )
    source_window = Window.partitionBy("key").orderBy(F.asc_nulls_last("shard"))
    first_slot = F.zeroifnull(
        F.sum("count").over(source_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    slot_ranges = lookup(
        slot_ranges.withColumn("first", first_slot), sources, "key", "inner"
    ).filter("first < slots")
    last_slot = F.least(F.col("first") + F.col("count"), "slots") - 1
    slots = slot_ranges.repartition(
        get_shuffle_partitions(slot_ranges.sparkSession), "key", "shard"
    ).withColumn("slot", F.explode(F.sequence("first", last_slot)))

    # A source's trailing partial block is not permuted, so all earlier positions hold full blocks.
    epoch = F.expr("slot div blocks")
    position = F.col("slot") % F.col("blocks")
    full_blocks = F.expr(f"source_size div {block_words}")
    permuted_block = permute_index(
        position, full_blocks, F.xxhash64(seed, "key", epoch)
    )
    remaining_words = (
        F.col("quota") - epoch * F.col("source_size") - position * block_words
    )
    fallback_shard = F.pmod(
        F.xxhash64(seed, "key", "slot"), max(1, -(-total_slots // config.shard_blocks))
    )
    return slots.select(
        "key",
        "slot",
        F.coalesce("shard", fallback_shard).alias("shard"),
        epoch.alias("epoch"),
        F.when(position < full_blocks, permuted_block)
        .otherwise(position)
        .alias("block"),
        F.least(remaining_words, F.lit(block_words)).alias("words"),
    )


def _merge_adjacent_spans(spans_column: str) -> Column:
    """Merge adjacent same-epoch spans in an array sorted by ``epoch``, ``start`` and ``length``."""

    def merge_span(acc, span):
        previous = F.try_element_at(acc, F.lit(-1))
        previous_end = previous["start"] + previous["length"]
        is_adjacent = (previous["epoch"] == span["epoch"]) & (
            previous_end == span["start"]
        )
        extended_span = previous.withField(
            "length", previous["length"] + span["length"]
        )
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended_span)
        return F.when(is_adjacent, merged).otherwise(F.array_append(acc, span))

    return F.aggregate(spans_column, F.slice(spans_column, 1, 0), merge_span)


def _extract_span_texts(sized_docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row per ``span`` in ``plan``, with the ``text`` it covers."""

    def is_full_document(span):
        return span["length"] == F.col("size")

    def extract_spans(words):
        def extract_span(span):
            span_words = F.slice(
                words, (span["start"] + 1).cast("int"), span["length"].cast("int")
            )
            text = F.when(is_full_document(span), F.col("row.text")).otherwise(
                F.array_join(span_words, "")
            )
            return F.struct(span.alias("span"), text.alias("text"))

        return F.transform("spans", extract_span)

    # Wrap the tokens in a one-element array so the text is split once per document, not per span.
    tokens = F.regexp_extract_all(
        "row.text", F.lit(f"[^{WHITESPACE}]+[{WHITESPACE}]*"), 0
    )
    span_texts = F.transform(
        F.array(F.when(~F.forall("spans", is_full_document), tokens)), extract_spans
    )[0]
    return sized_docs.join(plan, "number").select("row", F.inline(span_texts))
