"""A quality classifier: perplexity under a model of trusted text, with a threshold per language.

The model is interpolated modified Kneser-Ney, following Chen and Goodman, "An empirical study of
smoothing techniques for language modeling" (1998).
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from turnstile.llm.frames import (
    pack_row,
    sample_labelled_documents,
    releasing_shuffles,
    unpack_row,
)
from turnstile.llm.ngrams import NgramTables, Smoothing, sum_over_tokens, train
from turnstile.operators.id_sets import split_by_ids
from turnstile.operators.joins import lookup

# Quantiles are computed over log10 perplexity bins, each about 0.2% wide.
_BINS_PER_DECADE = 1000

# One fold of the trusted texts is held out to measure how unseen clean text scores.
_FOLDS = 4

# Minimum number of clean texts for a language's quantiles to be reliable.
_MIN_CLEAN_TEXTS = 10


def trusted_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int | None = None
) -> DataFrame:
    """Return the distinct texts of all trusted documents.

    A document is trusted if it has at least one ``quality`` label and all of them are 1. For a
    quick trial, set ``max_examples`` to use a deterministic sample of at most that size instead.
    """
    return _select_trusted_docs(docs, labels, max_examples).distinct()


def held_out_perplexities(
    docs: DataFrame, labels: DataFrame, max_examples: int | None = None, order: int = 3
) -> DataFrame:
    """Return ``lang`` and ``perplexity`` for a held-out fold of the ``trusted_texts``.

    The model is trained on the other folds. It overfits its training texts, so only held-out texts
    show what perplexity to expect of clean text.
    """
    docs_with_lang = docs.select("doc_id", F.struct("lang", "text").alias("text"))
    texts = (
        _select_trusted_docs(docs_with_lang, labels, max_examples)
        .select("text.*")
        .distinct()
    )
    is_held_out = F.pmod(F.hash("text"), _FOLDS) == 0
    with (
        releasing_shuffles(docs.sparkSession),
        train_kneser_ney(texts.filter(~is_held_out), order) as model,
    ):
        scored = perplexities(
            texts.filter(is_held_out & F.lit(model.tokens > 0)), model
        )
    return scored.select("lang", "perplexity")


def train_kneser_ney(trusted_docs: DataFrame, order: int = 3) -> NgramTables:
    """Train a Kneser-Ney model on every ``text``. A null or empty text counts as an end token."""
    smoothing = Smoothing(modified_discounts, continuations=True, backs_off=False)
    with releasing_shuffles(trusted_docs.sparkSession):
        return train(trusted_docs, order, smoothing)


def modified_discounts(seen: Sequence[int]) -> list[float]:
    """Return the discounts for counts 0, 1, 2 and 3+, where ``seen[r]`` n-grams have count r.

    Falls back to half the count if the estimate is undefined or out of range, as in a tiny corpus.
    """
    discounts = [0.0]
    for count in (1, 2, 3):
        discount = 0.0
        if seen[1] and seen[count]:
            ratio = seen[1] / (seen[1] + 2 * seen[2])
            discount = count - (count + 1) * ratio * seen[count + 1] / seen[count]
        discounts.append(discount if 0 < discount < count else count / 2)
    return discounts


def perplexities(docs: DataFrame, model: NgramTables, passes: int = 4) -> DataFrame:
    """Replace each ``text`` with ``n_tokens``, its log10 probability ``score`` and ``perplexity``.

    A null or empty text is scored as a single end token. More ``passes`` need less scratch space.
    """
    uniform_probability = 1 / (model.distinct_tokens + 1)

    def score_tokens(order_stats):
        probability = uniform_probability
        for stats in order_stats:
            probability = (stats.kept + stats.spare * probability) / stats.total
        return {"score": np.log10(probability)}

    scored = sum_over_tokens(docs, model, score_tokens, "score double", passes)
    return scored.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def classify_quality(
    docs: DataFrame,
    model: NgramTables,
    quantile: float = 0.9,
    tolerance: float | None = None,
    clean: DataFrame | None = None,
) -> DataFrame:
    """Return ``perplexities`` with the ``threshold`` for each row's ``lang`` and a ``keep`` flag.

    Thresholds are computed over each language's distinct texts, so duplicates do not affect them.
    Ties and duplicate rows get the same result. A null language is its own group. A model trained
    on no rows gives all texts the same perplexity, so all are kept.

    Without a ``tolerance``, the threshold is the language's ``quantile``, which rejects a fixed
    fraction regardless of quality. With one, it is ``tolerance`` times the language's median.

    That median is biased if most texts are low quality or were in the training set. So if ``clean``,
    from ``held_out_perplexities``, has enough texts in a language, the median is capped at theirs,
    and the threshold is at least their ``quantile``. Any fraction of that language can be rejected.
    """
    if not 0 < quantile <= 1:
        raise ValueError("quantile must be above 0 and at most 1")
    if tolerance is not None and tolerance < 1:
        raise ValueError("tolerance must be at least 1")
    if tolerance is None and clean is not None:
        raise ValueError("clean texts need a tolerance")
    text_hash = F.xxhash64(F.ifnull("text", F.lit(""))).alias("digest")
    scored = perplexities(
        docs.select(pack_row(docs, "text").alias("own"), text_hash, "text"), model
    )
    binned = scored.select("*", *_language_and_bin("own.lang"))

    thresholds = _quantiles_by_language(
        binned.select("language", "step", "digest").distinct(), quantile
    )
    threshold_bin = F.col("upper")
    if tolerance is not None:
        margin = math.ceil(math.log10(tolerance) * _BINS_PER_DECADE)
        threshold_bin = F.col("median") + margin
        if clean is not None:
            clean_stats = _quantiles_by_language(
                clean.select(*_language_and_bin("lang")), quantile
            )
            clean_stats = clean_stats.filter(F.col("texts") >= _MIN_CLEAN_TEXTS)
            clean_stats = clean_stats.select(
                "language", F.struct("median", "upper").alias("clean")
            )
            thresholds = thresholds.join(clean_stats, "language", "left")
            threshold_bin = F.greatest(
                F.least("median", "clean.median") + margin, "clean.upper"
            )
    thresholds = thresholds.select("language", threshold_bin.alias("limit"))
    return unpack_row(
        lookup(binned, thresholds, "language", "inner").select(
            F.col("own").alias("row"),
            "n_tokens",
            "score",
            "perplexity",
            F.pow(10.0, F.col("limit") / _BINS_PER_DECADE).alias("threshold"),
            (F.col("step") <= F.col("limit")).alias("keep"),
        )
    )


def drop_low_quality(
    docs: DataFrame,
    model: NgramTables,
    quantile: float = 0.9,
    tolerance: float | None = None,
    clean: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that ``classify_quality`` keeps, unchanged. Ids may be null or duplicated."""
    join_key = F.struct("doc_id", "lang", F.xxhash64("text").alias("hash")).alias("key")
    classified = classify_quality(
        docs.select(join_key, "lang", "text"), model, quantile, tolerance, clean
    )
    rejected_keys = classified.filter(~F.col("keep")).select("key").distinct()
    return lookup(
        docs.select(pack_row(docs), join_key), rejected_keys, "key", "left_anti"
    ).select("row.*")


def _select_trusted_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int | None
) -> DataFrame:
    """Return the ``text`` of the trusted documents. Integer ids avoid shuffling the corpus."""
    min_quality = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    trusted_labels, docs = min_quality.filter(F.col("quality") == 1), docs.select(
        "doc_id", "text"
    )
    if max_examples is not None:
        trusted_docs = sample_labelled_documents(docs, trusted_labels, max_examples)
    elif all(
        isinstance(df.schema["doc_id"].dataType, IntegralType)
        for df in (docs, trusted_labels)
    ):
        trusted_docs, _ = split_by_ids(docs, trusted_labels, "doc_id")
    else:
        trusted_docs = docs.join(trusted_labels, "doc_id", "left_semi")
    return trusted_docs.select("text")


def _language_and_bin(lang_col: str) -> tuple[Column, Column]:
    perplexity_bin = F.ceil(F.log10("perplexity") * _BINS_PER_DECADE)
    return F.struct(F.col(lang_col).alias("lang")).alias(
        "language"
    ), perplexity_bin.alias("step")


def _quantiles_by_language(binned: DataFrame, quantile: float) -> DataFrame:
    """Return the number of ``texts`` and their ``median`` and ``upper`` bins per ``language``."""
    # A language has at most a few thousand bins, regardless of its document count.
    histogram = binned.groupBy("language", "step").count()
    window = Window.partitionBy("language")
    cumulative_share = F.sum("count").over(window.orderBy("step")) / F.sum(
        "count"
    ).over(window)
    quantile_bins = _bin_at_quantile(0.5).alias("median"), _bin_at_quantile(
        quantile
    ).alias("upper")
    cdf = histogram.withColumn("share", cumulative_share)
    return cdf.groupBy("language").agg(F.sum("count").alias("texts"), *quantile_bins)


def _bin_at_quantile(quantile: float) -> Column:
    return F.min(F.when(F.col("share") >= quantile, F.col("step")))
