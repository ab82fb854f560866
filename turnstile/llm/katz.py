"""Language-model scoring with Katz backoff.

Based on Katz, "Estimation of probabilities from sparse data for the language model component of a
speech recognizer" (1987). Good-Turing discounting is applied to rare n-grams. Each context's
leftover probability mass is redistributed to its unseen words, in proportion to their probability
in the next lower-order context, so that every context's probabilities sum to exactly one.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from turnstile.llm.ngrams import (
    OrderStats,
    NgramTables,
    Smoothing,
    sum_over_tokens,
    train,
)

# Counts above this threshold are considered reliable and are not discounted.
DISCOUNT_THRESHOLD = 5


def train_katz(docs: DataFrame, order: int = 3) -> NgramTables:
    """Train a Katz model on all n-grams in ``text``, without pruning.

    A null or empty text counts as one end token. Rows are not deduplicated.
    """
    return train(
        docs,
        order,
        Smoothing(good_turing_discounts, continuations=False, backs_off=True),
    )


def score_katz(docs: DataFrame, model: NgramTables, num_passes: int = 4) -> DataFrame:
    """Replace each row's ``text`` with its scores under a model from ``train_katz``.

    Adds ``n_tokens`` (words plus the end token), ``n_known`` (in-vocabulary tokens), ``score``
    (the log10 probability of the text) and ``base_score`` (the same under a baseline unigram model
    with add-0.5 smoothing). Both models treat all out-of-vocabulary words as the same token.

    Every row is scored, regardless of length. A null or empty text is scored as just the end
    token. A model trained on empty input scores every text 0. Increasing ``num_passes`` reduces
    scratch space usage.
    """
    base_total = model.tokens + 0.5 * (model.distinct_tokens + 1)

    def score_tokens(order_stats):
        counts = order_stats[0].count
        return {
            "n_known": np.minimum(counts, 1),
            "base_score": np.log10((counts + 0.5) / base_total),
            "score": np.log10(_backoff_probability(order_stats)),
        }

    columns_ddl = "n_known long, base_score double, score double"
    return sum_over_tokens(docs, model, score_tokens, columns_ddl, num_passes)


def good_turing_discounts(seen: Sequence[int]) -> list[float]:
    """Return the discount to subtract from each count from 0 to ``DISCOUNT_THRESHOLD + 1``.

    ``seen[r]`` is the number of n-grams with count r. A count is not discounted if its estimate is
    undefined or out of range, as can happen in a tiny corpus.
    """
    cutoff = DISCOUNT_THRESHOLD + 1
    discounts = [0.0] * (cutoff + 1)
    if cutoff * seen[cutoff] < seen[1]:
        normalizer = 1 - cutoff * seen[cutoff] / seen[1]
        for count in range(1, cutoff):
            adjusted_count = (
                (count + 1) * seen[count + 1] / seen[count] if seen[count] else count
            )
            discount = (count - adjusted_count) / normalizer
            discounts[count] = discount if 0 < discount < 0.999 * count else 0.0
    return discounts


def _backoff_probability(order_stats: Sequence[OrderStats]) -> np.ndarray:
    """Return each token's conditional probability at the highest order in ``order_stats``."""
    *lower_orders, stats = order_stats
    leftover_mass = stats.spare / stats.total
    if lower_orders:
        total = lower_orders[-1].total
        backoff_weight = leftover_mass * total / (total - stats.covered)
        unseen_prob = backoff_weight * _backoff_probability(lower_orders)
    else:
        unseen_prob = leftover_mass
    return np.where(stats.count > 0, stats.kept / stats.total, unseen_prob)
