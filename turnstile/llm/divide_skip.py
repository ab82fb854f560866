"""T-occurrence search over the inverted lists of one block of sets.

Based on Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string searches"
(ICDE 2008). A query's short lists are merged with a heap, skipping sets that cannot reach the
threshold. Only the remaining candidates are looked up in its long lists, by binary search.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence

import numpy as np

from turnstile.llm.arrays import (
    search_sorted_keys,
    group_hashes,
    mix64,
    concat_ranges,
    start_offsets,
)

# The paper's coefficient: the smaller it is, the more of a query's lists count as long.
_MU = 0.002


class InvertedLists:
    """An inverted index from each token to a sorted posting list of set ids.

    The tokens of a shared passage all have the same posting list. Identical lists are deduplicated,
    and each is weighted by the number of query tokens that map to it.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sets = len(sets)
        set_ids = np.repeat(np.arange(self.sets), [len(tokens) for tokens in sets])
        token_groups = group_hashes(np.concatenate(sets))
        list_groups = group_hashes(token_groups.sums(mix64(set_ids + 1)))
        self._tokens = token_groups.keys
        self._list_of_token = list_groups.numbers()
        self._lengths = token_groups.sizes()[list_groups.firsts()]
        self._starts = start_offsets(self._lengths)
        postings = set_ids[
            token_groups.order[
                concat_ranges(token_groups.starts[list_groups.firsts()], self._lengths)
            ]
        ]
        self._postings = memoryview(postings)
        list_ids = np.repeat(np.arange(len(self._lengths)), self._lengths)
        self._sorted = list_ids * self.sets + postings

    def search(
        self, query: np.ndarray, min_overlap: int, next_eligible: Callable[[int], int]
    ) -> Iterator[tuple[int, int]]:
        """Yield (set id, overlap) for sets with at least ``min_overlap`` query tokens, in id order.

        ``next_eligible(n)`` returns the first set id >= n that the caller still needs, or
        ``self.sets`` if there is none. The merge skips all other sets.
        """
        positions, found = search_sorted_keys(self._tokens, query)
        list_ids, weights = np.unique(
            self._list_of_token[positions[found]], return_counts=True
        )
        if weights.sum() < min_overlap:
            return
        longest_first = np.argsort(-self._lengths[list_ids], kind="stable")
        list_ids = list_ids[longest_first].astype(np.int64)
        weights = weights[longest_first]
        max_long_weight = min(
            min_overlap - 1,
            min_overlap / (_MU * math.log2(self._lengths[list_ids[0]]) + 1),
        )
        num_long = np.searchsorted(np.cumsum(weights), max_long_weight, "right")
        probes = list_ids[:num_long] * self.sets
        long_weights = weights[:num_long]
        min_short_overlap = min_overlap - int(long_weights.sum())
        candidates = self._merge_skip(
            list_ids[num_long:],
            weights[num_long:].tolist(),
            min_short_overlap,
            next_eligible,
        )
        for candidate, short_overlap in candidates:
            overlap = short_overlap + int(
                long_weights[
                    search_sorted_keys(self._sorted, probes + candidate)[1]
                ].sum()
            )
            if overlap >= min_overlap:
                yield candidate, overlap

    def _merge_skip(
        self,
        list_ids: np.ndarray,
        weights: list[int],
        min_overlap: int,
        next_eligible: Callable[[int], int],
    ) -> Iterator[tuple[int, int]]:
        postings = self._postings
        cursors = self._starts[list_ids].tolist()
        ends = (self._starts[list_ids] + self._lengths[list_ids]).tolist()
        heap = []
        to_advance = range(len(list_ids))
        target = 0
        while (target := next_eligible(target)) < self.sets:
            for i in to_advance:
                cursors[i] = bisect_left(postings, target, cursors[i], ends[i])
                if cursors[i] < ends[i]:
                    heapq.heappush(heap, (postings[cursors[i]], i))
            if not heap:
                return
            candidate, to_advance, weight = heap[0][0], [], 0
            while heap and (
                heap[0][0] == candidate or weight + weights[heap[0][1]] < min_overlap
            ):
                to_advance.append(heapq.heappop(heap)[1])
                weight += weights[to_advance[-1]]
            if weight < min_overlap:
                # The popped lists cannot reach the threshold alone; skip to the next list's head.
                target = heap[0][0] if heap else self.sets
                continue
            if next_eligible(candidate) == candidate:
                yield candidate, weight
            target = candidate + 1
