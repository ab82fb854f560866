"""Array routines that the operators use inside their tasks."""

from typing import NamedTuple

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

# Rows that are hashed in one step, so that all passes over them stay in the CPU's cache.
_ROWS_PER_BATCH = 16_384


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one-to-one into evenly spread 64-bit hashes."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each row of a matrix of 64-bit integers."""
    hashes = np.full(len(rows), GOLDEN_GAMMA)
    for first in range(0, len(rows), _ROWS_PER_BATCH):
        some = hashes[first : first + _ROWS_PER_BATCH]
        for column in rows[first : first + _ROWS_PER_BATCH].T:
            some += column.view(np.uint64)
            some *= _MIX_MULTIPLIER_1
            some ^= some >> 32
        some *= _MIX_MULTIPLIER_2
    return hashes


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive stretches begins."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, one after another."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    begins = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=begins[1:])
    return begins


def position_in_run(values: np.ndarray) -> np.ndarray:
    """Each value's position, from 0, in its run of equal values."""
    return concat_ranges(
        0, np.diff(np.flatnonzero(is_run_start(values)), append=len(values))
    )


def stable_argsort(numbers: np.ndarray) -> np.ndarray:
    """The stable sorting order of integers from 0 to 2**31, several times faster than argsort."""
    tagged = numbers.astype(np.int64) << 32 | np.arange(len(numbers))
    tagged.sort()
    return tagged & 0xFFFFFFFF


def search_sorted_keys(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Per key, the position of the next of the non-empty ``sorted_keys``, and if it is the key."""
    positions = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return positions, sorted_keys[positions] == keys


class Groups(NamedTuple):
    """Positions of an array grouped by equal value: ``order`` lists them, cut at ``starts``."""

    keys: np.ndarray
    order: np.ndarray
    starts: np.ndarray

    def firsts(self) -> np.ndarray:
        """Each group's first position."""
        return self.order[self.starts]

    def sizes(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.order))

    def numbers(self) -> np.ndarray:
        """Each position's group."""
        steps, numbers = np.zeros((2, len(self.order)), np.int32)
        steps[self.starts[1:]] = 1
        numbers[self.order] = steps.cumsum(dtype=np.int32)
        return numbers

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values[self.order], self.starts)


def group_hashes(hashes: np.ndarray) -> Groups:
    """Group 64-bit hashes, in ascending order.

    Sorting values is much faster than sorting positions. So the positions ride in the low bits of
    the hashes, and a second sort, of nearly sorted input, mends what those bits would have decided.
    """
    low_bits = np.uint64((1 << len(hashes).bit_length()) - 1)
    tagged = hashes & ~low_bits
    tagged |= np.arange(len(hashes), dtype=np.uint64)
    tagged.sort()
    tagged &= low_bits
    order = tagged.view(np.int64)
    ordered = hashes[order]
    if (ordered[1:] < ordered[:-1]).any():
        mended = np.argsort(ordered, kind="stable")
        order, ordered = order[mended], ordered[mended]
    starts = np.flatnonzero(is_run_start(ordered))
    return Groups(ordered[starts], order, starts)
