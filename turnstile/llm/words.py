"""Vectorized word splitting and shingling for batches of texts.

Words are separated by ASCII whitespace (space, and tab through carriage return). A null text has
no words. Words and shingles are identified by 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from turnstile.llm.arrays import (
    GOLDEN_GAMMA,
    hash_rows,
    mix64,
    concat_ranges,
    start_offsets,
)

# Word separators, for use inside a regex character class.
WHITESPACE = r"\x20\x09-\x0D"

_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into even slices of about ``target_bytes`` of ``text``."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1)
        total_bytes = ends.max(initial=0)
        split_points = np.linspace(
            0, total_bytes, max(1, round(total_bytes / target_bytes)) + 1
        )
        for start, end in pairwise(
            np.unique(np.searchsorted(ends, split_points, "right"))
        ):
            yield batch.slice(start, end - start)


def word_count(text_col: Column | str) -> Column:
    """Return the number of words in each text."""

    def count_words(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})], 1 << 20)
        return pa.array(
            np.concatenate([_word_spans(batch["text"])[-1] for batch in batches])
        )

    return F.arrow_udf(count_words, "long")(text_col)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words, with A-Z lowercased, and the word count per text."""
    data, starts, lengths, counts = _word_spans(pc.ascii_lower(texts))
    blocks = sliding_uint64_view(np.concatenate([data, np.zeros(7, np.uint8)]))

    def hash_blocks(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (blocks[pos] & _BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    num_tail_blocks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, num_tail_blocks)
    offsets = 8 * concat_ranges(1, num_tail_blocks)
    tail_hashes = hash_blocks(starts[word_idx] + offsets, lengths[word_idx] - offsets)
    hashes[long_words] += np.add.reduceat(tail_hashes, start_offsets(num_tail_blocks))
    return hashes, counts


def shingle_hashes(
    words: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``width``-word shingles and the shingle count per text.

    A text with at least one word but fewer than ``width`` yields a single shingle of all its words.
    """
    starts = start_offsets(counts + width)
    padded = np.zeros(len(words) + width * len(counts), np.uint64)
    padded[concat_ranges(starts, counts)] = words
    num_shingles = np.maximum(counts - width + 1, np.minimum(counts, 1))
    return (
        hash_rows(sliding_window_view(padded, width))[
            concat_ranges(starts, num_shingles)
        ],
        num_shingles,
    )


def sliding_uint64_view(data: np.ndarray | bytes) -> np.ndarray:
    """Return a view of the little-endian uint64 at each byte offset except the last seven."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def _word_spans(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the text bytes, each word's byte offset and length, and the word count per text."""
    padded = pc.binary_join_element_wise(
        texts.fill_null("").cast(pa.binary()), b"", b" "
    )
    _, offsets, data = padded.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(padded) + 1)
    data = np.frombuffer(data, np.uint8, offsets[-1])
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2].copy()
    return (
        data,
        starts,
        boundaries[1::2] - starts,
        np.diff(np.searchsorted(starts, offsets)),
    )
