"""Document fingerprints by context-triggered piecewise hashing.

Based on Kornblum, "Identifying almost identical files using context triggered piecewise hashing"
(2006). A rolling hash over a seven-byte window marks a chunk boundary wherever it falls below a
threshold, on average once per *block size* bytes. Each chunk contributes one signature character.
An edit changes only the characters of the affected chunks, so similar texts have similar signatures.

The format is ``size:signature:signature``, where the second signature uses the next block size.
"""

import zlib
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.arrays import GOLDEN_GAMMA, position_in_run
from turnstile.llm.frames import repartition_small_input
from turnstile.llm.words import sliding_uint64_view

# The Base64 alphabet.
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

_MIN_BLOCK_SIZE = 3

# The initial block size is the smallest of 3, 6, 12, ... expected to give at most this many chunks.
_MAX_CHUNKS = 64

# Repetition adds little information, so consecutive repeats of a chunk are capped at this count.
_MAX_REPEATS = 3

# The rolling hash of a long text is computed for this many bytes at a time.
_SCAN_BATCH_BYTES = 1 << 18


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add the ``fingerprint`` of each row's ``text``. Large inputs are not shuffled."""
    return repartition_small_input(docs).withColumn("fingerprint", fingerprint("text"))


def fingerprint(text: Column | str) -> Column:
    """Fingerprint the full text's UTF-8 bytes. Null is treated as empty and returns ``3::``."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        data = texts.cast(pa.large_binary())
        return pa.array(
            [piecewise_hash(value.as_py() or b"") for value in data], pa.string()
        )

    return F.arrow_udf(fingerprint_batch, "string")(text)


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1, or null if either is null.

    Similarity is one minus the normalized edit distance of the signatures at the smallest common
    block size. It is 0 if there is no common block size, as for texts of very different lengths.
    """
    a, b = F.split(first, ":"), F.split(second, ":")

    def edit_similarity(x, y):
        max_length = F.greatest(F.length(x), F.length(y), F.lit(1))
        return 1 - F.levenshtein(x, y) / max_length

    size_a = a[0].cast("long")
    size_b = b[0].cast("long")
    return (
        F.when(size_a == size_b, edit_similarity(a[1], b[1]))
        .when(F.shiftright(size_a, 1) == size_b, edit_similarity(a[1], b[2]))
        .when(size_a == F.shiftright(size_b, 1), edit_similarity(a[2], b[1]))
        .when(size_a != size_b, 0.0)
    )


def piecewise_hash(data: bytes) -> str:
    """Compute the fingerprint of a single text.

    The block size is doubled while it gives too many chunks, then halved until it gives enough. A
    long, repetitive text may have too few chunks even at size 3; at size 1, each byte is a chunk.
    """
    get_checksums = cache(lambda block_size: _compute_chunk_checksums(data, block_size))
    block_size = _MIN_BLOCK_SIZE
    while block_size * _MAX_CHUNKS < len(data):
        block_size *= 2
    min_size = 1 if block_size > _MIN_BLOCK_SIZE else block_size
    while len(get_checksums(block_size)) > 2 * _MAX_CHUNKS:
        block_size *= 2
    while block_size > min_size and _has_too_few_chunks(get_checksums(block_size)):
        block_size //= 2
    signatures = (
        _encode_signature(get_checksums(n))
        for n in (block_size, max(2 * block_size, _MIN_BLOCK_SIZE))
    )
    return ":".join([str(block_size), *signatures])


def _has_too_few_chunks(checksums: list[int]) -> bool:
    """Return whether both the distinct and total chunk counts are too low.

    An edit can split a run in two, so repeats get little weight to keep the block size stable.
    """
    return len(set(checksums)) < _MAX_CHUNKS // 4 and len(checksums) < _MAX_CHUNKS


def _compute_chunk_checksums(data: bytes, block_size: int) -> list[int]:
    """Return the chunk checksums for the given block size."""
    windows = sliding_uint64_view(bytes(7) + data)
    ends = []
    for start in range(0, len(data) + 1, _SCAN_BATCH_BYTES):
        rolling_hashes = windows[start : start + _SCAN_BATCH_BYTES] | np.uint64(0xFF)
        rolling_hashes *= GOLDEN_GAMMA
        ends += (
            start + np.flatnonzero(rolling_hashes <= 2**64 // block_size - 1) + 1
        ).tolist()
    view = memoryview(data)
    bounds = pairwise([0, *ends, len(data)])
    return _collapse_repeats(
        [zlib.crc32(view[start:end]) for start, end in bounds if end > start]
    )


def _collapse_repeats(checksums: list[int]) -> list[int]:
    """Truncate each run of a repeated chunk or chunk sequence to ``_MAX_REPEATS`` repetitions."""
    num_distinct = len(set(checksums))
    for period in range(1, _MAX_CHUNKS + 1):
        max_matches = (_MAX_REPEATS - 1) * period
        if len(checksums) - num_distinct <= max_matches:
            break
        values = np.array(checksums)
        is_repeat = values[period:] == values[:-period]
        excess_indices = np.flatnonzero(
            is_repeat & (position_in_run(is_repeat) >= max_matches)
        )
        checksums = np.delete(values, excess_indices + period).tolist()
    return checksums


def _encode_signature(checksums: list[int]) -> str:
    """Encode one character per chunk. A single-chunk signature uses five to reduce collisions."""
    if len(checksums) == 1:
        checksums = [checksums[0] >> shift for shift in range(0, 30, 6)]
    return "".join([_ALPHABET[value % 64] for value in checksums])
