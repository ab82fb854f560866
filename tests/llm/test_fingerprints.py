"""Tests that fingerprints match a byte-by-byte rolling hash reference and are robust to edits."""

import base64
import random
import zlib

import pytest
from pyspark.sql import functions as F

from tests.gyms import records
from tests.llm.corpora import apply_random_edits, generate_text
from turnstile.llm.arrays import GOLDEN_GAMMA
from turnstile.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    piecewise_hash,
    with_fingerprints,
)


def reference_signature(data: bytes, block_size: int) -> str:
    window, chunks = 0, [bytearray()]
    for byte in data:
        window = window >> 8 | byte << 56
        chunks[-1].append(byte)
        if (window | 0xFF) * int(GOLDEN_GAMMA) % 2**64 < 2**64 // block_size:
            chunks.append(bytearray())
    retained_chunks = [
        chunk
        for i, chunk in enumerate(chunks)
        if chunk and chunks[max(0, i - 3) : i] != [chunk] * 3
    ]
    digests = [
        base64.b64encode(zlib.crc32(chunk).to_bytes(6)).decode()[::-1]
        for chunk in retained_chunks
    ]
    return "".join(digest[: 5 if len(digests) == 1 else 1] for digest in digests)


@pytest.mark.parametrize("words", [0, 1, 30, 700, 90_000])
def test_signatures_match_reference(words):
    data = generate_text(random.Random(words), words, 10**9).encode()
    block_size, fine, coarse = piecewise_hash(data).split(":")
    assert (fine, coarse) == (
        reference_signature(data, int(block_size)),
        reference_signature(data, 2 * int(block_size)),
    )


def test_repetitive_text_fingerprint_is_short_and_covers_last_byte():
    texts = (
        f"word{n} and then {n * n} more things follow".encode() * 80 for n in range(60)
    )
    for text in texts:
        assert 16 <= len(piecewise_hash(text).split(":")[1]) <= 128
        assert piecewise_hash(text) != piecewise_hash(text[:-1] + b"!")


def test_block_size_increases_when_text_has_too_many_chunks():
    words = (f"{n:08}".encode() for n in range(60_000))
    data = b"".join(
        [word for word in words if len(reference_signature(word + b".", 48)) == 2][:300]
    )
    assert len(data) <= 48 * 64 and len(reference_signature(data, 48)) > 128
    block_size, fine, coarse = piecewise_hash(data).split(":")
    assert int(block_size) > 48 and 16 <= len(fine) <= 128
    assert (fine, coarse) == (
        reference_signature(data, int(block_size)),
        reference_signature(data, 2 * int(block_size)),
    )


def test_repetitive_text_remains_similar_after_edit(spark):
    """Compare synthetic texts with copies in which one character is deliberately corrupted."""
    texts = [f"w{n**3} " * 2000 for n in range(40)] + ["x" * 5000]
    rows = [(text, f"{text[:2500]}#{text[2501:]}") for text in texts]
    pairs = spark.createDataFrame(rows, "a string, b string")
    actual = pairs.select(
        fingerprint_similarity(fingerprint("a"), fingerprint("b"))
    ).collect()
    assert all(0.25 < row[0] < 1 for row in actual)


def test_similarity_decreases_as_more_text_changes(spark):
    rng = random.Random(0)
    text = generate_text(rng, 1000, 10**6)
    unrelated_text = generate_text(rng, 1000, 10**6)
    midpoint = len(text) // 2
    variants = [
        text,
        f"new start {apply_random_edits(rng, text, 2)}",
        text[:midpoint],
        unrelated_text,
        text[:50],
        None,
    ]
    pairs = spark.createDataFrame(
        [(text, variant) for variant in variants], "a string, b string"
    )
    fingerprints = pairs.select(
        fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    rows = fingerprints.select(
        fingerprint_similarity("a", "b"),
        fingerprint_similarity("b", "a"),
        fingerprint_similarity("b", "b"),
    ).collect()
    assert all(sim_ab == sim_ba and sim_bb == 1 for sim_ab, sim_ba, sim_bb in rows)
    identical, edited, halved, unrelated, short_prefix, empty = (row[0] for row in rows)
    assert (
        1
        == identical
        > edited
        > 0.8
        > halved
        > 0.25
        > unrelated
        >= short_prefix
        == empty
        == 0
    )
    assert (
        fingerprints.select(
            fingerprint_similarity("a", F.lit(None).cast("string"))
        ).first()[0]
        is None
    )


def test_with_fingerprints_handles_edge_cases(odd_docs, odd_rows, no_docs):
    actual = records(
        with_fingerprints(odd_docs.withColumnRenamed("key", "fingerprint"))
    )
    assert len(actual) == len(odd_rows)
    assert all(
        row["fingerprint"] == piecewise_hash((row["text"] or "").encode())
        for row in actual
    )
    assert with_fingerprints(no_docs).collect() == []
