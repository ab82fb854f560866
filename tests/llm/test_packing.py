"""Tests that sequence packing preserves the exact tokens of every document."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.gyms import records
from turnstile.llm import queries, tokens
from turnstile.llm.packing import (
    Packing,
    first_fit_decreasing,
    pack_sequences,
    place_pieces,
)
from turnstile.llm.tokens import TOKEN_DTYPE, Encoder, tokenize_into_pieces

FRAGMENTS = [
    *"aZ7' \t\n\x0b\x1c\x85\u00a0\u0301Σİé.^",
    "'s",
    "word",
    "<|endoftext|>",
    "\U0001f600",
]
FRAGMENTS += [*"ÉßÿµÆ×!,<|>_", "WORD", "<|ENDOFTEXT|>"]


def expected_chunks(rows: list[dict], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    encodings = tokenizer.encode_batch(
        [row["text"] or "" for row in rows], add_special_tokens=False
    )
    return [
        (
            row["doc_id"],
            start,
            np.array(ids[start : start + capacity], TOKEN_DTYPE).tobytes(),
        )
        for row, ids in zip(rows, ([*encoding.ids, 1] for encoding in encodings))
        for start in range(0, len(ids), capacity)
    ]


def get_sequence_lengths(chunks: list[dict]) -> list[int]:
    end_offsets = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == end_offsets[chunk["sequence_id"]]
        end_offsets[chunk["sequence_id"]] += chunk["length"]
    return list(end_offsets.values())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 10), max_size=40))
def test_first_fit_decreasing_matches_linear_scan(lengths):
    bin_loads = [0] * len(lengths)
    bins = [0] * len(lengths)
    offsets = [0] * len(lengths)
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bins[item] = next(
            n for n, load in enumerate(bin_loads) if load + lengths[item] <= 10
        )
        offsets[item] = bin_loads[bins[item]]
        bin_loads[bins[item]] += lengths[item]
    assert first_fit_decreasing(lengths, 10) == (bins, offsets)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, database=None)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
        )
    )
    def assert_same_encoding(texts):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts, pa.string()))
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_same_encoding()


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED", 3)
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    encoder = Encoder(tokenizer.to_str())
    for text in ["One, two; THREE four!", "four? one...", "", "Two, 2 três, four!"]:
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_round_trips_edge_case_rows(odd_docs, odd_rows):
    chunks_df = tokenize_into_pieces(
        odd_docs, queries.default_tokenizer(), max_length=64
    )
    chunk_counts = Counter()
    sequences = records(
        pack_sequences(chunks_df, Packing(capacity=64, group_size=30), pad_id=7)
    )
    for sequence in sequences:
        ids = np.frombuffer(sequence["ids"], TOKEN_DTYPE)
        *chunks, padding = np.split(ids, np.cumsum(sequence["lengths"]))
        assert padding.tolist() == [7] * (64 - sequence["length"])
        chunk_counts.update(
            zip(sequence["doc_ids"], sequence["starts"], (c.tobytes() for c in chunks))
        )
    assert chunk_counts == Counter(expected_chunks(odd_rows, 64))
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)

    placed_chunks = records(
        place_pieces(chunks_df, Packing(capacity=64, group_size=30))
    )
    assert (
        Counter(
            (chunk["doc_id"], chunk["start"], chunk["ids"]) for chunk in placed_chunks
        )
        == chunk_counts
    )
    assert max(get_sequence_lengths(placed_chunks)) == 64


def test_empty_table_and_oversized_chunk(no_docs):
    chunks_df = tokenize_into_pieces(no_docs, queries.default_tokenizer())
    assert (
        place_pieces(chunks_df).collect() == pack_sequences(chunks_df).collect() == []
    )
    with pytest.raises(ValueError):
        first_fit_decreasing([11], 10)


def test_sample_is_packed_with_low_padding_overhead(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    actual = records(queries.packed_pieces(spark, sample_dir))
    expected = [
        (doc_id, start, zlib.crc32(ids))
        for doc_id, start, ids in expected_chunks(rows, 2048)
    ]
    assert sorted((c["doc_id"], c["start"], c["ids_crc32"]) for c in actual) == sorted(
        expected
    )
    lengths = get_sequence_lengths(actual)
    assert max(lengths) == 2048 and sum(lengths) >= 0.99 * 2048 * len(lengths)
    assert sum(lengths) == sum(
        chunk["doc_tokens"] for chunk in actual if chunk["start"] == 0
    )
