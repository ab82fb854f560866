"""Tests that the Jaccard similarity join matches a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.gyms import assert_same_rows, records
from tests.llm.corpora import (
    make_document,
    apply_random_edits,
    make_dataframe,
    generate_text,
    tokenize_words,
)
from turnstile.llm import queries
from turnstile.llm.arrays import mix64
from turnstile.llm.divide_skip import InvertedLists
from turnstile.llm.jaccard import (
    drop_near_duplicates,
    jaccard_join,
    find_near_duplicate_groups,
)


def make_shingles(text: str | None, width: int) -> frozenset:
    words = tokenize_words(text)
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(" ".join(words[start : start + width]) for start in starts)


def find_similar_pairs(shingle_sets: set[frozenset], percent: int) -> list[tuple]:
    candidates = (
        pair
        for pair in combinations(sorted(shingle_sets, key=len), 2)
        if not pair[0].isdisjoint(pair[1])
    )
    return [(a, b) for a, b in candidates if 100 * len(a & b) >= percent * len(a | b)]


def brute_force_duplicate_groups(
    rows: list[dict], width: int = 5, percent: int = 80
) -> list[dict]:
    shingle_sets = [make_shingles(row["text"], width) for row in rows]
    groups = {shingles: {shingles} for shingles in shingle_sets}
    for a, b in find_similar_pairs(set(shingle_sets), percent):
        groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    expected = []
    for row, shingles in zip(rows, shingle_sets):
        members = [
            row,
            *(
                other
                for other, other_shingles in zip(rows, shingle_sets)
                if shingles and other_shingles in groups[shingles]
            ),
        ]
        component_id = min(
            (member["doc_id"] for member in members if member["doc_id"] is not None),
            default=None,
        )
        expected.append(
            row | {"n_shingles": len(shingles), "component_id": component_id}
        )
    return expected


def make_near_duplicate_documents(seed: int) -> list[dict]:
    """Generate a large near-duplicate group, an edit chain and a template with varying suffixes."""
    rng = random.Random(seed)
    original, chain, template = (generate_text(rng, 60, 10**6) for _ in range(3))
    texts = [apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(60)]
    texts += [
        chain := apply_random_edits(rng, chain, rng.choice([1, 1, 1, 5]))
        for _ in range(40)
    ]
    texts += [
        f"{template} {generate_text(rng, rng.randrange(1, 40), 5)}" for _ in range(40)
    ]
    texts += [generate_text(rng, rng.randrange(1, 14), 4) for _ in range(60)]
    return [
        make_document(doc_id, text)
        for doc_id, text in zip(rng.sample(range(999), len(texts)), texts)
    ]


SETS = st.frozensets(st.integers(0, 12), min_size=1)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(SETS, min_size=1, max_size=15), SETS, st.integers(1, 8), st.integers(1, 3)
)
def test_t_occurrence_search(token_sets, query, min_overlap, stride):
    def hash_tokens(tokens):
        return mix64(np.array(sorted(tokens)))

    inverted_index = InvertedLists([hash_tokens(tokens) for tokens in token_sets])
    actual = inverted_index.search(
        hash_tokens(query), min_overlap, lambda set_id: set_id + -set_id % stride
    )
    overlaps = [
        (set_id, len(tokens & query)) for set_id, tokens in enumerate(token_sets)
    ]
    assert list(actual) == [
        pair for pair in overlaps[::stride] if pair[1] >= min_overlap
    ]


def test_edge_case_groups_match_brute_force(odd_docs):
    assert_same_rows(
        find_near_duplicate_groups(odd_docs),
        brute_force_duplicate_groups(records(odd_docs)),
    )


@pytest.mark.parametrize("width, percent", [(5, 80), (2, 60)])
def test_finds_groups_spanning_many_blocks(cluster, width, percent):
    rows = make_near_duplicate_documents(seed=width)
    actual = find_near_duplicate_groups(
        make_dataframe(cluster, rows).select("doc_id", "text"), width, percent
    )
    assert_same_rows(actual, brute_force_duplicate_groups(rows, width, percent))


def test_jaccard_join_returns_each_pair_once(cluster):
    docs = make_dataframe(cluster, make_near_duplicate_documents(seed=3)).select(
        "text", F.col("text").alias("whole")
    )
    members, links = map(records, jaccard_join(docs, width=3, percent=75))
    shingle_sets = {row["set_id"]: make_shingles(row["whole"], 3) for row in members}
    actual = {
        frozenset([shingle_sets[row["set_a"]], shingle_sets[row["set_b"]]]): row[
            "jaccard"
        ]
        for row in links
    }
    expected = find_similar_pairs(set(shingle_sets.values()), 75)
    assert len(links) == len(expected)
    assert actual == {frozenset([a, b]): len(a & b) / len(a | b) for a, b in expected}


def test_deduplication_keeps_one_row_per_group_with_inclusive_threshold(spark):
    four_shingle_text = "a b c d e f g h"
    five_shingle_text = "a b c d e f g h i"
    expected = [
        make_document(2, five_shingle_text),
        make_document(4, "a b c d e f g"),
        make_document(5, None),
        make_document(6, ""),
    ]
    expected += [make_document(None, "alone"), make_document(2, "same id")]
    duplicates = [
        make_document(3, four_shingle_text),
        make_document(None, five_shingle_text),
        make_document(9, five_shingle_text.upper()),
        *expected[:3],
    ]
    deduplicated = drop_near_duplicates(make_dataframe(spark, duplicates + expected))
    assert_same_rows(deduplicated, records(make_dataframe(spark, expected)))


def test_empty_table(no_docs):
    assert find_near_duplicate_groups(no_docs).collect() == []
    assert jaccard_join(no_docs).links.collect() == []


def test_sample_groups_match_brute_force(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    assert_same_rows(
        queries.duplicate_groups(spark, sample_dir), brute_force_duplicate_groups(rows)
    )
