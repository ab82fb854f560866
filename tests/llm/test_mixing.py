"""Tests that source mixing meets its targets, respects the epoch cap and outputs the planned words."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.gyms import records
from tests.llm.corpora import make_document, make_dataframe, tokenize_words
from turnstile.llm import queries
from turnstile.llm.mixing import (
    Mixture,
    assign_cyclic_weights,
    build_mixed_blocks,
    build_mixed_documents,
    permute_index,
    plan_mix,
)

SMALL_MIXTURE = Mixture(scale=1.5, max_epochs=2, block_words=16, shard_blocks=50)
WEIGHT_SCHEMA = "source string, weight double"


def compute_expected_targets(rows: list[dict]) -> tuple[Counter, dict]:
    """Return word counts and targets per source, iteratively redistributing any excess over the caps."""
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(tokenize_words(row["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights, capped_targets = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_budget = Fraction(3, 2) * sizes.total() - sum(capped_targets.values())
        allocations = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped_weights
            if allocations[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return sizes, capped_targets | allocations
        capped_targets |= newly_capped
        uncapped_weights = {
            source: weight
            for source, weight in uncapped_weights.items()
            if source not in newly_capped
        }


def assert_meets_targets(actual: list[dict], input_rows: list[dict]) -> None:
    sizes, expected_targets = compute_expected_targets(input_rows)
    assert len(actual) == len(input_rows)
    for row in actual:
        assert (
            row["size"] == len(tokenize_words(row["whole"]))
            and row["taken"] <= 2 * row["size"]
        )
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(
            float(expected_targets[row["source"]]), rel=1e-12
        )
    for source, target in expected_targets.items():
        assert (
            abs(sum(row["taken"] for row in actual if row["source"] == source) - target)
            <= 0.5
        )


@pytest.fixture(scope="module")
def weights(odd_docs):
    return assign_cyclic_weights(odd_docs, (3, 1, 2))


@pytest.fixture(scope="module")
def plan(odd_docs, weights):
    return records(
        plan_mix(odd_docs.withColumn("whole", F.col("text")), weights, SMALL_MIXTURE)
    )


def count_planned_words(plan: list[dict]) -> Counter:
    return Counter(
        (row["doc_id"], row["source"], word)
        for row in plan
        for words in [tokenize_words(row["whole"])]
        for span in row["spans"]
        for word in words[span["start"] : span["start"] + span["length"]]
    )


def test_plan_mix_handles_edge_cases(plan, odd_rows):
    assert_meets_targets(plan, odd_rows)
    for row in plan:
        positions = [
            (span["epoch"], span["start"] + i)
            for span in row["spans"]
            for i in range(span["length"])
        ]
        assert len(set(positions)) == len(positions) == row["taken"]


def test_mixed_documents_match_plan_regardless_of_partitioning(odd_docs, weights, plan):
    mixed = build_mixed_documents(odd_docs.repartition(4), weights, SMALL_MIXTURE)
    assert mixed.columns == odd_docs.columns
    rows = records(mixed)
    actual = Counter(
        (r["doc_id"], r["source"], word)
        for r in rows
        for word in tokenize_words(r["text"])
    )
    assert actual == count_planned_words(plan)
    text_counts = Counter(row["text"] for row in rows)
    assert all(
        text_counts[row["whole"]] >= 2
        for row in plan
        if row["taken"] == 2 * row["size"] > 0
    )


def test_shards_have_full_blocks_and_multinomial_source_counts(spark):
    rows = [make_document(n, f"w{n} " * 20, source="ab"[n % 2]) for n in range(800)]
    docs = make_dataframe(
        spark, [*rows, make_document(-1, "no weight " * 16, source="c")]
    )
    weights = spark.createDataFrame(
        [("a", 1.0), ("a", 2.0), ("b", 1.0), ("c", None)], WEIGHT_SCHEMA
    )
    blocks = records(
        build_mixed_blocks(docs, weights, Mixture(block_words=8, shard_blocks=40))
    )
    assert {len(" ".join(block["texts"]).split()) for block in blocks} == {8}
    assert Counter(block["source"] for block in blocks) == {"a": 1503, "b": 501}
    source_a_counts = np.bincount(
        [block["shard"] for block in blocks if block["source"] == "a"]
    )
    assert (
        len(source_a_counts) >= 49
        and 0.4 < source_a_counts[:48].var() / (40 * 0.75 * 0.25) < 2
    )


def test_permutations_are_bijective_and_differ_by_key(spark):
    cases = spark.createDataFrame(
        [(1, 0), (2, 0), (97, 0), (97, 1)], "n long, key long"
    )
    indices = cases.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    rows = indices.withColumn(
        "to", permute_index(F.col("i"), F.col("n"), F.col("key"))
    ).collect()
    permutations = {
        (r.n, r.key): [
            other.to for other in rows if (other.n, other.key) == (r.n, r.key)
        ]
        for r in rows
    }
    assert all(
        sorted(permutation) == list(range(n))
        for (n, _), permutation in permutations.items()
    )
    assert list(range(97)) != permutations[97, 0] != permutations[97, 1]


def test_empty_table_and_null_text(spark, no_docs):
    assert (
        build_mixed_documents(no_docs, assign_cyclic_weights(no_docs, [1])).collect()
        == []
    )
    docs = make_dataframe(spark, [make_document(1, None)])
    (row,) = plan_mix(docs, assign_cyclic_weights(docs, [1])).collect()
    assert (row.size, row.source_size, row.target, row.taken) == (0, 0, 0, 0)


def test_sample_mix_meets_targets(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    docs_by_id = {
        row["doc_id"]: {"whole": row["text"], "source": row["source"]} for row in rows
    }
    actual = records(queries.source_mix(spark, sample_dir))
    assert_meets_targets([row | docs_by_id[row["doc_id"]] for row in actual], rows)
