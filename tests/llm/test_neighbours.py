"""Tests for graph-based nearest neighbour search against a brute-force baseline."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.gyms import assert_same_rows, records, settings
from tests.llm.corpora import make_dataframe
from turnstile.llm import queries
from turnstile.llm.blocks import BLOCK_ENTRIES_SETTING
from turnstile.llm.neighbours import build_graph, nearest_neighbours

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    vectors: dict, query_vectors: dict, k: int = 10
) -> list[dict]:
    neighbours = []
    for query_id, query in query_vectors.items():
        ranked = sorted(
            (math.dist(query, v), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id
        )
        neighbours += [
            {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": score}
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return neighbours


def compute_recall(actual: list[dict], expected: list[dict]) -> float:
    scores = {(row["query_id"], row["vec_id"]): row["score"] for row in actual}
    hits = [row for row in expected if (row["query_id"], row["vec_id"]) in scores]
    assert len(actual) == len(expected)
    assert all(
        scores[r["query_id"], r["vec_id"]] == pytest.approx(r["score"], 1e-12)
        for r in hits
    )
    return len(hits) / len(expected)


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    valid = {
        1: [1.0, 0.0],
        2: [0.0, 1.0],
        3: [0.0, -1.0],
        4: [1.0, 0.0],
        5: [1e30, 3.0],
    }
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [*valid.items(), (1, valid[1]), (None, [2.0, 2.0]), *enumerate(invalid, 10)]
    vectors_df = make_dataframe(spark, rows, VECTOR_SCHEMA)
    with build_graph(vectors_df) as index:
        assert_same_rows(
            nearest_neighbours(index, vectors_df), brute_force_neighbours(valid, valid)
        )


def test_unseen_queries_across_blocks_with_heavily_duplicated_vector(cluster):
    rng = np.random.default_rng(0)
    vectors = dict(enumerate(rng.normal(size=(900, 6)).tolist()))
    vectors |= {vec_id: vectors[0] for vec_id in range(600, 900)}
    query_vectors = dict(enumerate(rng.normal(size=(10, 6)).tolist(), 1000)) | {
        700: vectors[0]
    }
    with settings(cluster, {BLOCK_ENTRIES_SETTING: "100000"}):
        with build_graph(
            make_dataframe(cluster, list(vectors.items()), VECTOR_SCHEMA), degree=10
        ) as index:
            assert index.graph.router.blocks > 1
            queries_df = make_dataframe(
                cluster, list(query_vectors.items()), VECTOR_SCHEMA
            )
            result_df = nearest_neighbours(index, queries_df, beam=24)
    actual = records(result_df)
    assert (
        compute_recall(actual, brute_force_neighbours(vectors, query_vectors)) >= 0.95
    )
    duplicates = sorted(
        (row["rank"], row["vec_id"]) for row in actual if row["query_id"] == 700
    )
    assert duplicates == list(enumerate([0, *range(600, 609)], 1))


@pytest.mark.parametrize("clusters", [1, 40])
def test_widens_search_when_recall_is_low(spark, clusters):
    rng = np.random.default_rng(1)
    centres = 100 * rng.normal(size=(clusters, 24))
    points = (centres[np.arange(830) % clusters] + rng.normal(size=(830, 24))).tolist()
    vectors = dict(enumerate(points[:800]))
    query_vectors = dict(enumerate(points[800:], 800))
    with build_graph(
        make_dataframe(spark, list(vectors.items()), VECTOR_SCHEMA), degree=6
    ) as index:
        result_df = nearest_neighbours(
            index,
            make_dataframe(spark, list(query_vectors.items()), VECTOR_SCHEMA),
            beam=16,
        )
    assert (
        compute_recall(
            records(result_df), brute_force_neighbours(vectors, query_vectors)
        )
        >= 0.95
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_no_candidates(spark, rows):
    vectors_df = make_dataframe(spark, rows, VECTOR_SCHEMA)
    with build_graph(vectors_df) as index:
        assert nearest_neighbours(index, vectors_df).count() == 0


def test_sample_recall(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    vectors = {row["vec_id"]: row["embedding"] for row in rows}
    expected = brute_force_neighbours(
        vectors, {vec_id: v for vec_id, v in vectors.items() if vec_id % 100 == 0}
    )
    assert (
        compute_recall(records(queries.nearest_embeddings(spark, sample_dir)), expected)
        >= 0.9
    )
