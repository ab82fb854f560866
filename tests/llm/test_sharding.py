"""Tests for Hilbert curve indexing, shard balance and file pruning."""

import zlib
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.gyms import assert_same_rows, records
from turnstile.llm import queries
from turnstile.llm.sharding import hilbert_index, hilbert_shards, write_shards


def assert_balanced_contiguous_shards(rows: list[dict], num_shards: int) -> None:
    sizes = Counter(row["shard"] for row in rows)
    assert max(sizes.values()) - min(sizes[n] for n in range(num_shards)) <= 1
    sorted_rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    expected_positions = [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert [(row["shard"], row["slot"]) for row in sorted_rows] == expected_positions
    assert all(a["curve"] <= b["curve"] for a, b in pairwise(sorted_rows))


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    axes = {
        f"x{n}": F.expr(f"shiftright(id, {n * bits}) % {2**bits}")
        for n in range(dimensions)
    }
    grid_df = (
        spark.range(2 ** (dimensions * bits))
        .withColumns(axes)
        .withColumn("at", F.array(*axes))
    )
    path = sorted(
        (row.curve, row.at)
        for row in hilbert_index(grid_df, list(axes), bits).collect()
    )
    assert [index for index, _ in path] == list(range(len(path)))
    assert all(
        sum(abs(x - y) for x, y in zip(a, b)) == 1 for (_, a), (_, b) in pairwise(path)
    )


def test_shards_edge_case_rows_without_python_udfs(odd_docs, odd_rows):
    sharded_df = hilbert_shards(odd_docs, ["lang", "source", "n_chars", "size"], 7)
    assert_balanced_contiguous_shards(records(sharded_df), 7)
    assert_same_rows(sharded_df.select(*odd_rows[0]), odd_rows)
    assert "Python" not in sharded_df._jdf.queryExecution().executedPlan().toString()


def test_fewer_rows_than_shards(spark, no_docs):
    assert hilbert_shards(no_docs, ["lang"], 4).collect() == []
    df = spark.createDataFrame([(1, None), (1, None)], "doc_id long, lang string")
    assert_balanced_contiguous_shards(records(hilbert_shards(df, ["lang"], 5)), 5)


def test_filter_on_either_skewed_dimension_prunes_most_files(spark, tmp_path):
    df = spark.range(4096).selectExpr(
        "id doc_id", "exp(id % 64) x", "chr(48 + id div 64) y"
    )
    write_shards(hilbert_shards(df, ["x", "y"], 16), str(tmp_path / "shards"))
    files = [
        pq.read_table(path).to_pydict()
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert [len(file["x"]) for file in files] == [256] * 16
    assert sum(min(file["x"]) <= 1000 <= max(file["x"]) for file in files) == 4
    assert sum(min(file["y"]) <= "Z" <= max(file["y"]) for file in files) == 4


def test_sample_shards(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    encoded_texts = {row["doc_id"]: row["text"].encode() for row in docs}
    actual = records(queries.document_shards(spark, sample_dir))
    assert_balanced_contiguous_shards(actual, 16)
    digests = {row["doc_id"]: (row["size"], row["text_crc32"]) for row in actual}
    assert digests == {
        doc_id: (len(text) + 1, zlib.crc32(text))
        for doc_id, text in encoded_texts.items()
    }


def test_empty_input_and_all_null_dimensions(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.document_shards(spark, str(tmp_path)).collect() == []
    df = spark.range(4).selectExpr(
        "id doc_id", "string(null) x", "int(null) y", "date(null) z"
    )
    actual = records(hilbert_shards(df, ["x", "y", "z"], 2))
    assert_balanced_contiguous_shards(actual, 2)
    assert [row["curve"] for row in actual] == [0] * 4
