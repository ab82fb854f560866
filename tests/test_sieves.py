"""Test that join prefiltering preserves results and avoids shuffling rows that cannot match."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.gyms import assert_same_rows, records, settings, values
from turnstile.operators.sieves import sparse_lookup, split_by_keys
from turnstile.operators.uniqueness import check_unique_constraints, unique_keys
from turnstile.plans.backlog import entries


@pytest.fixture
def shuffle_sizes(spark, monkeypatch, capsys):
    """Record the row count of each shuffle stage upstream of a Parquet write."""
    row_counts = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        writer._df.collect()
        writer._df.explain("formatted")
        matches = re.findall(
            r"ShuffleQueryStage.*rowCount=([^)]+)", capsys.readouterr().out
        )
        row_counts.extend(map(float, matches))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield row_counts


@pytest.mark.parametrize("keys", [["id"], ["id", "name"]])
def test_prefiltered_joins_handle_null_duplicate_and_colliding_keys(
    spark, as_if_large, keys
):
    ids = [None, -(2**63), -1, 0, 0, 5, 5 + 2**26, 64, 2**63 - 1]
    df = spark.createDataFrame(
        [(n, s) for n in ids for s in ("a", None)], "id long, name string"
    )
    lookup_df = spark.createDataFrame(
        [(n, "a") for n in (None, -1, 0, 5, 7)], "id int, name string"
    )
    lookup_df = lookup_df.select(*keys, F.lit(True).alias("found"))
    assert_same_rows(
        sparse_lookup(df, lookup_df, keys), records(df.join(lookup_df, keys, "left"))
    )
    for split_df, join_type in zip(
        split_by_keys(df, lookup_df, keys), ("left_semi", "left_anti")
    ):
        assert_same_rows(split_df, records(df.join(lookup_df, keys, join_type)))


def test_unique_check_does_not_shuffle_unreferenced_rows(spark, shuffle_sizes):
    columns = F.col("id").cast("string").alias("holder"), unique_keys(
        TAKEN=F.col("seat")
    ).alias("keys")
    existing_df = (
        spark.range(5000).withColumn("seat", F.expr("'seat ' || id")).select(*columns)
    )
    writes = [
        (1, "insert", -1, "seat 7"),
        (2, "delete", 7, None),
        (3, "update", 8, "seat 7"),
    ]
    writes.append((4, "update", 9, "seat 10"))
    writes_df = spark.createDataFrame(
        writes, "tick long, action string, id long, seat string"
    )
    writes_df = writes_df.select(
        "tick", F.col("tick").alias("change_id"), "action", *columns
    )
    assert values(check_unique_constraints(writes_df, existing_df), "status") == [
        "TAKEN",
        None,
        None,
        "TAKEN",
    ]
    assert 0 < max(shuffle_sizes) < 50


def test_candidate_passes_match_validity_intervals_with_few_or_many_versions(spark):
    intervals = [
        (1, 0, 10**6),
        (1, 40, 300),
        *((2, 90 * n, 90 * n + 200) for n in range(50)),
    ]
    day = F.expr("date '2025-03-01'")
    versions_df = spark.createDataFrame(
        intervals, "member_id long, since long, until long"
    ).withColumns(
        dict.fromkeys(
            ("pass_id", "quota_id", "type_id", "max_uses", "uses"), F.col("since")
        )
        | {"start_date": day, "end_date": day}
    )
    member_epochs = [
        (member_id, epoch)
        for member_id in (1, 2, 3)
        for epoch in (0, 40, 199, 200, 300, 4000)
    ]
    requests_df = spark.createDataFrame(member_epochs, "member_id long, epoch long")
    requests_df = requests_df.withColumns(
        {"request_id": F.col("epoch"), "visit_date": day}
    )
    actual = values(
        entries._candidate_passes(requests_df, versions_df),
        "member_id",
        "epoch",
        "pass_id",
    )
    assert Counter(actual) == Counter(
        (member_id, epoch, valid_from)
        for member_id, epoch in member_epochs
        for owner_id, valid_from, valid_to in intervals
        if owner_id == member_id and valid_from <= epoch < valid_to
    )
