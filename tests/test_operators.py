"""Test the generic operators against brute-force results and on adversarial inputs."""

import random
from datetime import datetime
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.gyms import settings, values
from tests.one_by_one.graphs import find_connected_components
from turnstile.operators import claims as claim_ops
from turnstile.operators import rows as table_ops
from turnstile.operators.claims import grant_claims
from turnstile.operators.components import connected_components
from turnstile.operators.intervals import overlapping_pairs
from turnstile.operators.joins import lookup
from turnstile.operators.ordering import (
    RANGE_BUCKET,
    as_of_join,
    assign_ids,
    with_running_values,
    split_hot_keys,
)
from turnstile.operators.overlaps import overlap_counts
from turnstile.schema import MEMBERS
from turnstile.session import ROUND_ROWS_SETTING


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with two hot keys, many rare keys, sparse ids and mostly null values."""
    return spark.range(600).selectExpr(
        "if(id % 3 < 2, id % 3, id DIV 9 + 2) AS key",
        "xxhash64(id) AS id",
        "if(id % 50 = 0, id, NULL) AS value",
    )


def test_only_hot_keys_are_split_into_buckets(skewed, as_if_large):
    bucketed_df, _ = split_hot_keys(skewed, "key", ["id"])
    bucket_counts = dict(
        bucketed_df.groupBy("key").agg(F.count_distinct(RANGE_BUCKET)).collect()
    )
    assert {key for key, count in bucket_counts.items() if count > 1} == {0, 1}


def test_running_values_match_window_functions(skewed, as_if_large):
    window = Window.partitionBy("key").orderBy("id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*", F.row_number().over(window), F.last("value", True).over(preceding_window)
    )
    actual_df = with_running_values(
        skewed, "key", ["id"], totals={"n": F.lit(1)}, previous={"last": F.col("value")}
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_lookup_join_matches_int_and_long_keys(spark):
    lookup_df = spark.sql("SELECT 1L AS key, 'found' AS value")
    assert lookup(spark.sql("SELECT 1 AS key"), lookup_df, "key").collect() == [
        (1, "found")
    ]


def test_as_of_join_includes_ties_and_keeps_unmatched_rows(spark):
    df = spark.createDataFrame(
        [(4, 1), (5, 1), (9, 1), (10, 2), (11, None)], "at int, key int"
    )
    versions_df = spark.createDataFrame(
        [(5, 1, "a"), (7, 1, "b"), (1, None, "c")], "at int, key int, v string"
    )
    joined_df = as_of_join(df, versions_df, "key", ["at"], "v")
    assert values(joined_df, "v") == [None, "a", "b", None, None]


def test_assigned_ids_are_consecutive_across_buckets(skewed, as_if_large):
    numbered_df = assign_ids(
        skewed.repartition(5), "n", ["id"], after=2**40, where=F.col("key") > 0
    )
    ordered_rows = values(numbered_df.select("id", "key", "n"), "key", "n")
    assert [n for key, n in ordered_rows if key > 0] == list(
        range(2**40 + 1, 2**40 + 401)
    )
    assert {n for key, n in ordered_rows if key == 0} == {None}


@pytest.mark.parametrize("partitions", ["4", "12"])
def test_long_claim_chain_resolves_in_bounded_rounds_for_any_partition_count(
    spark, as_if_large, monkeypatch, partitions
):
    original_serve = claim_ops._serve_in_order
    round_sizes = []

    def serve_spy(claims_df):
        round_sizes.append(claims_df.count())
        return original_serve(claims_df)

    monkeypatch.setattr(claim_ops, "_serve_in_order", serve_spy)
    chain_df = spark.range(3000).selectExpr(
        "id AS claimant", "explode(array(id, id + 1)) AS key"
    )
    with settings(
        spark, {ROUND_ROWS_SETTING: "2000", "spark.sql.shuffle.partitions": partitions}
    ):
        assert sorted(set(values(grant_claims(chain_df), "claimant"))) == list(
            range(0, 3000, 2)
        )
    assert len(round_sizes) == 3 and max(round_sizes) <= 2000


def test_grant_claims_matches_sequential_processing(spark, as_if_large):
    rng, claims, expected = random.Random(3), [], {}
    for claimant in range(400):
        new_claims = [
            (claimant, rng.randrange(4), key)
            for key in rng.sample(range(300), rng.randint(1, 4))
        ]
        claims += new_claims
        if all(
            key not in expected or expected[key][1] == holder
            for _, holder, key in new_claims
        ):
            expected = {claim[2]: claim for claim in new_claims} | expected
    granted_df = grant_claims(
        spark.createDataFrame(claims, "claimant long, holder long, key long")
    )
    actual = granted_df.select("claimant", "holder", "key").collect()
    assert sorted(actual) == sorted(expected.values())


def test_connected_components_handles_chain_star_and_random_edges(spark, as_if_large):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(300)] + [(-1, -n) for n in range(1, 200)]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    labelled_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    components_df = labelled_df.groupBy("label").agg(
        F.collect_list("node").alias("nodes")
    )
    assert sorted(map(sorted, values(components_df, "nodes"))) == sorted(
        map(sorted, find_connected_components(edges))
    )


def test_overlapping_pairs_handles_short_long_and_reversed_intervals(spark):
    rng = random.Random(7)
    starts = [rng.randrange(-200, 200) for _ in range(120)]
    intervals = [
        (n % 2, n, start, start + rng.choice([-1, 0, 3, 40, 9000]))
        for n, start in enumerate(starts)
    ]
    intersections = [
        (a[0], a[1], b[1], max(a[2], b[2]), min(a[3], b[3]))
        for a, b in combinations(intervals, 2)
        if a[0] == b[0]
    ]
    intervals_df = spark.createDataFrame(intervals, "key int, id int, s int, e int")
    pairs_df = overlapping_pairs(
        intervals_df, "key", "id", start=F.col("s"), end=F.col("e"), cell=4
    )
    assert sorted(pairs_df.collect()) == sorted(
        pair for pair in intersections if pair[3] <= pair[4]
    )


def test_overlap_counts_are_exact_and_skip_pairs_sharing_only_most_frequent_item(spark):
    rng = random.Random(9)
    item_sets = {
        owner: {-1, *rng.sample(range(150), rng.randint(0, 9))} for owner in range(600)
    }
    rows = [(owner, item, 3) for owner, items in item_sets.items() for item in items]
    df = spark.createDataFrame(rows, "owner long, item long, needed int")
    actual_counts = overlap_counts(df, most_needed=3).collect()
    expected_counts = {
        (a, b): len(item_sets[a] & item_sets[b]) for a, b in combinations(item_sets, 2)
    }
    assert all(expected_counts[a, b] == count > 1 for a, b, count in actual_counts)
    required_pairs = {pair for pair, count in expected_counts.items() if count >= 3}
    assert required_pairs <= {(a, b) for a, b, _ in actual_counts}


def test_defaults_fill_omitted_columns_but_not_nulls(spark):
    now = datetime(2025, 3, 9, 2, 30)
    members_df = spark.sql(
        "SELECT 1L member_id, 2L person_id, 'x' email, boolean(NULL) is_active"
    )
    assert table_ops.apply_defaults(members_df, MEMBERS, now).collect() == [
        (1, 2, "x", None, None, now, None)
    ]
    with pytest.raises(ValueError, match="members.email needs a value"):
        table_ops.apply_defaults(members_df.drop("email"), MEMBERS, now)


def test_update_assignments_read_original_values(spark):
    target_df = spark.sql("SELECT * FROM VALUES (1, 10, 20), (2, 30, 40) t(id, a, b)")
    swap_assignments = {"a": F.col("b"), "b": F.col("a")}
    update_where_df = table_ops.update_where(
        target_df, F.col("id") == 1, swap_assignments
    )
    assert values(update_where_df, "a", "b") == [(20, 10), (30, 40)]
    update_from_df = table_ops.update_from(
        target_df, spark.sql("SELECT 2 AS id"), "id", swap_assignments
    )
    assert values(update_from_df, "a", "b") == [(10, 20), (40, 30)]


def test_change_set_distinguishes_null_values_from_missing_rows(spark):
    before_df = spark.sql(
        "SELECT * FROM VALUES (1, NULL), (2, NULL), (3, 'a') t(id, v)"
    )
    after_df = spark.sql("SELECT * FROM VALUES (2, NULL), (3, 'A'), (4, NULL) t(id, v)")
    changes_df = table_ops.change_set(before_df, after_df, "id")
    assert values(changes_df, "id", "op") == [
        (1, "DELETE"),
        (3, "UPDATE"),
        (4, "INSERT"),
    ]
