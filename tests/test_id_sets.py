"""Test that id bitmap lookups match exact set membership."""

from collections import Counter

from turnstile.operators.id_sets import split_by_ids


def test_split_by_ids_handles_null_duplicate_negative_and_boundary_ids(spark):
    ids = [None, -(2**63), -65, -64, -1, 0, 0, 1, 63, 63, 64, 127, 2**63 - 1]
    lookup_ids = [-(2**63), -64, 0, 63, 63, 500, 2**63 - 1]
    df = spark.createDataFrame([(key,) for key in ids], "id long")
    lookup_df = spark.createDataFrame(
        [(key,) for key in (*lookup_ids, None)], "id long"
    )
    splits = split_by_ids(df, lookup_df, "id")
    matched, unmatched = (
        Counter(row.id for row in split_df.collect()) for split_df in splits
    )
    assert matched == Counter(key for key in ids if key in lookup_ids)
    assert unmatched == Counter(key for key in ids if key not in lookup_ids)
