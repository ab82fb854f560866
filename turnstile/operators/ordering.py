"""Order-dependent calculations that never load a whole hot key or table into a single task.

Rows are range-partitioned by the sort order into *range buckets*, one per shuffle partition. Each
bucket is processed independently, and only one summary row per bucket is passed to later buckets.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.logic import any_null, is_true
from turnstile.operators.joins import Keys, key_list, lookup
from turnstile.operators.rows import union_all
from turnstile.session import get_task_row_limit
from turnstile.sources.scratch import materialize

RANGE_BUCKET = "_slice"

# The low 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
_ROW_IN_PARTITION_MASK = 2**33 - 1

# A hot key makes its hash bucket oversized, so bucket counts rule out most keys without
# shuffling them.
_KEY_BUCKETS = 16_384

# Above this many oversized buckets, skip the bucket filter and count all keys.
_LISTED_BUCKETS = 1_024


def assign_range_buckets(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``RANGE_BUCKET``, which is non-decreasing in ``order`` and equal for ties.

    Spark resamples the range bounds for every plan, so the result is materialized to keep them
    stable.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn(RANGE_BUCKET, F.spark_partition_id())
    )


def is_single_bucket(bucketed: DataFrame) -> bool:
    """Return whether Spark put all rows in one bucket. Each bucket is written as one file."""
    return len(bucketed.inputFiles()) == 1


def split_hot_keys(
    rows: DataFrame, keys: Keys, order: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Add ``RANGE_BUCKET`` so that each (key, bucket) group fits in a task.

    Returns all rows and the hot-key rows, or None for the latter if there are no hot keys. Other
    keys stay in a single bucket and need no extra shuffle.
    """
    keys = key_list(keys)
    hash_bucket = F.pmod(F.hash(*keys), F.lit(_KEY_BUCKETS))
    exceeds_limit = F.col("count") > get_task_row_limit(rows.sparkSession)
    hot_buckets = [
        bucket_id
        for bucket_id, _ in rows.groupBy(hash_bucket)
        .count()
        .filter(exceeds_limit)
        .collect()
    ]
    candidates = (
        rows.filter(hash_bucket.isin(hot_buckets))
        if len(hot_buckets) <= _LISTED_BUCKETS
        else rows
    )
    hot_keys = candidates.groupBy(*keys).count().filter(exceeds_limit).select(*keys)
    if not hot_buckets or hot_keys.isEmpty():
        return rows.withColumn(RANGE_BUCKET, F.lit(0)), None
    hot_keys = materialize(hot_keys)
    hot_rows = assign_range_buckets(
        lookup(rows, hot_keys, keys, "left_semi"), [*keys, *order]
    )
    other_rows = lookup(rows, hot_keys, keys, "left_anti").withColumn(
        RANGE_BUCKET, F.lit(0)
    )
    return other_rows.unionByName(hot_rows), hot_rows


def with_running_values(
    rows: DataFrame,
    keys: Keys,
    order: Sequence[str],
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running values per key. Keys must be non-null and ``order`` must have no ties.

    ``totals`` are cumulative sums including the current row, so summing 1 gives a row number.
    ``previous`` are the last non-null values before the row, as for a lag or an as-of join.
    """
    keys, totals, previous = key_list(keys), totals or {}, previous or {}
    bucketed, hot_rows = split_hot_keys(rows, keys, order)
    bucket_window = Window.partitionBy(*keys, RANGE_BUCKET).orderBy(*order)
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    result = bucketed.withColumns(
        {name: F.sum(value).over(running_window) for name, value in totals.items()}
        | {
            name: F.last(value, ignorenulls=True).over(preceding_window)
            for name, value in previous.items()
        }
    )
    if hot_rows is None:
        return result.drop(RANGE_BUCKET)

    start_values = _bucket_start_values(hot_rows, keys, order, totals, previous)
    adjusted = result.join(start_values, [*keys, RANGE_BUCKET], "left").withColumns(
        {name: F.col(name) + F.zeroifnull(f"carried.{name}") for name in totals}
        | {name: F.coalesce(name, f"carried.{name}") for name in previous}
    )
    return adjusted.drop(RANGE_BUCKET, "carried")


def _bucket_start_values(
    hot_rows: DataFrame,
    keys: list[str],
    order: Sequence[str],
    totals: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    """Return each key's running values at the start of each range bucket."""
    sort_key = F.struct(*order)
    summaries = hot_rows.groupBy(*keys, RANGE_BUCKET).agg(
        *(F.sum(value).alias(name) for name, value in totals.items()),
        *(
            F.max_by(value, F.when(value.isNotNull(), sort_key)).alias(name)
            for name, value in previous.items()
        ),
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(RANGE_BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_values = F.struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in totals),
        *(
            F.last(name, ignorenulls=True).over(preceding_window).alias(name)
            for name in previous
        ),
    )
    return summaries.select(*keys, RANGE_BUCKET, start_values.alias("carried"))


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    keys: Keys,
    order: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` from the key's latest version at or before each row in ``order``.

    The inputs are unioned and sorted, which avoids joining each row to every version of its key.
    """
    keys = key_list(keys)
    timeline = union_all(
        [
            rows.dropna(subset=keys).withColumn("_asks", F.lit(True)),
            versions.select(
                *keys,
                *order,
                F.lit(False).alias("_asks"),
                F.col(value_col).alias("_set"),
            ),
        ]
    )
    filled = with_running_values(
        timeline, keys, [*order, "_asks"], previous={value_col: F.col("_set")}
    )
    matched = filled.filter("_asks").select(*rows.columns, value_col)
    return union_all([matched, rows.filter(any_null(keys))])


def assign_ids(
    rows: DataFrame,
    name: str,
    order: Sequence[str],
    after: int = 0,
    where: Column | None = None,
) -> DataFrame:
    """Add column ``name`` with sequential ids in ``order``, starting at ``after + 1``.

    Rows that do not match ``where`` get null. The ids do not depend on the input partitioning,
    and the result is read from a materialized table, so it is cheap to reuse.
    """
    is_skipped = F.lit(False) if where is None else ~is_true(where)
    order = ["_skipped", *order]
    partitioned = rows.withColumn("_skipped", is_skipped).repartitionByRange(*order)
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
    sorted_rows = partitioned.sortWithinPartitions(*order)
    staged = materialize(
        sorted_rows.withColumns({RANGE_BUCKET: F.spark_partition_id(), name: row_index})
    )
    new_id = after + 1 + _bucket_row_offset(staged) + F.col(name)
    return staged.withColumn(name, F.when(~F.col("_skipped"), new_id)).drop(
        "_skipped", RANGE_BUCKET
    )


def _bucket_row_offset(bucketed: DataFrame) -> Column:
    sizes = (
        {}
        if is_single_bucket(bucketed)
        else dict(bucketed.groupBy(RANGE_BUCKET).count().collect())
    )
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0
    )
    offset_array = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    return F.zeroifnull(F.get(offset_array, RANGE_BUCKET))
