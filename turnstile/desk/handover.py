"""Allocate check-ins for accounts where a capped pass can run out and fall back to another.

When a pass runs out depends on when the previous one did, so ``shares`` allocates sequentially.
This module limits the input to that step for every account:

* Consecutive check-ins in the same slot are collapsed into *runs*. The sequential step only splits
  runs into *allocations* with one decision each. In entry order, an account has about one run per day.
* In request order it can have many more, so redundant runs are pruned for hot accounts.
* Accounts with very many passes are processed in *tiers* of passes that each fit in one task.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.desk.shares import share_runs
from turnstile.functions.passes import CHARGE_ORDER
from turnstile.operators.joins import lookup
from turnstile.operators.ordering import RANGE_BUCKET, split_hot_keys
from turnstile.operators.parallel import run_in_parallel
from turnstile.operators.rows import delete_rows, union_all, update_from
from turnstile.sources.scratch import materialize


def share_out(
    requests: DataFrame,
    options: DataFrame,
    order: Sequence[str],
    account: Sequence[str],
    slot: Sequence[str],
) -> DataFrame:
    """Add each request's allocated pass, its ``uses`` before the request, and ``admitted``."""
    (bucketed_requests, hot_requests), (tiered_options, hot_options) = run_in_parallel(
        requests.sparkSession,
        lambda: split_hot_keys(requests, account, order),
        lambda: split_hot_keys(materialize(options), account, CHARGE_ORDER),
    )
    requests_with_runs = _assign_runs(bucketed_requests, order, account, slot)
    runs = requests_with_runs.groupBy(*slot, RANGE_BUCKET, "run_start", "run_id").agg(
        F.count("*").alias("size"),
        F.min("offset").alias("offset"),
        F.lit(None).cast("bigint").alias("last_entry"),
    )
    allocate = partial(
        share_runs if hot_options is None else _allocate_in_tiers,
        options=tiered_options.withColumnRenamed(RANGE_BUCKET, "tier"),
        account=account,
        slot=slot,
    )
    allocations = (
        allocate(runs)
        if hot_requests is None
        else _allocate_with_run_pruning(runs, allocate, account, slot)
    )
    return _apply_allocations(requests_with_runs, allocations, requests.columns)


def _assign_runs(
    bucketed_requests: DataFrame,
    order: Sequence[str],
    account: Sequence[str],
    slot: Sequence[str],
) -> DataFrame:
    """Add each request's ``run_id`` (the run's first request id), ``run_start`` and ``offset``."""
    window = Window.partitionBy(*account, RANGE_BUCKET).orderBy(*order)
    slot_key = F.struct(*slot)
    numbered = bucketed_requests.withColumns(
        {
            "place": F.row_number().over(window),
            "opens_run": ~slot_key.eqNullSafe(F.lag(slot_key).over(window)),
        }
    )
    run_head = F.max(F.when(F.col("opens_run"), F.struct("place", "request_id"))).over(
        window
    )
    return numbered.withColumn("head", run_head).select(
        *bucketed_requests.columns,
        F.col("head.request_id").alias("run_id"),
        F.col("head.place").alias("run_start"),
        (F.col("place") - F.col("head.place")).cast("long").alias("offset"),
    )


def _allocate_in_tiers(
    runs: DataFrame, options: DataFrame, account: Sequence[str], slot: Sequence[str]
) -> DataFrame:
    """Allocate like ``share_runs``, for accounts with too many passes for a single task.

    A pass's allocations depend only on the passes charged before it, so each account is processed
    one ``tier`` of passes at a time. Check-ins with no pass in a tier carry over to the next.
    Tiers that no check-in reaches are never loaded.
    """
    runs = runs.withColumn("tried", F.lit(-1))
    results = []
    while True:
        runs = materialize(runs)
        candidates = lookup(
            options, runs.select(*slot, "tried").distinct(), slot, "inner"
        )
        remaining_options = candidates.filter("tier > tried").drop("tried")
        next_tiers = remaining_options.groupBy(*account).agg(
            F.min("tier").alias("tier")
        )
        tier_options = materialize(
            lookup(remaining_options, next_tiers, [*account, "tier"], "left_semi")
        )
        if tier_options.isEmpty():
            unmatched = runs.select("run_id", "offset", F.lit(False).alias("admitted"))
            return union_all([*results, unmatched])

        deferred_runs, current_runs = delete_rows(
            runs, tier_options.select(*slot, "tier").distinct(), slot
        )
        allocations = materialize(share_runs(current_runs, tier_options, account, slot))
        results.append(allocations.filter(F.isnotnull("pass_id")))
        remainders = allocations.filter(F.isnull("pass_id")).select(
            "run_id", "offset", "last_entry"
        )
        carryover_runs = current_runs.drop("offset", "last_entry", "tried").join(
            remainders, "run_id"
        )
        runs = deferred_runs.unionByName(
            carryover_runs.withColumnRenamed("tier", "tried")
        )


def _allocate_with_run_pruning(
    runs: DataFrame,
    allocate: Callable[[DataFrame], DataFrame],
    account: Sequence[str],
    slot: Sequence[str],
) -> DataFrame:
    """Compute ``allocate(runs)`` with pruning, for hot accounts whose requests interleave days.

    In a range bucket that consumes no uses, every run of a slot after the second has the same
    result as the second, which the ``like`` column references. Those runs are pruned initially
    and restored only in buckets that do consume a use.
    """
    second_run_id = F.nth_value("run_id", 2).over(
        Window.partitionBy(*slot, RANGE_BUCKET).orderBy("run_start")
    )
    runs = runs.withColumn("like", second_run_id).withColumn(
        "like", F.nullif("like", "run_id")
    )
    bucket_key = [*account, RANGE_BUCKET]
    while True:
        runs = materialize(runs)
        pruned_runs = runs.filter(F.isnotnull("like")).select(
            *bucket_key, "run_id", "like"
        )
        allocations = materialize(allocate(runs.filter(F.isnull("like"))))
        charges = allocations.filter(F.col("admitted") & F.isnotnull("max_uses"))
        charged_buckets = (
            runs.join(charges, "run_id", "left_semi").select(*bucket_key).distinct()
        )
        if lookup(pruned_runs, charged_buckets, bucket_key, "left_semi").isEmpty():
            copied_allocations = lookup(
                pruned_runs,
                allocations.withColumnRenamed("run_id", "like"),
                "like",
                "inner",
            )
            return allocations.union(copied_allocations.select(*allocations.columns))
        runs = update_from(runs, charged_buckets, bucket_key, {"like": None})


def _apply_allocations(
    requests: DataFrame, allocations: DataFrame, columns: list[str]
) -> DataFrame:
    """Forward-fill each allocation's decision and pass onto the requests it covers."""
    boundaries = allocations.select(
        "run_id", "offset", F.struct(*allocations.columns).alias("share")
    )
    run_window = Window.partitionBy("run_id").orderBy(
        "offset", F.asc_nulls_first("request_id")
    )
    filled = union_all([requests, boundaries]).withColumn(
        "share", F.last("share", True).over(run_window)
    )
    consumes_uses = F.col("share.admitted") & F.isnotnull("share.max_uses")
    uses_consumed = F.when(
        consumes_uses, F.col("offset") - F.col("share.offset")
    ).otherwise(0)
    return filled.filter(F.isnotnull("request_id")).select(
        *columns,
        *(f"share.{name}" for name in ("admitted", "pass_id", "type_id", "max_uses")),
        (F.col("share.uses") + uses_consumed).alias("uses"),
    )
