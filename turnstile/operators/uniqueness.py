"""Enforce unique constraints on a sequence of insert, update and delete statements.

Unlike a claim, a key released by a row can be reused from the next statement on.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnstile.operators.joins import lookup
from turnstile.operators.rows import delete_rows, latest_per_key, union_all, upsert_rows
from turnstile.operators.sieves import prefilter_by_keys
from turnstile.operators.tangles import fold_components, assign_components_and_rounds
from turnstile.sources.scratch import materialize

_ORDER_COLUMNS = ("tick", "change_id")
_RESULT_SCHEMA = "tick long, change_id long, holder string, keys array<string>, status string, applied boolean"


def unique_keys(**keys: Column) -> Column:
    """Build an array of a row's non-null key values, each prefixed with its violation status."""
    return F.array_compact(
        F.array(*(F.concat(F.lit(f"{status}:"), key) for status, key in keys.items()))
    )


def check_unique_constraints(writes: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each write's statement ``status`` (null if accepted) and whether it was ``applied``.

    Each write has its statement's ``tick``, a ``change_id`` that orders it within the statement, an
    ``action`` (insert, update or delete), a ``holder`` that identifies its row, and its
    ``unique_keys`` as ``keys``. ``existing`` has the ``holder`` and ``keys`` of the initial rows.

    A statement is rejected atomically if it inserts an existing row (DUPLICATE_ID), or if it ends
    with a row having gained a key that another row holds. With multiple violations, the status that
    sorts last is reported. Updating or deleting a missing row is a no-op.

    ``existing`` is read several times, but only rows and keys the writes reference are shuffled.
    """
    empty_on_delete = F.when(F.col("action") == "delete", F.array())
    writes = materialize(
        writes.withColumn("keys", empty_on_delete.otherwise(F.col("keys")))
    )
    candidates, non_candidates = prefilter_by_keys(existing, writes, "holder")
    writes = lookup(writes, candidates.withColumnRenamed("keys", "had"), "holder")
    link_values = F.concat("keys", F.ifnull("had", F.array()), F.array("holder"))
    writes, num_rounds = assign_components_and_rounds(writes, "tick", link_values)
    affected_ids = writes.filter(F.isnotnull("had")).select("holder").distinct()
    unchanged, current_rows = delete_rows(candidates, affected_ids, "holder")
    candidate_keys, _ = prefilter_by_keys(
        _explode_keys(non_candidates.unionByName(unchanged)),
        _explode_keys(writes),
        "key",
    )
    static_keys = candidate_keys.distinct()
    if num_rounds > 1:
        static_keys = materialize(static_keys)
    results = []
    for round_index in range(max(num_rounds, 1)):
        round_writes = writes.filter(F.col("turn") == round_index)
        if results:
            latest = latest_per_key(
                results[-1].filter("applied"), "holder", _ORDER_COLUMNS
            )
            current_rows = materialize(upsert_rows(current_rows, latest, "holder"))
            round_writes = lookup(
                round_writes.drop("had"),
                current_rows.withColumnRenamed("keys", "had"),
                "holder",
            )
        results.append(_validate_round(round_writes, current_rows, static_keys))
    return union_all(results).select(*_ORDER_COLUMNS, "status", "applied")


def _explode_keys(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(F.explode("keys").alias("key"), *columns)


def _validate_round(
    writes: DataFrame, current_rows: DataFrame, static_keys: DataFrame
) -> DataFrame:
    """Validate one round, passing each component its keys' ``holders`` counts, then its writes."""
    key_counts = (
        _explode_keys(current_rows)
        .union(static_keys)
        .groupBy("key")
        .agg(F.count("*").alias("holders"))
    )
    initial_counts = _explode_keys(writes, "tangle").distinct().join(key_counts, "key")
    steps = union_all([initial_counts, writes])
    return materialize(
        fold_components(
            steps,
            _ORDER_COLUMNS,
            _validate_component,
            StructType.fromDDL(_RESULT_SCHEMA),
        )
    )


def _validate_component(steps: Iterator[tuple]) -> Iterator[tuple]:
    """Validate one component's statements in order, yielding a result for each write.

    ``row_keys`` maps each written holder to its keys, or to None if the row does not exist.
    """
    key_counts, row_keys = Counter(), {}
    for tick, group in groupby(steps, attrgetter("tick")):
        statement = list(group)
        if tick is None:
            key_counts.update({step.key: step.holders for step in statement})
            continue
        before = {
            write.holder: row_keys.get(write.holder, write.had) for write in statement
        }
        after, applied, violations = dict(before), [], []
        for write in statement:
            applied.append((after[write.holder] is None) == (write.action == "insert"))
            if applied[-1]:
                after[write.holder] = None if write.action == "delete" else write.keys
            elif write.action == "insert":
                violations.append("DUPLICATE_ID")
        deltas = Counter(key for keys in after.values() for key in keys or ())
        deltas.subtract(key for keys in before.values() for key in keys or ())
        added_keys = (
            key
            for row_id in after
            for key in {*(after[row_id] or ())} - {*(before[row_id] or ())}
        )
        violations += (
            key.partition(":")[0]
            for key in added_keys
            if key_counts[key] + deltas[key] > 1
        )
        status = max(violations, default=None)
        if status is None:
            key_counts.update(deltas)
            row_keys |= after
        for write, was_applied in zip(statement, applied):
            holder = write.holder
            yield tick, write.change_id, holder, after[
                holder
            ], status, was_applied and not status
