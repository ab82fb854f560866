"""Ordered processing of events that depend only on earlier events in their connected component.

Events linked by a shared value, directly or transitively, form a *component* (column ``tangle``).
Components are independent, so they are processed in parallel in one sorted pass. A component too
large for a task is split once into *rounds* (column ``turn``), which run sequentially.
"""

from collections import namedtuple
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, chain, groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from turnstile.operators.components import connected_components
from turnstile.operators.joins import lookup
from turnstile.operators.ordering import with_running_values
from turnstile.operators.sieves import sparse_lookup
from turnstile.session import get_round_row_limit
from turnstile.sources.scratch import materialize

_RESULTS_PER_BATCH = 10_000


def assign_components_and_rounds(
    df: DataFrame, event_col: str, link_values: Column
) -> tuple[DataFrame, int]:
    """Add the component (``tangle``) and zero-based round (``turn``); also return the round count.

    ``link_values`` is the array of values a row references. An event is never split across rounds.
    Excluding its first event, each round of a component has at most ``get_round_row_limit`` rows.
    """
    df, row_limit = materialize(df), get_round_row_limit(df.sparkSession)
    if (row_count := df.count()) <= row_limit:
        return df.withColumns({"tangle": F.lit(0), "turn": F.lit(0)}), min(row_count, 1)

    # A hash collision only merges two components, which does not affect correctness.
    is_integral = isinstance(df.schema[event_col].dataType, IntegralType)
    node = F.col(event_col).cast("bigint") if is_integral else F.xxhash64(event_col)
    labels = connected_components(_shared_value_edges(df, node, link_values))
    events = (
        df.groupBy(event_col)
        .count()
        .withColumn("node", node)
        .join(labels, "node", "left")
    )
    events = materialize(
        events.select(event_col, "count", F.coalesce("label", "node").alias("tangle"))
    )
    running_counts = with_running_values(
        events, "tangle", [event_col], totals={"so_far": F.col("count")}
    )
    rounds = running_counts.select(
        event_col, "tangle", F.expr(f"(so_far - 1) div {row_limit}").alias("turn")
    )
    df = materialize(lookup(df, rounds, event_col, "inner"))
    return df, df.agg(F.max("turn")).first()[0] + 1


def _shared_value_edges(df: DataFrame, node: Column, link_values: Column) -> DataFrame:
    """Link nodes that share a value to the smallest of them. Unshared values produce no edges."""
    node_values = df.select(
        node.alias("a"), F.explode(F.array_distinct(link_values)).alias("name")
    )
    node_values = node_values.withColumn("name", F.xxhash64("name"))
    node_bounds = node_values.groupBy("name").agg(
        F.min("a").alias("b"), F.max("a").alias("greatest")
    )
    shared_values = materialize(node_bounds.where("b < greatest").select("name", "b"))
    edges = sparse_lookup(node_values, shared_values, "name", "inner").where("a != b")
    return materialize(edges.select("a", "b").distinct())


def fold_components(
    df: DataFrame,
    order: Sequence[str],
    fold_fn: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: StructType,
) -> DataFrame:
    """Stream each component's rows through ``fold_fn`` as named tuples sorted by ``order``."""
    columns = df.columns
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches):
        row_type = namedtuple("Row", columns)
        rows = (
            row_type(*row)
            for batch in batches
            for row in zip(*batch.to_pydict().values())
        )
        results = (fold_fn(group) for _, group in groupby(rows, attrgetter("tangle")))
        for chunk in batched(chain.from_iterable(results), _RESULTS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return (
        df.repartition("tangle")
        .sortWithinPartitions("tangle", *order)
        .mapInArrow(process_partition, schema)
    )
