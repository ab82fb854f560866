"""Hilbert curve sharding, using only built-in DataFrame functions.

Rows that are close on the curve are close in every dimension. A contiguous range of the curve
therefore has a small bounding box, and a reader that filters on any of the dimensions can skip most
shards using their min/max statistics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.frames import (
    pack_row,
    materialize_to_scratch,
    unpack_row,
    with_cumulative_offset,
)
from turnstile.operators.ordering import assign_ids


def hilbert_shards(
    df: DataFrame, dimensions: Sequence[str], num_shards: int, bits: int = 8
) -> DataFrame:
    """Add the Hilbert index ``curve`` and, in that order, a 0-based ``shard`` and ``slot`` in it.

    Each dimension, a column of any sortable type, is bucketed by exact quantiles into ``2**bits``
    cells, nulls first. Shard sizes differ by at most one row, so a skewed value is spread over
    neighbouring shards, and with fewer rows than shards some stay empty. Ties on the curve are
    broken by ``doc_id``, nulls first; duplicate rows each get their own slot.
    """
    if num_shards < 1 or not 0 < bits <= 16 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "there must be a shard and a dimension, with 1 to 16 bits and 63 in all"
        )
    axes = [f"axis{n}" for n in range(len(dimensions))]
    axis_cols = (F.col(name).alias(axis) for name, axis in zip(dimensions, axes))
    tiebreaker = F.monotonically_increasing_id().alias("copy")
    points = materialize_to_scratch(
        df.select(pack_row(df), "doc_id", tiebreaker, *axis_cols)
    )
    num_rows = points.count()

    cells = points
    for axis, boundaries in _quantile_boundaries(points, axes, num_rows, bits).items():
        cells = _quantise(cells, axis, boundaries)
    ranked = assign_ids(
        hilbert_index(cells, axes, bits), "rank", ["curve", "doc_id", "copy"], -1
    )
    shard = F.expr(f"rank * {num_shards} div {max(num_rows, 1)}")
    slot = F.expr(
        f"rank - (shard * {num_rows} + {num_shards - 1}) div {num_shards}"
    ).alias("slot")
    sharded = ranked.withColumn("shard", shard)
    return unpack_row(sharded.select("row", "curve", F.col("shard").cast("int"), slot))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``hilbert_shards`` to a new directory, partitioned by shard.

    Each Parquet file holds a contiguous range of the curve, so its footer statistics allow pruning.
    """
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def hilbert_index(cells: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace the coordinates ``axes``, each ``bits`` wide, with their Hilbert index ``curve``.

    Follows Skilling, "Programming the Hilbert curve" (2004). From the most significant bit down,
    the first axis's lower bits are inverted or swapped with each axis's, which leaves the index in
    Gray code.
    """
    first_axis = F.col(axes[0])
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = F.getbit(axis, F.lit(level)) == 1
            diff_bits = first_axis.bitwiseXOR(F.col(axis)).bitwiseAND(low_mask)
            swapped = F.col(axis).bitwiseXOR(F.when(is_set, 0).otherwise(diff_bits))
            reflected = first_axis.bitwiseXOR(
                F.when(is_set, low_mask).otherwise(diff_bits)
            )
            cells = cells.withColumns({axis: swapped} | {axes[0]: reflected})
    interleaved = " | ".join(
        f"shiftleft(bigint(getbit({axis}, {level})), {level * len(axes) + bit_offset})"
        for level in range(bits)
        for bit_offset, axis in enumerate(reversed(axes))
    )
    indexed = cells.withColumn("curve", F.expr(interleaved)).drop(*axes)
    for shift in (1, 2, 4, 8, 16, 32):
        indexed = indexed.withColumn(
            "curve", F.col("curve").bitwiseXOR(F.shiftright("curve", shift))
        )
    return indexed


def _quantile_boundaries(
    points: DataFrame, axes: list[str], num_rows: int, bits: int
) -> dict[str, list[tuple]]:
    """Return each non-empty cell's (minimum, index) per axis. Values are bucketed by mid-rank."""
    exploded_axis = F.explode(F.array(*map(F.lit, axes))).alias("axis")
    masked_cols = (
        F.when(F.col("axis") == axis, F.col(axis)).alias(axis) for axis in axes
    )
    counts = materialize_to_scratch(
        points.select(exploded_axis, *axes).groupBy("axis", *masked_cols).count()
    )
    cell = F.expr(
        f"(2 * offset + count) * {1 << bits} div {max(2 * num_rows, 1)}"
    ).alias("cell")
    cells = with_cumulative_offset(counts, F.col("count"), axes, ["axis"]).groupBy(
        "axis", cell
    )
    boundaries = {axis: [] for axis in axes}
    lower_bounds = cells.agg(*(F.min(axis).alias(axis) for axis in axes))
    for bound in sorted(lower_bounds.collect(), key=lambda row: row.cell):
        if bound[bound.axis] is not None:
            boundaries[bound.axis].append((bound[bound.axis], bound.cell))
    return boundaries


def _quantise(points: DataFrame, axis: str, boundaries: list[tuple]) -> DataFrame:
    """Replace each value of ``axis`` with its cell index, by binary search over ``boundaries``."""
    if not boundaries:
        # All values are null. A literal 0 would be inlined into every step of the Hilbert
        # transform, and the query plan would grow exponentially.
        return points.withColumn(axis, F.isnotnull(axis).cast("int"))
    data_type = points.schema[axis].dataType
    lower_bounds = F.array(*(F.lit(value).cast(data_type) for value, _ in boundaries))
    points = points.withColumn("step", F.lit(0))
    for power in reversed(range((len(boundaries) - 1).bit_length())):
        candidate_index = F.col("step") + (1 << power)
        next_index = F.when(
            F.get(lower_bounds, candidate_index) <= F.col(axis), candidate_index
        )
        points = points.withColumn("step", next_index.otherwise(F.col("step")))
    return points.withColumn(
        axis, _cell_index(axis, [cell for _, cell in boundaries])
    ).drop("step")


def _cell_index(axis: str, cells: list[int]) -> Column:
    cell_indices = F.expr(f"array({', '.join(map(str, cells))})")
    return F.when(F.isnull(axis), 0).otherwise(F.get(cell_indices, "step"))
