"""Range joins as equi-joins on grid cells, so that cost scales with matches, not group sizes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.operators.joins import Keys, expanding_join, key_list

# Ratio between the cell sizes of consecutive grid levels.
_LEVEL_RATIO = 32

# Intervals with the same key and start are salted across this many buckets to reduce join skew.
_SALT_BUCKETS = 32


def points_in_intervals(
    points: DataFrame,
    intervals: DataFrame,
    keys: Keys,
    *,
    at: Column,
    start: Column,
    end: Column,
    cell: int,
) -> DataFrame:
    """Join each point to the intervals with the same key where ``start <= at <= end``.

    All three are integers. ``cell`` is the finest grid's cell size, ideally close to the typical
    interval length. A longer interval is assigned to the level whose cells are just shorter than
    it, and each point probes every level in use. The inputs must share no column names other than
    the join keys.
    """
    level = F.floor(
        F.log(float(_LEVEL_RATIO), F.greatest(end / cell - start / cell, F.lit(1)))
    )
    with_levels = intervals.filter(start <= end).withColumn("_level", level)
    levels = [level for (level,) in with_levels.select("_level").distinct().collect()]
    cell_size = cell * F.pow(F.lit(_LEVEL_RATIO), "_level")
    cells = F.sequence(F.floor(start / cell_size), F.floor(end / cell_size))
    interval_cells = with_levels.withColumn("_cell", F.explode(cells))
    probes = points.withColumn("_level", F.explode(F.lit(levels).cast("array<bigint>")))
    probes = probes.withColumn("_cell", F.floor(at / cell_size))
    candidates = probes.join(interval_cells, [*key_list(keys), "_level", "_cell"])
    return candidates.filter(at.between(start, end)).drop("_cell")


def days_in_ranges(
    days: DataFrame, ranges: DataFrame, keys: Keys, day: str
) -> DataFrame:
    """Join on ``keys`` where ``day`` is between ``start_date`` and ``end_date``, inclusive."""
    at, start, end = (F.unix_date(column) for column in (day, "start_date", "end_date"))
    return points_in_intervals(days, ranges, keys, at=at, start=start, end=end, cell=32)


def overlapping_pairs(
    rows: DataFrame, key: str, id_column: str, *, start: Column, end: Column, cell: int
) -> DataFrame:
    """Return each pair of overlapping closed intervals with the same key once, lower id first.

    The output has the key, ``id_column``, ``other_<id_column>``, ``shared_from`` and ``shared_to``.
    Two intervals overlap if and only if one contains the other's start. Intervals are therefore
    joined to the distinct starts they contain, and only those matches are expanded, so disjoint
    pairs are never generated.
    """
    interval = F.struct(
        start.alias("start"), F.col(id_column).alias("id"), end.alias("end")
    )
    intervals = rows.filter(start <= end).select(key, interval.alias("a"))
    salt = F.pmod(F.hash("a.id"), F.lit(_SALT_BUCKETS))
    salted = intervals.select(key, "a.start", salt.alias("lane"), F.col("a").alias("b"))
    contained_starts = points_in_intervals(
        salted.drop("b").distinct(),
        intervals,
        key,
        at=F.col("start"),
        start=F.col("a.start"),
        end=F.col("a.end"),
        cell=cell,
    )
    pairs = expanding_join(contained_starts, salted, [key, "start", "lane"]).filter(
        F.col("a") < F.col("b")
    )
    return pairs.select(
        key,
        F.least("a.id", "b.id").alias(id_column),
        F.greatest("a.id", "b.id").alias(f"other_{id_column}"),
        F.col("b.start").alias("shared_from"),
        F.least("a.end", "b.end").alias("shared_to"),
    )


def merge_intervals(
    rows: DataFrame, key: str, *, start: str, end: str, weight: str, reach: Column
) -> DataFrame:
    """Merge each key's intervals into runs (gaps and islands), allowing gaps of up to ``reach``.

    Returns the key, ``run`` (from 1), ``start``, ``end``, the summed ``weight`` and the previous
    run's end as ``previous_end``. All rows for a key are processed in one task, so pre-aggregate
    them to one row per calendar period.
    """
    key_window = Window.partitionBy(key).orderBy(start, end)
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    is_run_start = F.isnull("previous_end") | (
        F.col(start) > F.col("previous_end") + reach
    )
    return (
        rows.withColumn("previous_end", F.max(end).over(preceding_window))
        .withColumn("run", F.count_if(is_run_start).over(key_window))
        .groupBy(key, "run")
        .agg(
            F.min(start).alias(start),
            F.max(end).alias(end),
            F.sum(weight).alias(weight),
            F.max(F.when(is_run_start, F.col("previous_end"))).alias("previous_end"),
        )
    )
