"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTITION_KEY = "_spread"

Keys = str | Sequence[str]


def key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Keys, how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``lookup_df``, which has few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits
    the skewed partitions of ``df``. However, it only splits them when both sides are shuffled for
    that join alone. That excludes a table just aggregated on the key and a join followed by more
    work on the key, which are exactly the cases where hot keys occur. Adding a derived join key
    forces dedicated shuffles, so skewed partitions can always be split. The derived value is the
    same for nearly all keys, so it adds almost nothing to a compressed shuffle.
    """
    keys, schema = key_list(keys), df.schema.toNullable()
    derived_key = (
        F.hash(*(F.col(key).try_cast(schema[key].dataType) for key in keys)) == 0
    )
    df = df.withColumn(_PARTITION_KEY, derived_key)
    lookup_df = lookup_df.withColumn(_PARTITION_KEY, derived_key)
    return df.join(lookup_df, [*keys, _PARTITION_KEY], how).drop(_PARTITION_KEY)


def flag_matches(
    df: DataFrame, lookup_df: DataFrame, keys: Keys, flag_column: str
) -> DataFrame:
    """Add ``flag_column``: whether the row's key is in ``lookup_df``, whose keys must be unique."""
    flagged_keys = lookup_df.select(*key_list(keys), F.lit(True).alias(flag_column))
    return lookup(df, flagged_keys, keys).withColumn(
        flag_column, F.isnotnull(flag_column)
    )


def expanding_join(left: DataFrame, right: DataFrame, keys: Keys) -> DataFrame:
    """Run an inner join whose output can be far larger than its inputs.

    Spark sizes tasks by their input, so it would run such a join in only a few tasks. Repartitioning
    to a fixed partition count keeps the output distributed across the cluster.
    """
    keys = key_list(keys)
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return left.repartition(num_partitions, *keys).join(
        right.repartition(num_partitions, *keys), keys
    )
