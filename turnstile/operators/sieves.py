"""Bitmap prefilters for joins that match only a few rows of a large table.

The other side's join keys are stored in a bounded-size bitmap, which is broadcast. Collisions cause
false positives, so an exact join is still required. The false positive rate grows with the number
of keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from turnstile.operators.id_sets import BITS, BLOCK, has_id, id_block, build_id_bitmaps
from turnstile.operators.joins import Keys, key_list, lookup
from turnstile.operators.rows import union_all
from turnstile.sources.scratch import materialize

_BIT_INDEX = "_mark"

# ``build_id_bitmaps`` packs this many bits into about a million rows at most.
_FILTER_BITS = 2**26


def prefilter_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Keys
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``lookup_df`` and the rest."""
    bit_index = _bit_index(df, key_list(keys))
    bitmaps = materialize(
        build_id_bitmaps(lookup_df.select(bit_index.alias(_BIT_INDEX)), _BIT_INDEX)
    )
    indexed = df.withColumn(_BIT_INDEX, bit_index).withColumn(
        BLOCK, id_block(_BIT_INDEX)
    )
    joined = indexed.join(F.broadcast(bitmaps), BLOCK, "left")
    may_match = has_id(BITS, _BIT_INDEX)
    return joined.filter(may_match).select(*df.columns), joined.filter(
        ~may_match
    ).select(*df.columns)


def sparse_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Keys, how: str = "left"
) -> DataFrame:
    """Run a ``lookup`` that shuffles only rows that may match. Both sides are read twice."""
    candidates, non_candidates = prefilter_by_keys(df, lookup_df, keys)
    joined = lookup(candidates, lookup_df, keys, how)
    return (
        union_all([joined, non_candidates]) if how in ("left", "left_anti") else joined
    )


def split_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Keys
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into matched and unmatched rows. Assumes ``lookup_df`` has few rows per key."""
    candidates, non_candidates = prefilter_by_keys(df, lookup_df, keys)
    false_positives = lookup(candidates, lookup_df, keys, "left_anti")
    return lookup(candidates, lookup_df, keys, "left_semi"), non_candidates.unionByName(
        false_positives
    )


def _bit_index(df: DataFrame, keys: list[str]) -> Column:
    """Map a key to a bit index. A single integer key is not hashed, so nearby ids share blocks."""
    schema = df.schema.toNullable()
    values = [F.col(key).try_cast(schema[key].dataType) for key in keys]
    is_integer_key = len(keys) == 1 and isinstance(
        schema[keys[0]].dataType, IntegralType
    )
    return F.pmod(
        values[0] if is_integer_key else F.xxhash64(*values), F.lit(_FILTER_BITS)
    )
