"""Exact sets of integer ids, stored as one bitmap per block of 64 consecutive ids.

Sequential ids are dense, so such a set has far fewer rows than ids. Spark can then broadcast it,
which avoids shuffling the table being checked for membership. Sparse ids give the same results at
the cost of an ordinary join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.bits import bit_mask
from turnstile.functions.logic import is_true
from turnstile.operators.joins import lookup
from turnstile.sources.scratch import materialize

BLOCK, BITS = "_block", "_bits"

_IN_SET = "_listed"


def id_block(key: str) -> Column:
    return F.shiftright(F.col(key).cast("bigint"), 6)


def id_place(key: str) -> Column:
    return F.pmod(key, F.lit(64)).cast("int")


def id_bit(key: str) -> Column:
    return bit_mask(id_place(key))


def has_id(bitmap_column: str, key: str) -> Column:
    """Return whether the id's bit is set in its block's bitmap; false if either is null."""
    return is_true(F.col(bitmap_column).bitwiseAND(id_bit(key)) != 0)


def build_id_bitmaps(df: DataFrame, key: str) -> DataFrame:
    """Encode the non-null values of ``key`` as one ``BITS`` bitmap per ``BLOCK``."""
    by_block = df.filter(F.isnotnull(key)).groupBy(id_block(key).alias(BLOCK))
    return by_block.agg(F.bit_or(id_bit(key)).alias(BITS))


def join_on_id_block(
    df: DataFrame, blocks: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``blocks`` on the ``BLOCK`` that contains each row's ``key``."""
    return lookup(df.withColumn(BLOCK, id_block(key)), blocks, BLOCK, how).drop(BLOCK)


def flag_ids(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add ``flag_column``: whether the row's ``key`` is non-null and appears in ``lookup_df``."""
    joined = join_on_id_block(df, materialize(build_id_bitmaps(lookup_df, key)), key)
    return joined.withColumn(flag_column, has_id(BITS, key)).drop(BITS)


def split_by_ids(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (matched, unmatched) rows by whether ``key`` appears in ``lookup_df``."""
    flagged = flag_ids(df, lookup_df, key, _IN_SET)
    return flagged.filter(_IN_SET).drop(_IN_SET), flagged.filter(~F.col(_IN_SET)).drop(
        _IN_SET
    )


def missing_ids(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return id bitmaps of the ``key`` values that are in ``df`` but not in ``lookup_df``."""
    lookup_bitmaps = build_id_bitmaps(lookup_df, key).withColumnRenamed(BITS, _IN_SET)
    missing_bits = F.col(BITS).bitwiseAND(F.bitwise_not(F.zeroifnull(_IN_SET)))
    blocks = build_id_bitmaps(df, key).join(lookup_bitmaps, BLOCK, "left")
    return blocks.filter(missing_bits != 0).select(BLOCK, missing_bits.alias(BITS))
