"""Helpers for bigint bitsets, which Spark can union with a plain hash aggregate."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bit_mask(position: Column) -> Column:
    """Return a mask with only the bit at ``position`` (0 to 63) set."""
    return shift_left(F.lit(1).cast("bigint"), position)


def shift_left(bits: Column, num_bits: Column | int) -> Column:
    return F.call_function("shiftleft", bits, F.lit(num_bits))


def shift_right_unsigned(bits: Column, num_bits: Column | int) -> Column:
    return F.call_function("shiftrightunsigned", bits, F.lit(num_bits))


def longest_run_of_ones(bits: Column) -> Column:
    """Return the length of the longest run of consecutive set bits."""
    return F.length(F.array_max(F.split(F.bin(bits), "0")))


def leading_zeros(bits: Column) -> Column:
    return F.when(bits == 0, 64).otherwise(64 - F.length(F.bin(bits)))
