"""Exact sets of integer ids, stored as bitmaps with one 64-bit word per row.

A bitmap is a group of (`word`, `bits`) rows, so it is distributed like any other data and no task
has to hold all of it. It never has more rows than members, and dense sets, which account for
most of the volume, need up to 64 times fewer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    shiftright,
)

from showtally.functions.bits import WORD_BITS, bit_mask


def word_index(member_col: str) -> Column:
    """Return the index of the bitmap word that holds an id."""
    return shiftright(member_col, WORD_BITS.bit_length() - 1).alias("word")


def member_bit(member_col: str) -> Column:
    """Return the bit mask for an id within its word."""
    return bit_mask(pmod(member_col, lit(WORD_BITS)).cast("int"))


def build_bitmaps(df: DataFrame, keys: Sequence[str], member_col: str) -> DataFrame:
    """Build a bitmap of the distinct non-null ids in `member_col` for each key."""
    return df.groupBy(*keys, word_index(member_col)).agg(
        bit_or(member_bit(member_col)).alias("bits")
    )


def unite(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the union of the bitmaps for each key."""
    return bitmaps.groupBy(*keys, "word").agg(bit_or("bits").alias("bits"))


def subtract_bitmaps(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the set difference `left` minus `right` for each key. All-zero words are kept."""
    right_bits = right.select(*keys, "word", col("bits").alias("_taken"))
    remaining_bits = expr("bits & ~coalesce(_taken, 0)")
    return (
        left.join(right_bits, [*keys, "word"], "left")
        .withColumn("bits", remaining_bits)
        .drop("_taken")
    )


def member_count(bits: Column | str = "bits") -> Column:
    """Return an aggregate expression for the cardinality of the group's bitmap."""
    return coalesce(F.sum(bit_count(bits)), lit(0))
