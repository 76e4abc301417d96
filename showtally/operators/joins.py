"""Join helpers for skewed keys.

Adaptive query execution splits the skewed partitions of a join too large to broadcast, but only if
both sides come directly from a shuffle and no downstream step relies on the join's partitioning.
`aggregate_by_key` ensures the first condition and `join_skewed` the second.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from showtally.functions.bits import WORD_BITS, bit_mask
from showtally.operators.lineage import measure, materialize_as_parquet

BROADCAST_LIMIT_BYTES = 64 << 20
_ROW_OVERHEAD_BYTES = 32
_FILTER_WORDS = 1 << 20


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by `keys`, for joining back to rows that may be skewed on those keys.

    A plain aggregate is already partitioned by its keys, and would enter the join unshuffled.
    Grouping by a struct of the keys hides that, at the cost of shuffling the few result rows.
    """
    aggregated_df = df.groupBy(struct(*keys).alias("_key")).agg(*aggregates)
    return aggregated_df.select("_key.*", *aggregated_df.columns[1:])


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a possibly skewed key, before a step that groups by that key and other columns.

    That step would reuse the join's partitioning and process all rows of a hot key in one task.
    Wrapping the key in a no-op expression forces it to shuffle by its own grouping keys.
    """
    return df.join(lookup_df, key, how).withColumn(key, greatest(key, key))


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether `df` fits in `max_bytes`. This scans it, so materialize it first."""
    row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
    return (measure(df, size=F.sum(row_bytes))["size"] or 0) <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint if the materialized `df` fits in `max_bytes`, to avoid a shuffle."""
    return broadcast(df) if fits_broadcast(df, max_bytes) else df


def filter_possible_matches(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys are in `lookup_df`, plus a few false positives, without shuffling `df`.

    The lookup keys are hashed into a broadcast bitmap of at most a million words. A very large
    table only raises the false positive rate. The keys must have the same types on both sides.
    """
    return _apply_bitmap_filter(df, lookup_df, keys, "left_semi")


def filter_definite_non_matches(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return exactly the rows that `filter_possible_matches` drops."""
    return _apply_bitmap_filter(df, lookup_df, keys, "left_anti")


def _apply_bitmap_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 8), lit(_FILTER_WORDS))
    key_mask = bit_mask(pmod(key_hash, lit(WORD_BITS)).cast("int"))
    bitmap_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(key_mask) != 0)
    return df.join(broadcast(bitmap_df), is_set, how)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    max_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Inner- or left-join a large DataFrame to a lookup table, minimizing the rows shuffled.

    If Spark would not auto-broadcast the table, it is measured and broadcast if it fits in
    `max_bytes`. Otherwise, only the rows that may have a match are shuffled.
    """
    if _is_auto_broadcastable(lookup_df):
        return df.join(lookup_df, key, how)
    lookup_df = materialize_as_parquet(lookup_df)
    if fits_broadcast(lookup_df, max_bytes):
        return df.join(broadcast(lookup_df), key, how)
    joined_df = filter_possible_matches(df, lookup_df, [key]).join(lookup_df, key, how)
    if how == "inner":
        return joined_df
    return joined_df.unionByName(
        _apply_bitmap_filter(df, lookup_df, [key], "left_anti"),
        allowMissingColumns=True,
    )


def _is_auto_broadcastable(df: DataFrame) -> bool:
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= sql_conf.autoBroadcastJoinThreshold()
