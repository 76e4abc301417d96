"""Find titles with similar audiences using one fixed-size MinHash sketch per title.

Each user is hashed into one of `BINS` bins, and a sketch stores the minimum hash per bin (Li,
Owen and Zhang, "One Permutation Hashing", 2012). Jaccard similarity is estimated as the fraction
of matching bins among those non-empty in either sketch, with a standard error under 0.016.

Only titles that share a locality-sensitive hashing (LSH) band are compared. A band is two
consecutive minima under a fixed permutation of the bins. They come from two different users,
so a single account cannot create a candidate pair.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    bit_count,
    bit_or,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    pmod,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from showtally.functions.bits import bit_mask
from showtally.operators.lineage import materialize_as_parquet

BINS = 1024

# A pair shares a band with about 99% probability at similarity 0.15, and nearly 100% at 0.3.
_NUM_BIN_PERMUTATIONS = 5
_BANDS_PER_PERMUTATION = 60


def build_minhash_sketches(plays: DataFrame, floor: int) -> DataFrame:
    """Return `title` and `minima` for titles with at least `floor` users.

    Intended for a `floor` of a few dozen. Distinct users per bin are estimated from the minimum
    and maximum hashes and a bitmask of additional hash bits. This never overcounts, and misses
    one of 30 users with a probability of about 1 in 5,000.
    """
    user_hash = xxhash64("user_no")
    set_bit_count = bit_count(bit_or(bit_mask(shiftright(user_hash, 40).cast("int"))))
    estimated_users = greatest(
        set_bit_count, when(F.min(user_hash) < F.max(user_hash), 2)
    )
    return (
        plays.groupBy("title", _bin_index(user_hash))
        .agg(F.min(user_hash).alias("minimum"), estimated_users.alias("users"))
        .groupBy("title")
        .agg(collect_list("minimum").alias("minima"), F.sum("users").alias("users"))
        .filter(col("users") >= floor)
        .drop("users")
    )


def find_candidate_pairs(sketches: DataFrame) -> DataFrame:
    """Find distinct title pairs that share an LSH band, with `title_a` < `title_b`."""

    def with_sort_key(min_hash: Column) -> Column:
        return struct(
            xxhash64(_bin_index(min_hash), "order"), min_hash.alias("minimum")
        )

    leading_minima = F.slice(
        sort_array(transform("minima", with_sort_key)), 1, _BANDS_PER_PERMUTATION + 1
    )
    left_bands = (
        sketches.withColumn("order", explode(lit(list(range(_NUM_BIN_PERMUTATIONS)))))
        .select("title", leading_minima["minimum"].alias("run"))
        .selectExpr(
            "title AS title_a",
            "explode(transform(slice(run, 2, size(run)), (next, i) -> xxhash64(run[i], next)))",
        )
    )
    right_bands = left_bands.withColumnRenamed("title_a", "title_b")
    return (
        left_bands.join(right_bands, "col")
        .filter("title_a < title_b")
        .drop("col")
        .distinct()
    )


def find_similar_audiences(
    plays: DataFrame, floor: int, threshold: float = 0.1
) -> DataFrame:
    """Return candidate title pairs with an `approx_similarity` of at least `threshold`."""
    sketches = materialize_as_parquet(build_minhash_sketches(plays, floor))
    non_empty_bins = array_union(transform("a", _bin_index), transform("b", _bin_index))
    jaccard_estimate = size(array_intersect("a", "b")) / size(non_empty_bins)
    return (
        find_candidate_pairs(sketches)
        .join(sketches.toDF("title_a", "a"), "title_a")
        .join(sketches.toDF("title_b", "b"), "title_b")
        .select("title_a", "title_b", jaccard_estimate.alias("approx_similarity"))
        .filter(col("approx_similarity") >= threshold)
    )


def _bin_index(draw: Column) -> Column:
    return pmod(draw, lit(BINS))
