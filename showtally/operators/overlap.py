"""Top-k set similarity by exact intersection size, for many sets such as title audiences.

Generating set pairs for a member is quadratic in the number of sets it belongs to, and one
shared account can be in every audience. Members are therefore split by degree:

* A *light* member is in at most `max_degree` sets. Its pairs are counted directly, which keeps
  that work linear in the input.
* A *heavy* member is never expanded into pairs. It is added only to the counts of candidate pairs
  that can still reach the top k.

Two sets may share only heavy members. Consider the rarest of those members: every set that
contains it and has the same more frequent members as the matching set overlaps at least as much,
so only the top few of them by weight, their *leaders*, can reach the top k. An account that is in
every set thus contributes one group of leaders as candidates, rather than every set.

All members are counted and all results are exact; `max_degree` affects only performance.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    lit,
    sort_array,
    when,
    xxhash64,
)

from showtally.operators.lineage import materialize, materialize_as_parquet
from showtally.operators.ordering import top_n_per_group

MAX_SETS_PER_LIGHT_MEMBER = 128
_PAIR_KEYS = ["set_id", "other_id"]


class SetOverlaps:
    """Set overlaps from distinct (`set_id`, `member`) rows. The input is scanned three times."""

    def __init__(
        self, memberships: DataFrame, max_degree: int = MAX_SETS_PER_LIGHT_MEMBER
    ):
        memberships = memberships.select("set_id", "member")
        degrees = memberships.groupBy("member").agg(count("*").alias("degree"))
        heavy_members = materialize_as_parquet(
            degrees.filter(col("degree") > max_degree)
        )
        self._heavy = materialize_as_parquet(memberships.join(heavy_members, "member"))
        self._light_pairs = _count_pairs(
            memberships.join(heavy_members, "member", "left_anti")
        )

    def top(self, limit: int, weights: DataFrame) -> DataFrame:
        """Return each set's top `limit` matches among the sets that overlap it.

        `weights` must give every `set_id` a `weight` in (0, 1]. Matches are ranked by
        `score`, which is `shared` times the matching set's weight, then by id.
        """
        return _select_top_pairs(
            self._completed(materialize(self.contenders(limit, weights))),
            weights,
            limit,
        )

    def contenders(self, limit: int, weights: DataFrame) -> DataFrame:
        """Return the candidate pairs for `top`, with `shared` counting only light members."""
        # The exact scores of any `limit` matches give a lower bound for the true top scores.
        initial_pairs = self._completed(
            materialize(_select_top_pairs(self._light_pairs, weights, limit))
        )
        min_score = when(count("*") == limit, F.min("score")).alias("floor")
        lower_bounds = (
            _score_pairs(initial_pairs, weights).groupBy("set_id").agg(min_score)
        )
        heavy_counts = self._heavy.groupBy("set_id").agg(count("*").alias("heavy"))
        bounds = materialize_as_parquet(
            lower_bounds.join(heavy_counts, "set_id", "full").fillna(0)
        )

        heavy_candidates = (
            self._heavy.join(bounds.filter("heavy >= floor"), "set_id", "left_semi")
            .join(self._leaders(limit, weights), "member")
            .filter("set_id <> other_id")
            .select(*_PAIR_KEYS, lit(0).alias("shared"))
        )
        return (
            _score_pairs(self._light_pairs.union(heavy_candidates), weights)
            .join(bounds, "set_id")
            .filter("(shared + heavy) * weight >= floor")
            .groupBy(*_PAIR_KEYS)
            .agg(F.max("shared").alias("shared"))
        )

    def _leaders(self, limit: int, weights: DataFrame) -> DataFrame:
        """Return (`member`, `other_id`) leaders, `limit` + 1 per group to allow for self-pairs."""
        degree_window = Window.partitionBy("set_id").orderBy(desc("degree"), "member")
        prefix_hash = bit_xor(xxhash64("member")).over(degree_window)
        weighted_memberships = self._heavy.withColumn("commoner", prefix_hash).join(
            weights, "set_id"
        )
        leaders = top_n_per_group(
            weighted_memberships,
            ["member", "commoner"],
            [desc("weight"), "set_id"],
            limit + 1,
        )
        return leaders.selectExpr("member", "set_id AS other_id")

    def _completed(self, pairs: DataFrame) -> DataFrame:
        """Add the number of heavy members common to both sets to each pair's `shared` count."""
        other_heavy = self._heavy.withColumnRenamed("set_id", "other_id")
        shared_heavy = pairs.join(self._heavy, "set_id").join(
            other_heavy, ["other_id", "member"], "left_semi"
        )
        partial_counts = pairs.select(*_PAIR_KEYS, "shared").union(
            shared_heavy.select(*_PAIR_KEYS, lit(1))
        )
        return partial_counts.groupBy(*_PAIR_KEYS).agg(F.sum("shared").alias("shared"))


def _score_pairs(pairs: DataFrame, weights: DataFrame) -> DataFrame:
    weighted_pairs = pairs.join(
        weights.selectExpr("set_id AS other_id", "weight"), "other_id"
    )
    return weighted_pairs.withColumn("score", col("shared") * col("weight"))


def _select_top_pairs(pairs: DataFrame, weights: DataFrame, limit: int) -> DataFrame:
    scored_pairs = _score_pairs(pairs, weights).select(*_PAIR_KEYS, "shared", "score")
    return top_n_per_group(scored_pairs, ["set_id"], [desc("score"), "other_id"], limit)


def _count_pairs(light_memberships: DataFrame) -> DataFrame:
    """Count shared light members once per pair of sets, and emit each pair in both directions."""
    pair_counts = materialize(
        light_memberships.groupBy("member")
        .agg(sort_array(collect_list("set_id")).alias("sets"))
        .selectExpr("sets", "posexplode(sets) AS (place, low)")
        .selectExpr("low", "explode(slice(sets, place + 2, size(sets))) AS high")
        .groupBy("low", "high")
        .agg(count("*").alias("shared"))
    )
    return pair_counts.selectExpr(
        "stack(2, low, high, high, low) AS (set_id, other_id)", "shared"
    )
