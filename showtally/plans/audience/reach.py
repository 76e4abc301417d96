"""Select titles for an advertising package using greedy maximum coverage of unique viewers."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    col,
    count,
    element_at,
    expr,
    lit,
)

from showtally.functions.bits import bit_mask
from showtally.functions.shares import array_total
from showtally.functions.text import look_up
from showtally.operators.lineage import materialize, measure

SHORTLIST_SIZE = 32


class _MarginalGain(NamedTuple):
    """A title's incremental viewer count, negated so that larger gains sort first."""

    negated_uv: int
    title: str


def build_reach_plan(
    plays: DataFrame, max_steps: int = 10, shortlist_size: int = SHORTLIST_SIZE
) -> DataFrame:
    """Select up to `max_steps` titles, each adding the most viewers not yet reached.

    Lazy evaluation gives the exact greedy result without scanning all viewers at every step.
    Marginal gains never increase, so titles are selected from a shortlist while they beat the
    last known gain of the best title outside it. Only then are all gains recomputed.
    """
    if not 1 <= shortlist_size <= 63:
        raise ValueError("a shortlist holds 1 to 63 titles")
    viewers = materialize(plays.select("title", "user_no").distinct())
    picks: list[_MarginalGain] = []
    unreached = viewers
    while len(picks) < max_steps:
        gains = unreached.groupBy("title").agg((-count("*")).alias("negated_uv"))
        top_gains = (
            gains.select(*_MarginalGain._fields)
            .orderBy(*_MarginalGain._fields)
            .take(shortlist_size + 1)
        )
        if not top_gains:
            break
        shortlist = [row.title for row in top_gains[:shortlist_size]]
        gain_threshold = (
            _MarginalGain(*top_gains[-1])
            if len(top_gains) > shortlist_size
            else _MarginalGain(0, "")
        )
        picks += _select_greedy_picks(
            shortlist, unreached, gain_threshold, max_steps - len(picks)
        )
        reached = viewers.filter(col("title").isin([pick.title for pick in picks]))
        unreached = viewers.join(reached.select("user_no"), "user_no", "left_anti")
    return _summarize_picks(picks, viewers)


def _select_greedy_picks(
    shortlist: list[str],
    unreached: DataFrame,
    gain_threshold: _MarginalGain,
    max_steps: int,
) -> list[_MarginalGain]:
    """Greedily select from the shortlist, using user counts per combination of watched titles."""
    title_index = look_up(
        "title", {title: index for index, title in enumerate(shortlist)}
    )
    combination_counts = materialize(
        unreached.filter(col("title").isin(shortlist))
        .groupBy("user_no")
        .agg(bit_or(bit_mask(title_index)).alias("watched"))
        .groupBy("watched")
        .count()
    )
    gains_expr = array(
        *[
            expr(f"sum(count * getbit(watched, {index}))")
            for index in range(len(shortlist))
        ]
    )
    picks = []
    while len(picks) < max_steps:
        gains = measure(combination_counts, gains=gains_expr)["gains"]
        best = min(
            _MarginalGain(-(uv or 0), title) for uv, title in zip(gains, shortlist)
        )
        if best >= gain_threshold:
            break
        picks.append(best)
        combination_counts = combination_counts.filter(
            f"getbit(watched, {shortlist.index(best.title)}) = 0"
        )
    return picks


def _summarize_picks(picks: list[_MarginalGain], viewers: DataFrame) -> DataFrame:
    titles = lit([pick.title for pick in picks]).cast("array<string>")
    marginal_gains = lit([-pick.negated_uv for pick in picks]).cast("array<long>")
    return (
        viewers.groupBy(
            array_position(titles, col("title")).cast("int").alias("step"), "title"
        )
        .agg(count("*").alias("total_uv"))
        .filter("step > 0")
        .withColumn("added_uv", element_at(marginal_gains, col("step")))
        .withColumn("reached_uv", array_total(F.slice(marginal_gains, 1, col("step"))))
    )
