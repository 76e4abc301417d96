"""Audience breakdowns by gender and age. All counts are distinct user counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    inline,
    isnull,
    lit,
    map_from_entries,
    map_values,
    sequence,
    struct,
    try_element_at,
    weekday,
)

from showtally.functions.bits import count_per_bit
from showtally.functions.shares import array_total, percent
from showtally.functions.text import or_empty
from showtally.operators.lineage import materialize
from showtally.plans.audience.plays import date_span, aggregate_title_viewers
from showtally.plans.audience.profiles import (
    DEMOGRAPHIC_CELLS,
    attach_segment_mask,
    attach_segments,
    cell_labels,
    labelled_segment,
)
from showtally.plans.audience.report import SHARE_FLOOR, cell_counts
from showtally.plans.audience.titles import get_titled_works
from showtally.plans.audience.window import ReportWindow

_HOURS_PER_WEEK = 7 * 24


def count_segment_viewers(
    plays: DataFrame, profiles: DataFrame, window: ReportWindow
) -> DataFrame:
    """Count unique viewers (`uv`) per title, gender and age group, including unknowns."""
    return (
        attach_segments(
            aggregate_title_viewers(plays), profiles, window, labelled_segment
        )
        .select("title", inline("segments"))
        .groupBy("title", "gender", "age_group")
        .agg(count("*").alias("uv"))
    )


def compute_profile_coverage(
    plays: DataFrame, profiles: DataFrame, window: ReportWindow
) -> DataFrame:
    """Count each title's viewers by how many of the twelve demographic cells they belong to."""
    num_cells = bit_count(col("mask") % (1 << len(DEMOGRAPHIC_CELLS)))
    has_profile = col("has_profile")
    return (
        attach_segment_mask(aggregate_title_viewers(plays), profiles, window)
        .groupBy("title")
        .agg(
            count("*").alias("total_uv"),
            count_if(~has_profile).alias("no_profile"),
            count_if(has_profile & (num_cells == 0)).alias("no_cell"),
            count_if(num_cells == 1).alias("one_cell"),
            count_if(num_cells > 1).alias("several_cells"),
        )
    )


def _rollup_users_by_key(plays: DataFrame, key: str) -> DataFrame:
    """Aggregate to one row per user and non-null `key`, plus a null-key rollup row per user."""
    exploded_plays = plays.withColumn(key, explode(array(key, lit(None))))
    return exploded_plays.groupBy(key, "user_no").agg(*date_span())


def compute_affinity_index(
    plays: DataFrame,
    profiles: DataFrame,
    window: ReportWindow,
    floor: int = SHARE_FLOOR,
) -> DataFrame:
    """Index a cell's share of a title's audience against its overall share; 100 is average."""
    shares = materialize(
        attach_segment_mask(_rollup_users_by_key(plays, "title"), profiles, window)
        .groupBy("title")
        .agg(*cell_counts())
        .filter(isnull("title") | (col("total_uv") >= floor))
        .selectExpr("title", "total_uv", "posexplode(cell_uv) AS (cell, uv)")
        .filter("uv > 0")
        .selectExpr("title", "cell", "uv", "uv / total_uv AS share")
    )
    baseline_shares = shares.filter("title IS NULL").selectExpr(
        "cell", "share AS base_share"
    )
    affinity = (100 * col("share") / col("base_share")).alias("affinity")
    return (
        shares.filter("title IS NOT NULL")
        .join(broadcast(baseline_shares), "cell")
        .select("title", *cell_labels("cell"), "uv", affinity)
    )


def build_time_grid(
    plays: DataFrame, profiles: DataFrame, window: ReportWindow
) -> DataFrame:
    """Compute `uv` and `share` in all 168 hours of the week for each non-empty demographic cell."""
    hour_of_week = (weekday("local_date") * 24 + col("local_hour")).alias("slot")
    counts_by_cell = (
        attach_segment_mask(
            plays.groupBy(hour_of_week, "user_no").agg(*date_span()), profiles, window
        )
        .groupBy("slot")
        .agg(count_per_bit("mask", len(DEMOGRAPHIC_CELLS)).alias("cell_uv"))
        .selectExpr("slot", "posexplode(cell_uv) AS (cell, uv)")
        .filter("uv > 0")
        .groupBy("cell")
        .agg(map_from_entries(collect_list(struct("slot", "uv"))).alias("by_slot"))
        .withColumn("total", array_total(map_values("by_slot")))
    )
    all_slots = explode(sequence(lit(0), lit(_HOURS_PER_WEEK - 1)))
    uv = coalesce(try_element_at("by_slot", "slot"), lit(0))
    return counts_by_cell.withColumn("slot", all_slots).select(
        *cell_labels("cell"),
        expr("int(slot div 24) + 1 AS weekday"),
        expr("slot % 24 AS local_hour"),
        uv.alias("uv"),
        percent(uv, col("total")).alias("share"),
    )


def _with_subtotals(gender: Column, decade: Column) -> Column:
    """Return a segment and its three subtotals.

    `level` is a grouping ID that adds 2 when gender is rolled up and 1 when age is.
    """
    segment = labelled_segment(gender, decade)
    null_label = lit(None).cast("string")
    return array(
        *[
            struct(
                lit(level).alias("level"),
                (null_label if level & 2 else segment["gender"]).alias("gender"),
                (null_label if level & 1 else segment["age_group"]).alias("age_group"),
            )
            for level in range(4)
        ]
    )


def build_genre_rollup(
    plays: DataFrame, profiles: DataFrame, content: DataFrame, window: ReportWindow
) -> DataFrame:
    """Compute `uv` by genre, gender and age group, with all subtotals and the grand total.

    `level` is a grouping ID that adds 4, 2 and 1 when genre, gender and age group are rolled up.
    Gender and age subtotals are added only after the log has been aggregated by user.
    """
    genres = (
        get_titled_works(content)
        .select("title", or_empty("genre").alias("genre"))
        .distinct()
    )
    users = _rollup_users_by_key(plays.join(genres, "title"), "genre")
    level = expr("level + if(genre IS NULL, 4, 0) AS level")
    return (
        attach_segments(users, profiles, window, _with_subtotals)
        .select("genre", inline(array_distinct(flatten("segments"))))
        .groupBy(level, "genre", "gender", "age_group")
        .agg(count("*").alias("uv"))
    )
