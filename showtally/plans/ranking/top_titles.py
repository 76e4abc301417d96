"""Build the ranking file from the viewing log.

Each viewer gets a bitmask with one bit set per segment they belong to, including the "all genders"
and "all ages" rollups. All 21 distinct counts are then computed in a single aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, get, lit, struct

from showtally.functions.bits import count_per_bit
from showtally.functions.text import look_up, or_empty
from showtally.operators.ordering import top_n_per_group
from showtally.plans.audience.profiles import attach_segment_mask
from showtally.plans.audience.titles import get_titled_works
from showtally.plans.audience.window import ReportWindow
from showtally.plans.ranking.records import (
    ALL_AGES,
    ALL_GENDERS,
    RANKS_PER_SEGMENT,
    SEGMENTS,
)
from showtally.sources.csv_files import write_csv
from showtally.sources.store import Store

EXPORT_NAME = "top_titles"


def _matching_segments_mask(code: Column, axis: int, rollup_code: str) -> Column:
    """Return the bitmask of `SEGMENTS` matching a gender (axis 0) or age (axis 1) code."""
    masks = dict.fromkeys((segment[axis] for segment in SEGMENTS), 0)
    for position, segment in enumerate(SEGMENTS):
        masks[segment[axis]] |= 1 << position
    return coalesce(look_up(code, masks), lit(0)).bitwiseOR(masks[rollup_code])


def _segment_mask(gender: Column, decade: Column) -> Column:
    age_mask = _matching_segments_mask(decade.cast("string"), 1, ALL_AGES)
    return _matching_segments_mask(gender, 0, ALL_GENDERS).bitwiseAND(age_mask)


def _rank_within_segments(counts: DataFrame, metric_col: str, limit: int) -> DataFrame:
    genders, ages = map(list, zip(*SEGMENTS))
    return top_n_per_group(
        counts, ["segment"], [desc(metric_col), "title"], limit, "rank_no"
    ).select(
        get(lit(genders), "segment").alias("gender"),
        get(lit(ages), "segment").alias("age"),
        "rank_no",
        "title",
        metric_col,
    )


def _count_viewers_per_segment(
    viewers: DataFrame, profiles: DataFrame, window: ReportWindow
) -> DataFrame:
    return (
        attach_segment_mask(viewers, profiles, window, _segment_mask)
        .groupBy("title")
        .agg(count_per_bit("mask", len(SEGMENTS)).alias("counts"))
        .selectExpr("title", "posexplode(counts) AS (segment, uv)")
        .filter("uv > 0")
    )


def compute_top_titles(
    viewers: DataFrame,
    profiles: DataFrame,
    content: DataFrame,
    window: ReportWindow,
    limit: int = RANKS_PER_SEGMENT,
) -> DataFrame:
    """Return the top titles per segment by unique viewers (`uv`), with their genres.

    `viewers` is the output of `aggregate_title_viewers` for the window.
    """
    counts = _count_viewers_per_segment(viewers, profiles, window)
    genre = struct(
        or_empty("genre").alias("main_genre"), or_empty("sub_genres").alias("sub_genre")
    )
    genres = get_titled_works(content).groupBy("title").agg(F.min(genre).alias("genre"))
    return (
        _rank_within_segments(counts, "uv", limit)
        .join(genres, "title")
        .select("gender", "age", "rank_no", "title", "genre.*", "uv")
    )


def estimate_top_titles(
    viewers: DataFrame,
    profiles: DataFrame,
    window: ReportWindow,
    limit: int = RANKS_PER_SEGMENT,
) -> DataFrame:
    """Return the `compute_top_titles` rankings without genres, with `uv` renamed to `approx_uv`.

    Plays must be deduplicated to viewers before the profile join, to avoid shuffling every play of
    high-volume accounts. After that, summing bits is cheaper than a cardinality sketch, so the
    counts are actually exact.
    """
    counts = _count_viewers_per_segment(viewers, profiles, window).withColumnRenamed(
        "uv", "approx_uv"
    )
    return _rank_within_segments(counts, "approx_uv", limit)


def export_top_titles(rankings: DataFrame, store: Store) -> str:
    """Publish the rankings (at most 21 short lists) as one CSV file and return its directory."""
    rows = rankings.selectExpr(
        "gender", "age", "rank_no AS rank", "title", "main_genre", "sub_genre"
    )
    sorted_rows = rows.repartition(1).sortWithinPartitions("gender", "age", "rank")
    draft = store.draft()
    export_dir = draft.export(EXPORT_NAME, lambda path: write_csv(sorted_rows, path))
    draft.publish()
    return export_dir
