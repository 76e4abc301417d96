"""Deduplicated audiences for titles grouped by tag, cast member or lineup entry.

Title audiences are represented as bitmaps (see `build_audience_bitmaps`), so joining a title to
its groups fans out 64-user words rather than individual plays.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
    when,
)

from showtally.functions.text import fold, trim
from showtally.operators import bitmaps
from showtally.operators.joins import (
    join_skewed,
    filter_possible_matches,
    aggregate_by_key,
)
from showtally.operators.lineage import materialize, materialize_as_parquet
from showtally.operators.ordering import compute_rank_counts
from showtally.plans.audience.plays import count_unique_viewers
from showtally.plans.audience.titles import extract_title_cast, title_tags

# Maximum cast size for which a title's audience is replicated per cast member.
# Titles with a larger cast are flagged as `crowded`.
_LARGE_CAST_THRESHOLD = 32


def compute_tag_audience(
    audiences: DataFrame, profiles: DataFrame, content: DataFrame
) -> DataFrame:
    """Count each tag's watched titles and its total, female and male unique viewers."""
    audiences = materialize(audiences)
    tags = title_tags(content)

    def build_gender_bitmap(gender: str) -> Column:
        return bit_or(when(col("gender") == gender, bitmaps.member_bit("user_no")))

    gender_bitmaps = profiles.groupBy(bitmaps.word_index("user_no")).agg(
        build_gender_bitmap("F").alias("female"), build_gender_bitmap("M").alias("male")
    )
    viewer_counts = (
        bitmaps.unite(audiences.join(tags, "title"), ["tag"])
        .join(gender_bitmaps, "word", "left")
        .groupBy("tag")
        .agg(
            bitmaps.member_count().alias("total_uv"),
            bitmaps.member_count(expr("bits & female")).alias("female_uv"),
            bitmaps.member_count(expr("bits & male")).alias("male_uv"),
        )
    )
    watched_title_tags = tags.join(audiences.select("title").distinct(), "title")
    return (
        watched_title_tags.groupBy("tag")
        .agg(count("*").alias("title_count"))
        .join(viewer_counts, "tag")
    )


def _most_watched_title() -> Column:
    """Aggregate the most watched `title` and its `negated_uv` into `best`, breaking ties by name."""
    return F.min(struct((-col("total_uv")).alias("negated_uv"), "title")).alias("best")


def compute_cast_audience(audiences: DataFrame, content: DataFrame) -> DataFrame:
    """Return each cast member's watched title count, unique viewers across titles, and top title."""
    audiences = materialize_as_parquet(audiences)
    credits = materialize_as_parquet(
        extract_title_cast(content).join(
            count_unique_viewers(audiences, "title"), "title"
        )
    )
    person_stats = materialize_as_parquet(
        credits.groupBy("person_name")
        .agg(count("*").alias("title_count"), _most_watched_title())
        .selectExpr("*", "best.title AS top_title", "-best.negated_uv AS top_uv")
    )
    # Someone with a single title has that title's audience, so only the others need a union.
    multi_title_credits = credits.join(
        person_stats.filter("title_count > 1"), "person_name", "left_semi"
    )
    viewer_counts = _count_viewers_per_person(
        audiences, materialize_as_parquet(multi_title_credits)
    )
    return person_stats.join(viewer_counts, "person_name", "left").selectExpr(
        "person_name",
        "title_count",
        "coalesce(total_uv, top_uv) AS total_uv",
        "top_title",
    )


def _count_viewers_per_person(audiences: DataFrame, credits: DataFrame) -> DataFrame:
    """Count each person's unique viewers as `total_uv`. `credits` must have each title's `total_uv`.

    Replicating a title's audience per cast member costs audience size times cast size, and both
    grow with the data when many codes map to one title. To limit this fan-out, each audience is
    counted in three disjoint parts:

    * Viewers of the `base` title, whose count is only looked up.
    * Additional viewers from the person's other large-cast titles, computed once per `circle`
      (the people who have the same set of large-cast titles).
    * Additional viewers from the person's remaining titles.
    """
    large_cast_flags = aggregate_by_key(
        credits, ["title"], (count("*") > _LARGE_CAST_THRESHOLD).alias("crowded")
    )
    credits = materialize_as_parquet(credits.join(large_cast_flags, "title"))
    cast_groups = materialize_as_parquet(
        _group_cast_by_title_set(credits.filter("crowded"))
    )
    base_bitmaps = audiences.withColumnRenamed("title", "base")
    base_bitmaps = materialize_as_parquet(
        filter_possible_matches(base_bitmaps, cast_groups, ["base"])
    )

    def union_audiences(titles: DataFrame, *keys: str) -> DataFrame:
        candidate_audiences = filter_possible_matches(audiences, titles, ["title"])
        return bitmaps.unite(candidate_audiences.join(titles, "title"), keys)

    credits = materialize_as_parquet(credits.join(cast_groups, "person_name", "left"))
    group_delta = credits.filter("crowded AND person_name = circle AND title <> base")
    group_delta = bitmaps.subtract_bitmaps(
        union_audiences(group_delta, "circle", "base"), base_bitmaps, ["base"]
    )
    group_delta = materialize_as_parquet(group_delta.drop("base"))
    remaining_credits = credits.filter("NOT crowded AND base IS NOT NULL")
    person_delta = union_audiences(remaining_credits, "person_name", "circle", "base")
    person_delta = bitmaps.subtract_bitmaps(
        bitmaps.subtract_bitmaps(person_delta, base_bitmaps, ["base"]),
        group_delta,
        ["circle"],
    )
    person_bitmaps = union_audiences(
        credits.filter("base IS NULL"), "person_name"
    ).union(person_delta.select("person_name", "word", "bits"))
    large_cast_uv = cast_groups.join(
        count_unique_viewers(group_delta, "circle"), "circle", "left"
    ).selectExpr("person_name", "base_uv + coalesce(total_uv, 0) AS total_uv")
    partial_counts = large_cast_uv.union(
        count_unique_viewers(person_bitmaps, "person_name")
    )
    return partial_counts.groupBy("person_name").agg(
        F.sum("total_uv").alias("total_uv")
    )


def _group_cast_by_title_set(credits: DataFrame) -> DataFrame:
    """Group people who are credited on the same set of titles.

    `circle` identifies each group by its minimum `person_name`; `base` is its most watched title.
    """
    sorted_titles = sort_array(collect_list(struct("total_uv", "title")), asc=False)
    person_titles = credits.groupBy("person_name").agg(sorted_titles.alias("titles"))
    group_keys = aggregate_by_key(
        person_titles, ["titles"], F.min("person_name").alias("circle")
    )
    return person_titles.join(group_keys, "titles").selectExpr(
        "person_name",
        "circle",
        "titles[0].title AS base",
        "titles[0].total_uv AS base_uv",
    )


def find_spelling_variants(audiences: DataFrame) -> DataFrame:
    """Find watched titles that differ only in case or padding, and so split one audience.

    Each variant has its own `total_uv`, the most watched spelling as `main_title`, and the
    `merged_uv` that the report would show if the content table used a single spelling.
    """
    audiences = materialize(audiences.withColumn("folded", fold("title")))
    viewer_counts = materialize_as_parquet(
        count_unique_viewers(audiences, "folded", "title")
    )
    title_groups = aggregate_by_key(
        viewer_counts, ["folded"], count("*").alias("spellings"), _most_watched_title()
    )
    variant_groups = title_groups.filter("spellings > 1").selectExpr(
        "folded", "best.title AS main_title"
    )
    merged_counts = (
        bitmaps.unite(
            join_skewed(audiences, variant_groups, "folded"), variant_groups.columns
        )
        .groupBy(*variant_groups.columns)
        .agg(bitmaps.member_count().alias("merged_uv"))
    )
    return viewer_counts.join(merged_counts, "folded").drop("folded")


def attach_lineup_audience(plays: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `total_uv` and `site_rank` to lineup entries, matching titles after trimming."""
    trimmed_title = trim("title").alias("trimmed")
    audiences = bitmaps.build_bitmaps(
        plays.select(trimmed_title, "user_no"), ["trimmed"], "user_no"
    )
    viewer_counts = aggregate_by_key(
        audiences, ["trimmed"], bitmaps.member_count().alias("total_uv")
    )
    entries_with_uv = materialize(
        entries.select("*", trimmed_title)
        .join(viewer_counts, "trimmed", "left")
        .fillna(0, "total_uv")
    )
    ranked = entries_with_uv.join(
        compute_rank_counts(entries_with_uv, "total_uv", ["site_id"]),
        ["site_id", "total_uv"],
    )
    return ranked.select(
        *entries.columns, "total_uv", (col("above") + 1).alias("site_rank")
    )
