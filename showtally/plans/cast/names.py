"""Cast names that need portraits. Matching is sensitive to case, whitespace and Unicode form."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, lower, posexplode

from showtally.functions.text import clean_text, empty_to_null, split_list
from showtally.plans.audience.titles import (
    NAME_SEPARATORS,
    explode_cast_names,
    get_title_metadata,
)
from showtally.plans.catalog.records import ON_AIR


def get_all_cast_names(content: DataFrame) -> DataFrame:
    """Return the distinct `person_name` values across all titles."""
    return (
        get_title_metadata(content).select(explode_cast_names("cast_info")).distinct()
    )


def filter_on_air(lineup: DataFrame) -> DataFrame:
    """Return raw lineup rows with an on-air status, ignoring case but not trimming whitespace."""
    return lineup.filter(lower("status") == ON_AIR)


def get_on_air_cast(lineup: DataFrame, report: DataFrame) -> DataFrame:
    """Return the distinct `person_name` values of report titles that are on air in the lineup."""
    trimmed_title = clean_text("title").alias("trimmed")
    on_air_titles = filter_on_air(lineup).select(trimmed_title).distinct()
    on_air_report = report.select(trimmed_title, "cast_info").join(
        on_air_titles, "trimmed", "left_semi"
    )
    return on_air_report.select(explode_cast_names("cast_info")).distinct()


def get_cast_portraits(items: DataFrame, cache: DataFrame) -> DataFrame:
    """Return each catalog item's distinct cast with `billing` order and any cached portrait."""
    cast_names = array_distinct(split_list("cast_names", NAME_SEPARATORS))
    return (
        items.select(
            "site_id", "slug", posexplode(cast_names).alias("place", "person_name")
        )
        .join(cache, "person_name", "left")
        .select(
            "site_id",
            "slug",
            "person_name",
            (col("place") + 1).alias("billing"),
            empty_to_null("image_url").alias("image_url"),
        )
    )
