"""Push ordering, settings parsing and pre-sync validation.

A push is a full snapshot of a site's files. A site's pushes are ordered by `pushed_at`,
then `push_id`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lit,
    struct,
    try_element_at,
    when,
)

from showtally.functions.text import or_empty
from showtally.operators.joins import join_skewed, aggregate_by_key
from showtally.operators.lineage import materialize_as_parquet
from showtally.operators.ordering import number_rows, top_n_per_group
from showtally.plans.sync.feed import Feed
from showtally.sources.csv_files import READABLE

ACCEPTED = "accepted"

# Verdicts a sync assigns to a valid push if a newer one was already applied or the receiver failed.
OUTDATED, UNDELIVERED = "outdated", "undelivered"


def push_sort_key() -> Column:
    """Return a sort key that orders pushes from oldest to newest."""
    return struct("pushed_at", "push_id")


def is_accepted() -> Column:
    """Return a predicate matching validated pushes that can be synced."""
    return col("verdict") == ACCEPTED


def has_failed() -> Column:
    """Return a predicate matching pushes that failed validation or delivery."""
    return ~col("verdict").isin(ACCEPTED, OUTDATED)


def data_stamp() -> Column:
    """Return a push's last `updated_at` setting, even if it is empty, or '' if there is none."""
    matches = F.filter(
        "settings", lambda setting: setting["setting_key"] == "updated_at"
    )
    return or_empty(try_element_at(matches, lit(-1))["setting_value"]).alias(
        "updated_at"
    )


def parse_push_settings(pushes: DataFrame) -> DataFrame:
    """Return each push's `updated_at` setting and its number of distinct setting keys."""
    keys = array_distinct(array_compact("settings.setting_key"))
    key_count = coalesce(array_size(keys), lit(0))
    return pushes.select("push_id", data_stamp(), key_count.alias("setting_count"))


def get_latest_pushes(pushes: DataFrame, n: int = 1) -> DataFrame:
    """Return the latest `n` pushes per site, ranked by `recency` (1 is the latest)."""
    return top_n_per_group(
        pushes, ["site_id"], [desc("pushed_at"), desc("push_id")], n, "recency"
    )


def join_push_rows(pushes: DataFrame, rows: DataFrame) -> DataFrame:
    """Join file rows to their pushes on `push_id`."""
    return join_skewed(rows, pushes, "push_id")


def validate_pushes(feed: Feed, pushes: DataFrame, rows: DataFrame) -> DataFrame:
    """Validate each push for the feed, returning its `verdict` and validation counts.

    A file without records is rejected because syncing it would delete the site's whole collection.
    File-based pushes have a `file_state`, which becomes the verdict if the file is not readable.
    """
    if "file_state" not in pushes.columns:
        pushes = pushes.withColumn("file_state", lit(READABLE))
    counts = (
        feed.entries(rows)
        .groupBy("push_id")
        .agg(
            count("*").alias("record_count"),
            (count("*") - count_distinct("slug")).alias("surplus_slugs"),
            count_if(~feed.has_known_labels()).alias("bad_labels"),
        )
    )
    missing_columns = array_join(feed.layout.missing_from(feed.header_column), ",")
    verdict = (
        when(col("file_state") != READABLE, col("file_state"))
        .when(col("missing_columns") != "", "missing_columns")
        .when(col("record_count") == 0, "empty")
        .when(col("surplus_slugs") > 0, "duplicate_slug")
        .when(col("bad_labels") > 0, "unknown_label")
        .otherwise(ACCEPTED)
    )
    metadata_columns = "push_id", "site_id", "pushed_at", "file_state", data_stamp()
    return (
        pushes.select(*metadata_columns, missing_columns.alias("missing_columns"))
        .join(counts, "push_id", "left")
        .fillna(0, counts.columns[1:])
        .withColumn("verdict", verdict)
        .drop("file_state")
    )


def validate_latest_pushes(feed: Feed, pushes: DataFrame, rows: DataFrame) -> DataFrame:
    """Validate each site's latest push, without cleaning the rows of older pushes."""
    latest_pushes = get_latest_pushes(pushes)
    return validate_pushes(
        feed, latest_pushes, join_push_rows(latest_pushes.select("push_id"), rows)
    )


def get_accepted_pushes(feed: Feed, pushes: DataFrame, rows: DataFrame) -> DataFrame:
    """Return `push_id`, `site_id`, `pushed_at` and `updated_at` for pushes that pass validation."""
    accepted = validate_pushes(feed, pushes, rows).filter(is_accepted())
    return accepted.select("push_id", "site_id", "pushed_at", "updated_at")


def get_accepted_history(feed: Feed, pushes: DataFrame, rows: DataFrame) -> DataFrame:
    """Return accepted pushes, numbered per site by `push_no` from 1 to `last_push_no`."""
    accepted = get_accepted_pushes(feed, pushes, rows)
    order_by = ["pushed_at", "push_id"]
    return materialize_as_parquet(
        number_rows(accepted, order_by, ["site_id"], "push_no", "last_push_no")
    )


def compute_failure_streaks(validated_pushes: DataFrame) -> DataFrame:
    """Count each site's failures since its last accepted push, and find when they began."""
    last_accepted = aggregate_by_key(
        validated_pushes.filter(is_accepted()),
        ["site_id"],
        F.max(push_sort_key()).alias("good"),
    )
    in_streak = isnull("good") | (push_sort_key() > col("good"))
    return (
        join_skewed(validated_pushes, last_accepted, "site_id", "left")
        .groupBy("site_id")
        .agg(
            count_if(in_streak).alias("failed_pushes"),
            F.min(when(in_streak, col("pushed_at"))).alias("failing_since"),
        )
    )
