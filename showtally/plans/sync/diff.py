"""Detect changes and build a sync plan for all sites at once.

Records are compared with the hashes saved by the last sync, not with the target collection. As a
result, manual edits to an unchanged record are preserved, and manually added rows are deleted only
when the site's file has changed. A forced sync corrects both kinds of drift.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    equal_null,
    expr,
    isnotnull,
    isnull,
    lit,
    nvl2,
    struct,
    when,
)

from showtally.functions.text import empty_to_null
from showtally.operators.joins import join_skewed
from showtally.operators.lineage import materialize, materialize_as_parquet
from showtally.plans.sync.feed import Feed
from showtally.plans.sync.pushes import (
    UNDELIVERED,
    has_failed,
    is_accepted,
    join_push_rows,
)
from showtally.sources.schemas import STRING

ITEM_KEY = ["site_id", "slug"]


@dataclass(frozen=True)
class SyncPlan:
    """The diff between one feed's source, saved state and target collection.

    `keys` has one row per slug found in any of the three, for sites with an accepted push. It
    holds the `row_hash`, `saved_hash` and `item_id`, plus the `record` if an upsert is needed.

    `sites` has one row per validated push, with the counts `inserts`, `updates`, `deletes`,
    `unchanged` and `left_source`, and whether the site `has_changes` to publish. After delivery,
    it also holds the `error` for each site where delivery failed.
    """

    feed: Feed
    keys: DataFrame
    sites: DataFrame

    def actions(self) -> DataFrame:
        """Return `keys` with the planned `action` for each row."""
        action = (
            when(isnotnull("record"), nvl2("item_id", lit("update"), lit("insert")))
            .when(isnotnull("row_hash"), "unchanged")
            .when(isnull("item_id"), "forget")
            .when(col("deletes") > 0, "delete")
            .otherwise("stray")
        )
        with_delete_counts = self.keys.join(
            self.sites.select("site_id", "deletes"), "site_id"
        )
        return with_delete_counts.withColumns(
            {"feed": lit(self.feed.name), "action": action}
        )

    def changes(self) -> DataFrame:
        """Return the `actions` that modify the collection. Deletes have a null `record`."""
        return self.actions().filter(col("action").isin("insert", "update", "delete"))

    def rejections(self) -> DataFrame:
        """Return the sites that failed to sync, with the reason and supporting counts."""
        detail_cols = ("missing_columns", "surplus_slugs", "bad_labels", "error")
        available_cols = [name for name in detail_cols if name in self.sites.columns]
        return self.sites.filter(has_failed()).select(
            "site_id", "push_id", "verdict", *available_cols
        )

    def undelivered(self) -> DataFrame:
        """Return the `push_id` of each valid push whose delivery failed."""
        return self.sites.filter(col("verdict") == UNDELIVERED).select("push_id")


def build_accepted_records(feed: Feed, checks: DataFrame, rows: DataFrame) -> DataFrame:
    """Build hashed records, with their `site_id`, for the pushes that passed validation."""
    accepted_pushes = checks.filter(is_accepted()).select(
        "push_id", "site_id", "updated_at"
    )
    return feed.hashed_records(join_push_rows(accepted_pushes, rows))


def _record_write_struct(feed: Feed) -> Column:
    """Build a struct of a record's fields, converting empty strings in `sticky` fields to null."""
    return struct(
        *[
            (
                empty_to_null(field.name).alias(field.name)
                if field.name in feed.sticky and field.dataType == STRING
                else field.name
            )
            for field in feed.fields
        ]
    )


def compare_hashes(
    feed: Feed,
    checks: DataFrame,
    rows: DataFrame,
    state: DataFrame,
    force: bool = False,
) -> DataFrame:
    """Compare validated pushes (one per site) with the saved state, without reading the collection.

    Returns each slug's `row_hash` and `saved_hash`, plus its `record` if an upsert is needed. Only
    accepted pushes are included. Their slugs are unique, so the join has no hot key.
    """
    is_current = (col("feed") == feed.name) & (
        col("schema_version") == feed.schema_version
    )
    saved_hashes = _aggregate_accepted_by_key(
        state.filter(is_current), checks, F.min("row_hash").alias("saved_hash")
    )
    needs_upsert = isnotnull("row_hash") & (
        lit(force) | ~equal_null("row_hash", "saved_hash")
    )
    record = when(needs_upsert, _record_write_struct(feed)).alias("record")
    hash_diff = build_accepted_records(feed, checks, rows).join(
        saved_hashes, ITEM_KEY, "full"
    )
    return materialize(hash_diff.select(*ITEM_KEY, "row_hash", "saved_hash", record))


def get_changed_site_ids(hash_diff: DataFrame) -> DataFrame:
    """Return the `site_id` of each slug that needs an upsert or was removed from the source."""
    return hash_diff.filter("record IS NOT NULL OR row_hash IS NULL").select("site_id")


def plan_sync(
    feed: Feed, checks: DataFrame, hash_diff: DataFrame, items: DataFrame
) -> SyncPlan:
    """Build a sync plan by joining the hash comparison with the collection's item IDs.

    `items` only needs to cover the sites returned by `get_changed_site_ids`.
    """
    item_ids = _aggregate_accepted_by_key(
        items, checks, F.min("item_id").alias("item_id")
    )
    keys = hash_diff.join(item_ids, ITEM_KEY, "full")
    return SyncPlan(feed, keys, materialize_as_parquet(_summarize_plan(checks, keys)))


def _aggregate_accepted_by_key(
    rows: DataFrame, checks: DataFrame, agg_expr: Column
) -> DataFrame:
    accepted_sites = checks.filter(is_accepted()).select("site_id")
    return join_skewed(rows, accepted_sites, "site_id").groupBy(*ITEM_KEY).agg(agg_expr)


def _summarize_plan(checks: DataFrame, keys: DataFrame) -> DataFrame:
    conditions = {
        "inserts": "record IS NOT NULL AND item_id IS NULL",
        "updates": "record IS NOT NULL AND item_id IS NOT NULL",
        "unchanged": "record IS NULL AND row_hash IS NOT NULL",
        "left_source": "row_hash IS NULL AND saved_hash IS NOT NULL",
        "unlisted": "row_hash IS NULL AND item_id IS NOT NULL",
    }
    counts = [
        count_if(expr(condition)).alias(name) for name, condition in conditions.items()
    ]
    return (
        checks.join(keys.groupBy("site_id").agg(*counts), "site_id", "left")
        .fillna(0, list(conditions))
        .withColumn(
            "deletes", expr("if(inserts + updates + left_source > 0, unlisted, 0)")
        )
        .withColumn("has_changes", expr("inserts + updates + deletes > 0"))
        .drop("unlisted")
    )


def build_next_state(
    feed: Feed, state: DataFrame, checks: DataFrame, hashes: DataFrame, now: datetime
) -> DataFrame:
    """Return `state` with this feed's rows for the accepted sites replaced by `hashes`."""
    synced_sites = checks.filter(is_accepted()).select(
        "site_id", lit(feed.name).alias("feed")
    )
    new_rows = hashes.filter(isnotnull("row_hash")).select(
        *ITEM_KEY,
        "row_hash",
        lit(feed.name).alias("feed"),
        lit(feed.schema_version).alias("schema_version"),
        lit(now).alias("last_sync"),
    )
    return state.join(synced_sites, ["site_id", "feed"], "left_anti").unionByName(
        new_rows
    )
