"""Sync queries over a data directory.

Without an `output` directory, they run on a temporary copy. With `csv`, pushes are read from the
folders under that path (see `folders`) instead of the data directory's tables.
"""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.operators.concurrency import run_concurrently
from showtally.operators.lineage import materialize_as_parquet
from showtally.plans.catalog.records import LINEUP
from showtally.plans.ranking.records import RANKING
from showtally.plans.sync.diff import (
    SyncPlan,
    build_accepted_records,
    compare_hashes,
    build_next_state,
    plan_sync,
)
from showtally.plans.sync.drill import run_recovery_drill
from showtally.plans.sync.feed import Feed
from showtally.plans.sync.pushes import validate_latest_pushes, is_accepted
from showtally.sources.store import Store
from showtally.sources.tables import Tables

FEEDS = (LINEUP, RANKING)
# The first daily run (05:00 local time) after the default report date.
RUN_TIME = datetime(2026, 3, 15, 20, tzinfo=UTC)


def plan_feed_sync(feed: Feed, tables: Tables) -> SyncPlan:
    """Build the sync plan for the feed's target table without applying it."""
    rows = tables[feed.rows_table]
    validated_pushes = materialize_as_parquet(
        validate_latest_pushes(feed, tables["feed_pushes"], rows)
    )
    state = tables.or_empty("sync_state", skip_damaged=True)
    hash_diff = compare_hashes(feed, validated_pushes, rows, state)
    return plan_sync(feed, validated_pushes, hash_diff, tables[feed.target_table])


def _union_across_feeds(
    spark: SparkSession, query: Callable[[Feed], DataFrame]
) -> DataFrame:
    results = run_concurrently(spark, *[partial(query, feed) for feed in FEEDS])
    return reduce(DataFrame.unionByName, results)


def sync_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned sync action for every key in both feeds."""
    tables = Tables(spark, data_dir)
    output_columns = ["site_id", "feed", "slug", "action", "item_id"]
    return _union_across_feeds(
        spark,
        lambda feed: plan_feed_sync(feed, tables).actions().select(output_columns),
    )
