"""Streaming sync of all feeds in each incoming CSV folder."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from showtally.operators.concurrency import run_concurrently
from showtally.operators.lineage import materialize, materialize_as_parquet
from showtally.plans.sync.feed import Feed
from showtally.plans.sync.folders import as_pushes
from showtally.plans.sync.job import SyncOptions, sync_checked
from showtally.plans.sync.pushes import validate_pushes, is_accepted, get_latest_pushes
from showtally.sources.store import Draft, Store
from showtally.streaming.pushes import (
    REJECTED_TABLE,
    UNDELIVERED_TABLE,
    include_undelivered_pushes,
)
from showtally.streaming.runner import start_stream


def stream_folders(
    folders: DataFrame,
    feed_stores: Mapping[Feed, Store],
    options: SyncOptions,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Sync the latest accepted file for each site and feed, and record the rejected files.

    Each row of the stream is a complete folder with the `feed_folders` schema. Folders older than
    the last one applied are ignored, so out-of-order arrivals and replayed batches are safe, and
    the daily sync can share the same `feed_stores`. Folders that could not be delivered to the
    receiver are retried in the next micro-batch.
    """

    def sync_feed(
        feed: Feed, pending_folders: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        pushes, rows = as_pushes(pending_folders, feed)
        validated_pushes = materialize_as_parquet(validate_pushes(feed, pushes, rows))
        latest_accepted = get_latest_pushes(validated_pushes.filter(is_accepted()))
        plan = sync_checked(feed, latest_accepted, rows, feed_stores[feed], options)
        return (
            validated_pushes.filter(~is_accepted()).withColumn("feed", lit(feed.name)),
            plan.undelivered(),
        )

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        pending_folders = materialize(
            include_undelivered_pushes(batch, "folder_id", draft)
        )
        sync_tasks = [partial(sync_feed, feed, pending_folders) for feed in feed_stores]
        results = run_concurrently(store.spark, *sync_tasks)
        rejected, undelivered = (reduce(DataFrame.union, dfs) for dfs in zip(*results))
        join_condition = expr("push_id = folder_id")
        draft.append(REJECTED_TABLE, rejected.join(batch, join_condition, "left_semi"))
        draft.replace(
            UNDELIVERED_TABLE,
            pending_folders.join(undelivered, join_condition, "left_semi"),
        )

    return start_stream(folders, store, process_batch, trigger_interval)
