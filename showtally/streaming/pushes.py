"""Sync a feed whenever a push arrives."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from showtally.operators.concurrency import run_concurrently
from showtally.operators.joins import filter_possible_matches
from showtally.operators.lineage import materialize_as_parquet
from showtally.plans.sync.feed import Feed
from showtally.plans.sync.job import SyncOptions, draft_sync
from showtally.plans.sync.pushes import validate_pushes, is_accepted, get_latest_pushes
from showtally.sources.store import Draft, Store
from showtally.sources.tables import Tables
from showtally.streaming.runner import start_stream

REJECTED_TABLE = "rejected_pushes"
UNDELIVERED_TABLE = "undelivered_pushes"


def include_undelivered_pushes(
    batch_df: DataFrame, key: str, draft: Draft
) -> DataFrame:
    """Union the batch with pushes that previously failed delivery, deduplicating on `key`."""
    return batch_df.unionByName(
        draft.base.read(UNDELIVERED_TABLE, batch_df.schema)
    ).dropDuplicates([key])


def stream_sync(
    pushes: DataFrame,
    feed: Feed,
    tables: Tables,
    store: Store,
    every: str | None = None,
    options: SyncOptions = SyncOptions(),
) -> StreamingQuery:
    """Sync the latest accepted push for each site and record rejected pushes.

    The stream contains pushes rather than their rows: a batch of rows may be a partial file, and
    syncing it would delete the remaining rows. A push must arrive after all its rows are in
    `tables`. It is ignored if a newer one has been applied, so arrival order does not matter.
    Pushes that fail delivery to a receiver are retried with the next batch.
    """

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        pending_pushes = materialize_as_parquet(
            include_undelivered_pushes(batch_df, "push_id", draft)
        )
        rows = filter_possible_matches(
            tables[feed.rows_table], pending_pushes, ["push_id"]
        )
        validation_results = materialize_as_parquet(
            validate_pushes(feed, pending_pushes, rows)
        )
        latest_pushes = get_latest_pushes(validation_results.filter(is_accepted()))
        plan, _ = run_concurrently(
            store.spark,
            lambda: draft_sync(feed, latest_pushes, rows, draft, options),
            lambda: draft.append(
                REJECTED_TABLE, validation_results.filter(~is_accepted())
            ),
        )
        if options.receiver:
            draft.replace(
                UNDELIVERED_TABLE,
                pending_pushes.join(plan.undelivered(), "push_id", "semi"),
            )

    return start_stream(pushes, store, process_batch, every)
