"""Maintain an append-only table of deduplicated title views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from showtally.functions.dates import is_hour_stamp
from showtally.operators.concurrency import run_concurrently
from showtally.operators.joins import filter_possible_matches
from showtally.operators.lineage import materialize
from showtally.plans.audience.ingest import QUARANTINE_TABLE
from showtally.plans.audience.plays import attach_titles, filter_qualified_plays
from showtally.sources.store import Draft, Partitioning, Store
from showtally.streaming.runner import start_stream

VIEWS_TABLE = "views"
_VIEW_KEY = ["title", "user_no", "local_date", "local_hour"]
_SCHEMA = "title string, user_no long, local_date date, local_hour int, first_loaded_at timestamp"


def stream_views(
    log: DataFrame,
    redirects: DataFrame,
    content: DataFrame,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Append the first occurrence of each view and quarantine rows with malformed timestamps.

    Lateness is unbounded, so a watermark could never evict streaming deduplication state. The
    stored table serves as that state instead. Each batch reads only the partitions for its dates
    and prefilters them, so little more than the actual duplicates is shuffled.
    """
    by_date = Partitioning.by_date("local_date")

    def append_new_views(batch_df: DataFrame, draft: Draft) -> None:
        views = materialize(
            attach_titles(filter_qualified_plays(batch_df), redirects, content)
            .groupBy(*_VIEW_KEY)
            .agg(F.min("loaded_at").alias("first_loaded_at"))
        )
        stored_views = draft.base.read(
            VIEWS_TABLE, _SCHEMA, only=by_date.touched_by(views)
        )
        stored_views = filter_possible_matches(stored_views, views, _VIEW_KEY)
        draft.append(
            VIEWS_TABLE, views.join(stored_views, _VIEW_KEY, "left_anti"), by_date
        )

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        run_concurrently(
            store.spark,
            lambda: append_new_views(batch_df, draft),
            lambda: draft.append(
                QUARANTINE_TABLE, batch_df.filter(~is_hour_stamp("utc_time"))
            ),
        )

    return start_stream(log, store, process_batch, every)


def read_views(store: Store) -> DataFrame:
    """Read the stored views, each with the load time of its first play."""
    return store.read(VIEWS_TABLE, _SCHEMA)
