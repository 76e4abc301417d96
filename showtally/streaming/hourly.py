"""Incrementally maintain exact unique viewer counts per title and hour from the watch log.

Deduplication state lives in a stored table rather than in executor memory. The table is
partitioned by date, and a partition expires once it is more than `remembered_days` behind the
latest one.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from showtally.operators.concurrency import run_concurrently
from showtally.operators.joins import filter_possible_matches
from showtally.operators.lineage import materialize
from showtally.plans.audience.plays import (
    attach_titles,
    deduplicate_views,
    filter_qualified_plays,
)
from showtally.sources.store import Draft, Partitioning, Partitions, Store
from showtally.streaming.lateness import ALLOWED_LATENESS_HOURS, is_timely
from showtally.streaming.runner import start_stream

COUNTS_TABLE = "hourly_viewers"
UNTIMELY_PLAYS = "untimely_plays"
STATE_RETENTION_DAYS = 10
_COUNTED_TABLE = "counted_views"
_HOUR_KEY = ["title", "local_date", "local_hour"]
_SCHEMA = "title string, local_date date, local_hour int, uv long"


def stream_hourly_viewers(
    log: DataFrame,
    redirects: DataFrame,
    content: DataFrame,
    store: Store,
    every: str | None = None,
    lateness_hours: int = ALLOWED_LATENESS_HOURS,
    remembered_days: int = STATE_RETENTION_DAYS,
) -> StreamingQuery:
    """Count hourly viewers from on-time plays and route the other plays to `untimely_plays`.

    Files may arrive out of order. A play that was loaded on time but arrives after the state for
    its date has expired also goes there, with `loaded_in_time` true, so none is silently dropped.
    """
    if 24 * remembered_days < lateness_hours:
        raise ValueError("dates must be remembered for as long as plays may be late")

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        cutoff = draft.notes.get("remembered_from")
        is_on_time = coalesce(is_timely(lateness_hours), lit(False))
        plays = materialize(
            filter_qualified_plays(batch_df).withColumn("loaded_in_time", is_on_time)
        )
        is_within_retention = col("local_date") >= cutoff if cutoff else lit(True)
        is_countable = col("loaded_in_time") & is_within_retention
        views = deduplicate_views(
            attach_titles(plays.filter(is_countable), redirects, content)
        )
        run_concurrently(
            store.spark,
            lambda: _count_new_views(materialize(views), draft, remembered_days),
            lambda: draft.append(UNTIMELY_PLAYS, plays.filter(~is_countable)),
        )

    return start_stream(log, store, process_batch, every)


def _count_new_views(views: DataFrame, draft: Draft, retention_days: int) -> None:
    by_date = Partitioning.by_date("local_date")
    affected_partitions = by_date.touched_by(views)
    if not affected_partitions.values:
        return
    counted_views = draft.base.read(
        _COUNTED_TABLE, views.schema, only=affected_partitions
    )
    counted_views = filter_possible_matches(counted_views, views, views.columns)
    new_views = materialize(views.join(counted_views, views.columns, "left_anti"))
    increments = new_views.select(*_HOUR_KEY, lit(1).alias("uv"))
    combined = draft.base.read(
        COUNTS_TABLE, _SCHEMA, only=affected_partitions
    ).unionByName(increments)
    counts = combined.groupBy(*_HOUR_KEY).agg(F.sum("uv").alias("uv"))
    run_concurrently(
        views.sparkSession,
        lambda: draft.replace_partitions(COUNTS_TABLE, counts, affected_partitions),
        lambda: draft.append(_COUNTED_TABLE, new_views, by_date),
    )

    stored_dates = draft.preview().partition_values(_COUNTED_TABLE)
    cutoff = str(date.fromisoformat(max(stored_dates)) - timedelta(days=retention_days))
    draft.drop_partitions(
        _COUNTED_TABLE, Partitions(by_date, [d for d in stored_dates if d < cutoff])
    )
    draft.notes["remembered_from"] = cutoff


def read_hourly_viewers(store: Store) -> DataFrame:
    """Read the current unique viewers (`uv`) per title and local hour, including the latest hours."""
    return store.read(COUNTS_TABLE, _SCHEMA)
