"""Ingest the log into a date-partitioned table and an incrementally loaded viewers table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from showtally.functions import dates
from showtally.operators.concurrency import run_concurrently
from showtally.plans.audience.plays import (
    attach_titles,
    is_started,
    filter_qualified_plays,
)
from showtally.sources.store import Draft, Partitioning, Store, Version

LOG_TABLE = "watch_log"
QUARANTINE_TABLE = "quarantine"
VIEWERS_TABLE = "viewers"


def ingest_log(log: DataFrame, store: Store) -> Version:
    """Write the log partitioned by local date, quarantining rows with malformed timestamps as is.

    Both tables are overwritten in a single commit, so reruns are idempotent.
    """
    is_valid = dates.is_hour_stamp("utc_time")
    epoch_hour = dates.epoch_hour("utc_time")
    valid_rows = log.filter(is_valid).withColumns(
        {
            "local_date": dates.local_date(epoch_hour),
            "local_hour": dates.local_hour(epoch_hour),
        }
    )
    draft = store.draft()
    run_concurrently(
        store.spark,
        lambda: draft.replace(
            LOG_TABLE, valid_rows, Partitioning.by_date("local_date")
        ),
        lambda: draft.replace(QUARANTINE_TABLE, log.filter(~is_valid)),
    )
    return draft.publish()


def summarize_ingest(version: Version) -> DataFrame:
    """Count stored rows, users and started rows per local date (null for quarantined rows)."""
    return (
        version.read(LOG_TABLE)
        .unionByName(version.read(QUARANTINE_TABLE), allowMissingColumns=True)
        .groupBy("local_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("user_no").alias("user_count"),
            count_if(is_started()).alias("started_rows"),
        )
    )


def merge_load(plays: DataFrame, load_id: int, draft: Draft) -> None:
    """Append the viewers from one load's titled plays, at a cost proportional to the load's size.

    Every stored aggregate is a min or a max, so replaying a load is idempotent and a viewer's rows
    can be merged at any time, either by `read_viewers` or when the store compacts its appends.
    """
    incoming_rows = plays.selectExpr(
        "title",
        "user_no",
        "local_date AS first_date",
        "local_date AS last_date",
        f"{load_id:d} AS first_load",
        f"{load_id:d} AS last_load",
    )
    draft.append(
        VIEWERS_TABLE, _aggregate_by_viewer(incoming_rows), combine=_aggregate_by_viewer
    )


def read_viewers(store: Store) -> DataFrame:
    """Read the viewers table, merged to one row per title and user."""
    return _aggregate_by_viewer(store.read(VIEWERS_TABLE))


def _aggregate_by_viewer(rows: DataFrame) -> DataFrame:
    return rows.groupBy("title", "user_no").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    )


def merge_new_loads(
    log: DataFrame,
    redirects: DataFrame,
    content: DataFrame,
    load_end_times: Sequence[datetime | None],
    store: Store,
) -> DataFrame:
    """Merge each unprocessed load in order and return the stored viewers.

    A load contains the rows with `loaded_at` between the previous load's end time (inclusive) and
    its own (exclusive). The store keeps the last end time as a watermark, so later runs only need
    to pass new end times. An end time of None includes all remaining rows without advancing the
    watermark, so that load is merged again on the next run.
    """
    for end_time in load_end_times:
        draft = store.draft()
        load_id = draft.notes.get("closed_loads", 0) + 1
        rows = log
        if load_id > 1:
            watermark = datetime.fromisoformat(draft.notes["closed_until"])
            if end_time is not None and end_time <= watermark:
                continue
            rows = rows.filter(col("loaded_at") >= watermark)
        if end_time is not None:
            rows = rows.filter(col("loaded_at") < end_time)
            draft.notes.update(closed_loads=load_id, closed_until=end_time.isoformat())
        merge_load(
            attach_titles(filter_qualified_plays(rows), redirects, content),
            load_id,
            draft,
        )
        draft.publish()
    return read_viewers(store)
