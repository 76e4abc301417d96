"""Sessionize each user's plays into intervals of consecutive active hours."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from showtally.functions import dates
from showtally.operators.lineage import materialize_with_metrics
from showtally.plans.audience.plays import filter_qualified_plays
from showtally.sources.store import Draft, Partitioning, Partitions, Store
from showtally.streaming.lateness import ALLOWED_LATENESS_HOURS, is_timely
from showtally.streaming.runner import start_stream

SESSIONS_TABLE = "sessions"
_SCHEMA = "user_no long, first_hour int, last_hour int"


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent (`first_hour`, `last_hour`) intervals for each user."""
    user_window = Window.partitionBy("user_no").orderBy("first_hour", "last_hour")
    prev_max_end = F.max("last_hour").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start = when(
        prev_max_end.isNull() | (col("first_hour") > prev_max_end + 1),
        col("first_hour"),
    )
    return (
        intervals.withColumn("opens", session_start)
        .withColumn("first_hour", F.max("opens").over(user_window))
        .groupBy("user_no", "first_hour")
        .agg(F.max("last_hour").alias("last_hour"))
    )


def stream_sessions(
    log: DataFrame,
    store: Store,
    every: str | None = None,
    lateness_hours: int = ALLOWED_LATENESS_HOURS,
) -> StreamingQuery:
    """Merge incoming plays within the allowed lateness into the stored sessions.

    Spark's session windows would not emit a session until the watermark passed it, three days
    later. Here sessions are visible immediately and updated by late plays. They are partitioned
    by end date, so a batch rewrites only the few partitions it can affect.
    """
    by_end_date = Partitioning("end_date", dates.local_date(col("last_hour")))

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        # Deduplicate hours to bound the window partition size, even for very active users.
        user_hours, metrics = materialize_with_metrics(
            batch_df.select("user_no", "epoch_hour").distinct(),
            reach=dates.local_date(F.min("epoch_hour") - 1).cast("string"),
        )
        if metrics["reach"] is None:
            return
        end_dates = draft.base.partition_values(SESSIONS_TABLE)
        affected_partitions = Partitions(
            by_end_date, [day for day in end_dates if day >= metrics["reach"]]
        )
        stored_sessions = draft.base.read(
            SESSIONS_TABLE, _SCHEMA, only=affected_partitions
        )
        intervals = stored_sessions.union(
            user_hours.select("user_no", "epoch_hour", "epoch_hour")
        )
        draft.replace_partitions(
            SESSIONS_TABLE, merge_intervals(intervals), affected_partitions
        )

    return start_stream(
        filter_qualified_plays(log).filter(is_timely(lateness_hours)),
        store,
        process_batch,
        every,
    )


def read_sessions(store: Store) -> DataFrame:
    """Read the user, local start and duration in hours of every session, including the latest."""
    first_hour = col("first_hour")
    return store.read(SESSIONS_TABLE, _SCHEMA).select(
        "user_no",
        dates.local_date(first_hour).alias("start_date"),
        dates.local_hour(first_hour).alias("start_hour"),
        (col("last_hour") - first_hour + 1).alias("hour_count"),
    )
