"""Sync the top titles computed from the viewing log directly to a ranking collection."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from showtally.operators.lineage import materialize_as_parquet
from showtally.plans.ranking.records import RANKING
from showtally.plans.sync.diff import SyncPlan
from showtally.plans.sync.job import SyncOptions, sync_checked
from showtally.plans.sync.pushes import validate_pushes
from showtally.sources.schemas import FEED_PUSHES
from showtally.sources.store import Store


def build_ranking_push(
    rankings: DataFrame, as_of: date, site_id: int
) -> tuple[DataFrame, DataFrame]:
    """Convert a day's `compute_top_titles` output to one site's push and its ranking rows."""
    push_id = lit(int(f"{as_of:%Y%m%d}")).cast("long").alias("push_id")
    push = rankings.sparkSession.range(0, 1, numPartitions=1).select(
        push_id,
        lit(site_id).cast("long").alias("site_id"),
        lit(datetime.combine(as_of, time(), UTC)).alias("pushed_at"),
        lit(list(RANKING.layout.required)).alias(RANKING.header_column),
        lit(None).cast(FEED_PUSHES["settings"].dataType).alias("settings"),
    )
    rows = rankings.withColumn("rank_text", col("rank_no").cast("string"))
    return push, materialize_as_parquet(rows.select(push_id, *RANKING.layout.columns))


def sync_top_titles(
    rankings: DataFrame, as_of: date, store: Store, site_id: int = 0
) -> SyncPlan:
    """Validate and sync a day's `compute_top_titles` output, rewriting only changed slots."""
    push, rows = build_ranking_push(rankings, as_of, site_id)
    return sync_checked(
        RANKING, validate_pushes(RANKING, push, rows), rows, store, SyncOptions()
    )
