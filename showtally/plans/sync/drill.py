"""Recovery drill to verify, on real data and storage, that a sync can be safely interrupted."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from showtally.plans.sync.feed import Feed
from showtally.plans.sync.job import SyncOptions, draft_sync, read_items, sync_feed
from showtally.plans.sync.pushes import validate_latest_pushes
from showtally.sources.store import Store

_METRIC_COLUMNS = ("visible_rows", "upserts", "deletes")


def run_recovery_drill(
    feed: Feed, pushes: DataFrame, rows: DataFrame, store: Store
) -> DataFrame:
    """Abort a sync between writing and publishing, then run two more to completion.

    Returns, per `run_no` and site, the number of rows visible to readers after the run and the
    number of upserts and deletes published. Run 1 must show no changes (atomicity), and run 3
    must show no changes from run 2 (idempotency).
    """
    sites = pushes.select("site_id").union(read_items(feed, store).select("site_id"))

    def capture_metrics(run_no: int, *change_counts: DataFrame) -> list[DataFrame]:
        visible_rows = read_items(feed, store).selectExpr(
            "site_id", "1L AS visible_rows"
        )
        return [
            df.withColumn("run_no", lit(run_no))
            for df in (sites, visible_rows, *change_counts)
        ]

    draft_sync(
        feed,
        validate_latest_pushes(feed, pushes, rows),
        rows,
        store.draft(),
        SyncOptions(),
    )
    metric_dfs = capture_metrics(1)
    for run_no in (2, 3):
        report = sync_feed(feed, pushes, rows, store).sites
        metric_dfs += capture_metrics(
            run_no,
            report.selectExpr("site_id", "inserts + updates AS upserts", "deletes"),
        )
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
        )
        .groupBy("run_no", "site_id")
        .agg(*[F.sum(name).alias(name) for name in _METRIC_COLUMNS])
        .fillna(0, _METRIC_COLUMNS)
    )
