"""Ranking queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from showtally.operators.lineage import materialize
from showtally.plans.audience.plays import (
    aggregate_title_viewers,
    aggregate_viewers_by_window,
)
from showtally.plans.audience.queries import WINDOW, load_titled_plays
from showtally.plans.audience.window import ReportWindow
from showtally.plans.ranking import boards, top_titles
from showtally.plans.ranking.publishing import sync_top_titles
from showtally.plans.ranking.records import RANKING, count_segments_per_push
from showtally.plans.sync.diff import ITEM_KEY
from showtally.plans.sync.pushes import validate_pushes
from showtally.plans.sync.queries import plan_feed_sync
from showtally.sources.store import Store
from showtally.sources.tables import Tables


def _compute_top_titles(
    tables: Tables, viewers: DataFrame, window: ReportWindow
) -> DataFrame:
    return top_titles.compute_top_titles(
        viewers, tables["user_profile"], tables["content_meta"], window
    )


def ranking_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranking rows as records keyed by slot, with display labels and a row hash."""
    records = RANKING.hashed_records(Tables(spark, data_dir)["ranking_rows"])
    return records.select(
        "push_id", "line_no", "slug", *RANKING.fields.names, "row_hash"
    )


def ranking_push_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each pushed ranking is safe to sync."""
    tables = Tables(spark, data_dir)
    rows = tables["ranking_rows"]
    checks = validate_pushes(RANKING, tables["feed_pushes"], rows).drop(
        "pushed_at", "updated_at"
    )
    return (
        checks.join(count_segments_per_push(rows), "push_id", "left")
        .fillna(0, "segment_count")
        .select(*checks.drop("verdict").columns, "segment_count", "verdict")
    )


def ranking_leaderboard(spark: SparkSession, data_dir: str, **labels: str) -> DataFrame:
    """Return each site's leaderboard for a `gender` and `age` label (overall by default)."""
    return boards.build_leaderboard(Tables(spark, data_dir)["ranking_target"], **labels)


def ranking_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rank changes, new entries and exits since each site's previous accepted push."""
    tables = Tables(spark, data_dir)
    return boards.compute_rank_changes(tables["feed_pushes"], tables["ranking_rows"])


def ranking_slot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing segments, rank gaps and duplicate titles in each site's latest ranking."""
    tables = Tables(spark, data_dir)
    return boards.find_slot_gaps(tables["feed_pushes"], tables["ranking_rows"])


def ranking_inherited_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slots where the next sync would leave a new title with the previous title's genre."""
    tables = Tables(spark, data_dir)
    return boards.find_inherited_genres(
        plan_feed_sync(RANKING, tables), tables["ranking_target"]
    )


def segment_top_titles(
    spark: SparkSession,
    data_dir: str,
    window: ReportWindow = WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Return the top 50 titles per segment and export them as a ranking file."""
    tables = Tables(spark, data_dir)
    rankings = materialize(
        _compute_top_titles(
            tables, aggregate_title_viewers(load_titled_plays(tables, window)), window
        )
    )
    top_titles.export_top_titles(rankings, Store.at(spark, output))
    return rankings


def approx_segment_top_titles(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Preview the top 50 titles per segment, without genres or an export."""
    tables = Tables(spark, data_dir)
    viewers = aggregate_title_viewers(load_titled_plays(tables, window))
    return top_titles.estimate_top_titles(viewers, tables["user_profile"], window)
