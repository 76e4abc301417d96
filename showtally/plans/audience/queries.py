"""Audience queries over an input data directory.

Queries default to the report window ending 15 March 2026 and to the minimum viewer threshold
at which shares are reported.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from showtally.plans.audience import (
    estimates,
    groups,
    ingest,
    overlap,
    quality,
    reach,
    report,
    segments,
    similarity,
    titles,
    trends,
)
from showtally.plans.audience.edits import read_edited_report
from showtally.plans.audience.plays import (
    attach_titles,
    deduplicate_views,
    filter_qualified_plays,
    build_audience_bitmaps,
)
from showtally.plans.audience.report import SHARE_FLOOR
from showtally.plans.audience.window import ReportWindow
from showtally.plans.catalog.records import LINEUP, ON_AIR, filter_by_status
from showtally.plans.sync.pushes import get_accepted_pushes, get_latest_pushes
from showtally.sources.store import Store
from showtally.sources.tables import Tables

WINDOW = ReportWindow(date(2026, 3, 15))
REPORT_DATES = 7
LOAD_ENDS = (datetime(2026, 3, 1, tzinfo=UTC), datetime(2026, 3, 12, tzinfo=UTC), None)


def load_titled_plays(tables: Tables, window: ReportWindow | None) -> DataFrame:
    """Load qualified plays with their titles for the window, or for all dates if it is None."""
    plays = filter_qualified_plays(tables["watch_log"], window)
    return attach_titles(plays, tables["code_redirect"], tables["content_meta"])


def build_report(
    tables: Tables, window: ReportWindow, floor: int, edited: DataFrame | None = None
) -> DataFrame:
    """Build the audience report from the input tables."""
    inputs = (
        load_titled_plays(tables, window),
        tables["user_profile"],
        tables["content_meta"],
    )
    return report.audience_report(*inputs, window, floor, edited=edited)


def audience_report(
    spark: SparkSession,
    data_dir: str,
    window: ReportWindow = WINDOW,
    floor: int = SHARE_FLOOR,
    output: str | None = None,
) -> DataFrame:
    """Export the per-title audience report as CSV, then read it back and return it."""
    store = Store.at(spark, output)
    export_dir = report.export_report(
        build_report(Tables(spark, data_dir), window, floor), store
    )
    return report.read_report(spark, export_dir)


def report_edit_carryover(
    spark: SparkSession,
    data_dir: str,
    window: ReportWindow = WINDOW,
    floor: int = SHARE_FLOOR,
    output: str | None = None,
    edited_csv: str | None = None,
) -> DataFrame:
    """Export the report with manually edited branded flags and cast roles from an earlier report.

    Edits are read from the CSV export at `edited_csv` if given, otherwise from the
    `edited_report` table.
    """
    tables = Tables(spark, data_dir)
    edited = (
        read_edited_report(spark, edited_csv) if edited_csv else tables["edited_report"]
    )
    report_df = build_report(tables, window, floor, edited)
    return report.read_report(
        spark, report.export_report(report_df, Store.at(spark, output))
    )


def title_views(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Return the window's views, deduplicated by title, user, local date and local hour."""
    return deduplicate_views(load_titled_plays(Tables(spark, data_dir), window))


def title_unique_viewers(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Rank all watched titles by exact unique viewer count."""
    return report.rank_titles(load_titled_plays(Tables(spark, data_dir), window))


def demographic_shares(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Compute the twelve gender and age shares for each reportable title."""
    tables = Tables(spark, data_dir)
    return report.demographic_shares(
        load_titled_plays(tables, window), tables["user_profile"], window
    )


def title_reach(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Compute each reportable title's size band and percentile score."""
    return report.title_reach(demographic_shares(spark, data_dir, window))


def hour_distribution(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Compute each title's viewer distribution over the 24 local hours."""
    counts = report.count_hourly_viewers(
        load_titled_plays(Tables(spark, data_dir), window)
    )
    return report.with_distribution(counts, "hour")


def weekday_distribution(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Compute each title's viewer distribution over the seven local weekdays."""
    counts = report.count_weekday_viewers(
        load_titled_plays(Tables(spark, data_dir), window)
    )
    return report.with_distribution(counts, "dow")


def title_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct genre and cast metadata for each title."""
    return titles.get_title_metadata(Tables(spark, data_dir)["content_meta"])


def title_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per title and sub-genre tag."""
    return titles.title_tags(Tables(spark, data_dir)["content_meta"])


def title_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that have multiple codes, share a code or would produce multiple report rows."""
    return titles.find_title_conflicts(Tables(spark, data_dir)["content_meta"])


def segment_viewers(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Count each title's unique viewers by gender and age group, including unknowns."""
    tables = Tables(spark, data_dir)
    return segments.count_segment_viewers(
        load_titled_plays(tables, window), tables["user_profile"], window
    )


def profile_coverage(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Count viewers in zero, one or multiple cells, to show why shares may not sum to 100."""
    tables = Tables(spark, data_dir)
    return segments.compute_profile_coverage(
        load_titled_plays(tables, window), tables["user_profile"], window
    )


def segment_affinity_index(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Compute how strongly each title over- or under-indexes in each gender and age segment."""
    tables = Tables(spark, data_dir)
    return segments.compute_affinity_index(
        load_titled_plays(tables, window), tables["user_profile"], window
    )


def segment_time_grid(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Compute each gender and age segment's viewer distribution by weekday and hour."""
    tables = Tables(spark, data_dir)
    return segments.build_time_grid(
        load_titled_plays(tables, window), tables["user_profile"], window
    )


def genre_audience_rollup(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Count unique viewers by genre, gender and age group, with all subtotals."""
    tables = Tables(spark, data_dir)
    return segments.build_genre_rollup(
        load_titled_plays(tables, window),
        tables["user_profile"],
        tables["content_meta"],
        window,
    )


def tag_audience(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Count unique viewers for each sub-genre tag, with a breakdown by gender."""
    tables = Tables(spark, data_dir)
    audiences = build_audience_bitmaps(load_titled_plays(tables, window))
    return groups.compute_tag_audience(
        audiences, tables["user_profile"], tables["content_meta"]
    )


def cast_audience(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Count unique viewers for each cast member across all their titles."""
    tables = Tables(spark, data_dir)
    audiences = build_audience_bitmaps(load_titled_plays(tables, window))
    return groups.compute_cast_audience(audiences, tables["content_meta"])


def title_spelling_variants(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Find titles whose reported audience is split across case or whitespace variants."""
    return groups.find_spelling_variants(
        build_audience_bitmaps(load_titled_plays(Tables(spark, data_dir), window))
    )


def lineup_audience(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Attach current viewer counts to every entry in each site's latest accepted lineup."""
    tables = Tables(spark, data_dir)
    lineup_rows = tables["lineup_rows"]
    pushes = get_latest_pushes(
        get_accepted_pushes(LINEUP, tables["feed_pushes"], lineup_rows)
    )
    entries = LINEUP.entries(
        lineup_rows.join(pushes.select("push_id", "site_id"), "push_id")
    )
    return groups.attach_lineup_audience(
        load_titled_plays(tables, window),
        entries.select("site_id", "slug", "title", "status"),
    )


def cumulative_reach(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Compute each title's cumulative unique viewers by day."""
    plays = load_titled_plays(Tables(spark, data_dir), window)
    return trends.cumulative_reach(plays, window, SHARE_FLOOR)


def viewing_frequency(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Count each title's viewers by number of active days."""
    return trends.compute_viewing_frequency(
        load_titled_plays(Tables(spark, data_dir), window), window
    )


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention for each title over the full watch log."""
    return trends.compute_weekly_retention(
        load_titled_plays(Tables(spark, data_dir), None)
    )


def trailing_viewers_backfill(
    spark: SparkSession,
    data_dir: str,
    window: ReportWindow = WINDOW,
    report_dates: int = REPORT_DATES,
    output: str | None = None,
) -> DataFrame:
    """Backfill each title's trailing unique viewers for consecutive report dates."""
    store = Store.at(spark, output)
    plays = load_titled_plays(Tables(spark, data_dir), window.widened(report_dates))
    return trends.backfill_trailing_viewers(plays, window, report_dates, store)


def late_row_restatement(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Measure how late-arriving log rows changed each title's daily viewer counts."""
    return trends.compute_late_row_restatement(
        load_titled_plays(Tables(spark, data_dir), window)
    )


def watch_log_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the log by local date, quarantine malformed timestamps and return stored counts."""
    store = Store.at(spark, output)
    return ingest.summarize_ingest(
        ingest.ingest_log(Tables(spark, data_dir)["watch_log"], store)
    )


def viewer_store_merge(
    spark: SparkSession,
    data_dir: str,
    load_ends: Sequence[datetime | None] = LOAD_ENDS,
    output: str | None = None,
) -> DataFrame:
    """Incrementally merge watch log loads into a stored table of viewers per title."""
    store = Store.at(spark, output)
    tables = Tables(spark, data_dir)
    return ingest.merge_new_loads(
        tables["watch_log"],
        tables["code_redirect"],
        tables["content_meta"],
        load_ends,
        store,
    )


def watch_log_funnel(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Classify log rows as included in the report or excluded, with the exclusion reason."""
    tables = Tables(spark, data_dir)
    return quality.build_log_funnel(
        tables["watch_log"], tables["code_redirect"], tables["content_meta"], window
    )


def uncatalogued_codes(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Find watched codes with no matching title, and the audience the report omits as a result."""
    tables = Tables(spark, data_dir)
    plays = filter_qualified_plays(tables["watch_log"], window)
    return quality.find_uncatalogued_codes(
        plays, tables["code_redirect"], tables["content_meta"]
    )


def audience_overlap(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """For each title, find the ten other titles with the largest audience overlap."""
    plays = load_titled_plays(Tables(spark, data_dir), window)
    return overlap.compute_top_overlaps(overlap.Audiences.of(plays, SHARE_FLOOR))


def reach_plan(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Greedily select up to ten titles by incremental unique viewers."""
    return reach.build_reach_plan(load_titled_plays(Tables(spark, data_dir), window))


def approx_similar_audiences(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Find title pairs with similar audiences, using estimated Jaccard similarity."""
    plays = load_titled_plays(Tables(spark, data_dir), window)
    return similarity.find_similar_audiences(plays, SHARE_FLOOR)


def approx_trailing_viewers(
    spark: SparkSession,
    data_dir: str,
    window: ReportWindow = WINDOW,
    report_dates: int = REPORT_DATES,
    output: str | None = None,
) -> DataFrame:
    """Store daily sketches and estimate trailing unique viewers using only those sketches."""
    store = Store.at(spark, output)
    sketch_window = window.widened(report_dates - 1)
    plays = load_titled_plays(Tables(spark, data_dir), sketch_window)
    sketches = estimates.store_daily_sketches(plays, sketch_window, store)
    return estimates.estimate_trailing_viewers(sketches, window, report_dates)


def approx_catalog_reach(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Estimate unique viewers across each site's on-air catalog."""
    tables = Tables(spark, data_dir)
    on_air = filter_by_status(tables["catalog_target"], ON_AIR)
    return estimates.catalog_reach(load_titled_plays(tables, window), on_air)


def approx_viewing_quantiles(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Estimate the median and upper quantiles of viewing hours per viewer."""
    plays = load_titled_plays(Tables(spark, data_dir), window)
    return estimates.estimate_viewing_quantiles(plays, window, SHARE_FLOOR)
