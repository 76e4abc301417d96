"""Commands that process the watch log."""

from argparse import Namespace

from pyspark.sql import SparkSession

from showtally.cli.arguments import (
    add_job,
    add_window_arguments,
    instant,
    window_from_options,
)
from showtally.plans.audience import queries
from showtally.plans.audience.edits import read_edited_report
from showtally.plans.audience.report import PUBLISHING_FLOOR, export_report
from showtally.plans.ranking import queries as ranking
from showtally.plans.ranking import top_titles
from showtally.sources.store import Store
from showtally.sources.tables import Tables


def report(spark: SparkSession, options: Namespace) -> None:
    """Export the per-title audience report as CSV and print the output directory."""
    tables = Tables(spark, options.data)
    edited_report_df = None
    if options.edits_from:
        edited_report_df = read_edited_report(spark, options.edits_from)
    report_df = queries.build_report(
        tables, window_from_options(options), options.floor, edited_report_df
    )
    print(export_report(report_df, Store(spark, options.output)))


def export_top_titles(spark: SparkSession, options: Namespace) -> None:
    """Export the top 50 titles per segment as a ranking file and print the output directory."""
    ranking.segment_top_titles(
        spark, options.data, window_from_options(options), options.output
    )
    print(*Store(spark, options.output).current().paths(top_titles.EXPORT_NAME))


def refresh_ranking(spark: SparkSession, options: Namespace) -> None:
    """Sync the day's top titles into a ranking collection."""
    slots_df = ranking.ranking_refresh_from_views(
        spark,
        options.data,
        window_from_options(options),
        report_dates=1,
        output=options.output,
    )
    slots_df.groupBy("action").count().show()


def backfill_viewers(spark: SparkSession, options: Namespace) -> None:
    """Backfill trailing unique viewer counts for a range of report dates."""
    queries.trailing_viewers_backfill(
        spark,
        options.data,
        window_from_options(options),
        options.report_dates,
        options.output,
    )


def ingest_log(spark: SparkSession, options: Namespace) -> None:
    """Write the log partitioned by local date and quarantine rows with malformed hour stamps."""
    queries.watch_log_ingest(spark, options.data, options.output)


def merge_viewers(spark: SparkSession, options: Namespace) -> None:
    """Merge incremental watch log loads into the stored viewing history table."""
    queries.viewer_store_merge(
        spark, options.data, options.until or [None], options.output
    )


def add_commands(subparsers) -> None:
    """Register this module's commands."""
    parser = add_job(subparsers, "report", report)
    add_window_arguments(parser)
    parser.add_argument(
        "--floor",
        type=int,
        default=PUBLISHING_FLOOR,
        help="least viewers (default: %(default)s)",
    )
    parser.add_argument(
        "--edits-from",
        metavar="CSV",
        help="an earlier export whose flags and roles to carry over",
    )

    add_window_arguments(add_job(subparsers, "top-titles", export_top_titles))
    add_window_arguments(add_job(subparsers, "refresh-ranking", refresh_ranking))

    parser = add_job(subparsers, "backfill-viewers", backfill_viewers)
    add_window_arguments(parser)
    parser.add_argument(
        "--report-dates",
        type=int,
        default=queries.REPORT_DATES,
        help="dates up to --as-of",
    )

    add_job(subparsers, "ingest-log", ingest_log)

    parser = add_job(subparsers, "merge-viewers", merge_viewers)
    parser.add_argument(
        "--until",
        type=instant,
        nargs="+",
        help="end of each load (default: one open load)",
    )
