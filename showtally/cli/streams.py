"""The `stream` commands."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from showtally.cli.arguments import (
    Command,
    add_job,
    add_window_arguments,
    window_from_options,
)
from showtally.cli.portraits import add_lookup_arguments, resolver_from_options
from showtally.cli.sync import FEEDS_BY_NAME, add_destination_argument
from showtally.plans.sync.job import SyncOptions
from showtally.plans.sync.queries import FEEDS, opened_store
from showtally.sources.retention import Retention
from showtally.sources.store import Store
from showtally.sources.tables import Tables
from showtally.streaming.folders import stream_folders
from showtally.streaming.hourly import stream_hourly_viewers
from showtally.streaming.portraits import stream_portraits
from showtally.streaming.pushes import stream_sync
from showtally.streaming.runner import FILES_PER_BATCH, await_all, read_landing_stream
from showtally.streaming.sessions import stream_sessions
from showtally.streaming.shares import stream_shares
from showtally.streaming.views import stream_views


def _read_landing_stream(
    spark: SparkSession, options: Namespace, table: str
) -> DataFrame:
    return read_landing_stream(spark, options.landing, table, options.files_per_batch)


def _create_output_store(spark: SparkSession, options: Namespace) -> Store:
    retention = Retention(options.keep_versions) if options.keep_versions else None
    return Store(spark, options.output, retention)


def _read_log_and_code_tables(
    spark: SparkSession, options: Namespace
) -> list[DataFrame]:
    tables = Tables(spark, options.data)
    return [
        _read_landing_stream(spark, options, "watch_log"),
        tables["code_redirect"],
        tables["content_meta"],
    ]


def views(spark: SparkSession, options: Namespace) -> None:
    """Append deduplicated title views from the watch log stream."""
    store = _create_output_store(spark, options)
    await_all(
        stream_views(*_read_log_and_code_tables(spark, options), store, options.every)
    )


def hourly(spark: SparkSession, options: Namespace) -> None:
    """Maintain hourly unique viewer counts per title."""
    store = _create_output_store(spark, options)
    await_all(
        stream_hourly_viewers(
            *_read_log_and_code_tables(spark, options), store, options.every
        )
    )


def shares(spark: SparkSession, options: Namespace) -> None:
    """Maintain gender and age shares for one report window."""
    input_dfs = (
        *_read_log_and_code_tables(spark, options),
        Tables(spark, options.data)["user_profile"],
    )
    store = _create_output_store(spark, options)
    await_all(
        stream_shares(*input_dfs, window_from_options(options), store, options.every)
    )


def sessions(spark: SparkSession, options: Namespace) -> None:
    """Sessionize the watch log stream by each viewer's consecutive viewing hours."""
    watch_log_df = _read_landing_stream(spark, options, "watch_log")
    await_all(
        stream_sessions(
            watch_log_df, _create_output_store(spark, options), options.every
        )
    )


def sync(spark: SparkSession, options: Namespace) -> None:
    """Sync a feed whenever a push arrives."""
    feed = FEEDS_BY_NAME[options.feed]
    tables = Tables(spark, options.data)
    sync_options = SyncOptions(receiver=options.deliver_to)
    pushes_df = _read_landing_stream(spark, options, "feed_pushes")
    store = opened_store(
        feed, tables, _create_output_store(spark, options), sync_options
    )
    await_all(stream_sync(pushes_df, feed, tables, store, options.every, sync_options))


def folders(spark: SparkSession, options: Namespace) -> None:
    """Sync both feeds whenever a folder of CSV files arrives."""
    tables = Tables(spark, options.data)
    store = _create_output_store(spark, options)
    sync_options = SyncOptions(receiver=options.deliver_to)
    stores_by_feed = {
        feed: opened_store(feed, tables, store, sync_options) for feed in FEEDS
    }
    folders_df = _read_landing_stream(spark, options, "feed_folders")
    await_all(
        stream_folders(folders_df, stores_by_feed, sync_options, store, options.every)
    )


def portraits(spark: SparkSession, options: Namespace) -> None:
    """Update the portrait cache as lineup rows arrive."""
    tables = Tables(spark, options.data)
    store = _create_output_store(spark, options)
    lineup_df = _read_landing_stream(spark, options, "lineup_rows")
    cache_df = tables.or_empty("image_cache")
    resolver = resolver_from_options(tables, options)
    await_all(
        stream_portraits(
            lineup_df, cache_df, resolver, store, options.every, options.buckets
        )
    )


def _add_stream_command(subparsers, run: Command) -> ArgumentParser:
    parser = add_job(subparsers, run.__name__, run)
    parser.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    parser.add_argument(
        "--every", help="keep running, e.g. '5 minutes' (default: catch up, stop)"
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help="(default: %(default)s)",
    )
    parser.add_argument(
        "--keep-versions",
        type=int,
        help="remove what this run wrote for older versions",
    )
    return parser


def add_commands(subparsers) -> None:
    """Register this module's commands."""
    stream_parser = subparsers.add_parser(
        "stream", help="Keep a table current as its input arrives."
    )
    stream_subparsers = stream_parser.add_subparsers(
        title="streams", metavar="STREAM", required=True
    )
    for handler in (views, hourly, sessions):
        _add_stream_command(stream_subparsers, handler)
    add_window_arguments(_add_stream_command(stream_subparsers, shares))

    parser = _add_stream_command(stream_subparsers, sync)
    parser.add_argument("feed", choices=FEEDS_BY_NAME)
    add_destination_argument(parser)
    add_destination_argument(_add_stream_command(stream_subparsers, folders))

    parser = _add_stream_command(stream_subparsers, portraits)
    add_lookup_arguments(parser)
    parser.add_argument(
        "--buckets", type=int, default=8, help="separately rewritten parts"
    )
