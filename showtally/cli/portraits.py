"""Commands that look up portraits."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from showtally.cli.arguments import (
    add_job,
    add_window_arguments,
    function,
    window_from_options,
)
from showtally.operators.lookup import CallLimits
from showtally.plans.cast import cache, queries
from showtally.plans.cast.names import get_all_cast_names
from showtally.plans.cast.search import (
    Resolver,
    make_live_resolver,
    make_recorded_resolver,
)
from showtally.plans.catalog.records import read_lineup_csv
from showtally.sources.csv_files import CsvLayout, read_csv_files
from showtally.sources.store import Store
from showtally.sources.tables import Tables

# The exported report is edited manually, so rely on only these two columns.
_REPORT_LAYOUT = CsvLayout(columns=("title", "cast_info"), required=("title",))


def resolver_from_options(tables: Tables, options: Namespace) -> Resolver:
    """Build a resolver from `--lookup`, falling back to recorded responses in the input data."""
    if options.lookup:
        return make_live_resolver(options.lookup, _call_limits_from_options(options))
    return make_recorded_resolver(tables["person_search"])


def _call_limits_from_options(options: Namespace) -> CallLimits:
    return CallLimits(options.calls, options.per_seconds)


def refresh_portraits(spark: SparkSession, options: Namespace) -> None:
    """Look up missing portraits for the on-air cast and print the merged cache directory."""
    tables = Tables(spark, options.data)
    store = Store(spark, options.output)
    if options.lineup:
        lineup_df = read_lineup_csv(spark, options.lineup)
    else:
        lineup_df = queries.load_latest_lineups(tables)
    if options.report:
        report_df = read_csv_files(spark, options.report, _REPORT_LAYOUT)
    else:
        report_df = queries.load_report_cast(tables, window_from_options(options))
    if options.cache:
        cache_df = cache.load_cache(spark, *options.cache)
    else:
        cache_df = cache.load_saved_cache(store, tables.or_empty("image_cache"))
    print(
        cache.refresh_cache(
            lineup_df,
            report_df,
            cache_df,
            resolver_from_options(tables, options),
            store,
        ).folder
    )


def backfill_portraits(spark: SparkSession, options: Namespace) -> None:
    """Backfill all catalog cast portraits, resuming any prior run, and print the cache directory."""
    tables = Tables(spark, options.data)
    store = Store(spark, options.output)
    names_df = get_all_cast_names(tables["content_meta"])
    cache_df = cache.load_saved_cache(store, tables.or_empty("image_cache"))
    lookup_results_df = cache.backfill_portraits(
        names_df, cache_df, options.lookup, store, _call_limits_from_options(options)
    )
    print(cache.save_cache(cache.merge_caches(cache_df, lookup_results_df), store))


def add_lookup_arguments(parser: ArgumentParser, required: bool = False) -> None:
    """Add the lookup and rate limit options used by `resolver_from_options`."""
    parser.add_argument(
        "--lookup",
        type=function,
        required=required,
        metavar="MODULE:FUNCTION",
        help="function that takes a request and returns the HTTP status and body",
    )
    parser.add_argument(
        "--calls", type=int, default=CallLimits.calls, help="calls per period"
    )
    parser.add_argument(
        "--per-seconds",
        type=float,
        default=CallLimits.seconds,
        help="length of that period",
    )


def add_commands(subparsers) -> None:
    """Register this module's commands."""
    parser = add_job(subparsers, "refresh-portraits", refresh_portraits)
    parser.add_argument(
        "--lineup", help="lineup CSV files (default: the newest pushes)"
    )
    parser.add_argument(
        "--report", help="exported audience report (default: computed anew)"
    )
    parser.add_argument(
        "--cache", nargs="+", help="JSON caches (default: the last one saved)"
    )
    add_window_arguments(parser)
    add_lookup_arguments(parser)

    add_lookup_arguments(
        add_job(subparsers, "backfill-portraits", backfill_portraits), required=True
    )
