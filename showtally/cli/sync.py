"""Commands that sync site collections from feed pushes."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from showtally.cli.arguments import add_command, add_job, function
from showtally.plans.sync.folders import check_files, read_folders
from showtally.plans.sync.job import SyncOptions, migrate_items
from showtally.plans.sync.queries import (
    FEEDS,
    daily_site_sync,
    opened_store,
    sync_one_feed,
)
from showtally.sources.store import Store
from showtally.sources.tables import Tables

FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
_CSV_HELP = "read pushes from ROOT/<site>/<time>_<id>/*.csv"


def _sync_options(options: Namespace) -> SyncOptions:
    return SyncOptions(options.force, options.dry_run, receiver=options.deliver_to)


def sync(spark: SparkSession, options: Namespace) -> int:
    """Sync each site's latest push of one feed to its collection.

    Exits with status 1 if any site was rejected; the other sites are still synced. Each site's
    verdict and counts are published to the `last_run` table.
    """
    feed = FEEDS_BY_NAME[options.feed]
    tables = Tables(spark, options.data)
    output_store = Store(spark, options.output)
    plan = sync_one_feed(
        feed, tables, output_store, _sync_options(options), options.csv
    )

    sum_exprs = [
        F.sum(col_name).alias(col_name)
        for col_name in ("inserts", "updates", "deletes", "unchanged")
    ]
    plan.sites.groupBy("verdict").agg(count("*").alias("sites"), *sum_exprs).show()
    return _report_failures(plan.rejections())


def daily_sync(spark: SparkSession, options: Namespace) -> int:
    """Sync both feeds, and publish a log and a report of the failed sites.

    Exits with status 1 if any site failed.
    """
    sync_log_df = daily_site_sync(
        spark, options.data, _sync_options(options), options.output, options.csv
    )
    sync_log_df.groupBy("feed", "outcome").count().orderBy("feed", "outcome").show()
    return _report_failures(sync_log_df.filter("outcome = 'failed'"))


def check_folders(spark: SparkSession, options: Namespace) -> int:
    """List input CSV files that are missing or have malformed quoting or inconsistent field counts.

    Exits with status 1 if any are found. Settings files are optional.
    """
    file_checks_df = check_files(read_folders(spark, options.csv))
    applicable_checks_df = file_checks_df.filter(
        "state <> 'missing' OR file_kind <> 'settings'"
    )
    return _report_failures(
        applicable_checks_df.filter("state <> 'readable' OR ragged_rows > 0")
    )


def migrate(spark: SparkSession, options: Namespace) -> None:
    """Migrate a stored collection's schema by dropping retired columns and adding missing ones."""
    feed = FEEDS_BY_NAME[options.feed]
    columns_to_drop = feed.retired if options.drop is None else options.drop
    fields_to_add = StructType.fromDDL(options.add) if options.add else feed.fields
    tables = Tables(spark, options.data)
    output_store = Store(spark, options.output)
    print(
        migrate_items(
            opened_store(feed, tables, output_store, SyncOptions()),
            columns_to_drop,
            fields_to_add,
        )
    )


def _report_failures(failures_df: DataFrame) -> int:
    if failures_df.isEmpty():
        return 0
    failures_df.orderBy(failures_df.columns[0]).show(truncate=False)
    return 1


def add_destination_argument(parser: ArgumentParser) -> None:
    """Add the `--deliver-to` option for syncing to external collections."""
    parser.add_argument(
        "--deliver-to",
        type=function,
        metavar="MODULE:FUNCTION",
        help="sync outside collections, through the connections that this function opens",
    )


def _add_sync_options(parser: ArgumentParser) -> None:
    parser.add_argument("--csv", metavar="ROOT", help=_CSV_HELP)
    parser.add_argument(
        "--force", action="store_true", help="rewrite unchanged records too"
    )
    parser.add_argument("--dry-run", action="store_true", help="only count the changes")
    add_destination_argument(parser)


def add_commands(subparsers) -> None:
    """Register this module's commands."""
    parser = add_job(subparsers, "sync", sync)
    parser.add_argument("feed", choices=FEEDS_BY_NAME)
    _add_sync_options(parser)

    _add_sync_options(add_job(subparsers, "daily-sync", daily_sync))

    parser = add_command(subparsers, "check-files", check_folders)
    parser.add_argument("csv", metavar="ROOT", help=_CSV_HELP)

    parser = add_job(subparsers, "migrate", migrate)
    parser.add_argument("feed", choices=FEEDS_BY_NAME)
    parser.add_argument(
        "--drop", nargs="*", help="columns to drop (default: the retired ones)"
    )
    parser.add_argument(
        "--add", help="'name type, ...' to add (default: the feed's fields)"
    )
