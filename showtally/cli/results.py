"""Commands for running queries by name and maintaining published tables."""

import inspect
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from showtally.cli.arguments import (
    add_command,
    add_window_arguments,
    window_from_options,
)
from showtally.plans.audience import queries as audience
from showtally.plans.cast import queries as cast
from showtally.plans.catalog import queries as catalog
from showtally.plans.codes import queries as codes
from showtally.plans.models import queries as models
from showtally.plans.ranking import queries as ranking
from showtally.plans.sync import queries as sync
from showtally.sources.store import Store


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return query module functions whose parameters start with (spark, data_dir), keyed by name."""
    return {
        name: query_fn
        for module in (audience, sync, catalog, ranking, cast, codes, models)
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(query_fn).parameters)[:2] == ["spark", "data_dir"]
    }


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a query by name, and show its first rows or publish the full result."""
    query_fn = discover_queries()[options.name]
    takes_window = "window" in inspect.signature(query_fn).parameters
    result_df = query_fn(
        spark,
        options.data,
        **({"window": window_from_options(options)} if takes_window else {}),
    )
    if options.output is None:
        result_df.show()
        return
    draft = Store(spark, options.output).draft()
    draft.replace(options.name, result_df)
    print(*draft.publish().paths(options.name))


def published(spark: SparkSession, options: Namespace) -> None:
    """List each table's data directories in the current version of an output store."""
    version = Store(spark, options.folder).current()
    print(f"version {version.number}")
    for name in version.entries:
        for path in version.paths(name):
            print(name, path, sep="\t")


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the small files of a table that a stream appends to. Stop the stream first."""
    draft = Store(spark, options.folder).draft()
    draft.compact(options.table)
    draft.publish()


def add_commands(subparsers) -> None:
    """Register this module's commands."""
    parser = add_command(subparsers, "query", query)
    parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--output", help="folder to publish the result in, as Parquet")
    add_window_arguments(parser)

    add_command(subparsers, "published", published).add_argument("folder")

    parser = add_command(subparsers, "compact", compact)
    parser.add_argument("folder")
    parser.add_argument("table")
