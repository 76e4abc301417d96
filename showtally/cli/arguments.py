"""Argument parsing helpers shared across commands."""

import pkgutil
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession

from showtally.functions.dates import UTC_OFFSET_HOURS
from showtally.plans.audience.window import ReportWindow

Command = Callable[[SparkSession, Namespace], int | None]
"""A handler for parsed options that may return an exit status. Its docstring is the help text."""


def add_command(subparsers, name: str, handler: Command) -> ArgumentParser:
    """Register a subcommand with no arguments and return its parser."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__.splitlines()[0], description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    return parser


def add_job(subparsers, name: str, handler: Command) -> ArgumentParser:
    """Register a subcommand that reads from `--data` and publishes to `--output`."""
    parser = add_command(subparsers, name, handler)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="folder that the job publishes into"
    )
    return parser


def add_window_arguments(parser: ArgumentParser) -> None:
    """Add the report window options used by `window_from_options`."""
    today = (datetime.now(UTC) + timedelta(hours=UTC_OFFSET_HOURS)).date()
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=today,
        help="last local date (default: today)",
    )
    parser.add_argument(
        "--days",
        type=int,
        default=ReportWindow.days,
        help="days before it (default: %(default)s)",
    )


def window_from_options(options: Namespace) -> ReportWindow:
    """Build the report window from `--as-of` and `--days`."""
    return ReportWindow(options.as_of, options.days)


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def function(name: str) -> Callable:
    """Import a function from a `package.module:function` reference."""
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise ArgumentTypeError(str(error)) from error
