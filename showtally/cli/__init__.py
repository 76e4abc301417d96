"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

import showtally
from showtally.cli import audience, portraits, results, streams, sync
from showtally.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = argparse.ArgumentParser(prog="showtally", description=showtally.__doc__)
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for module in (audience, sync, portraits, streams, results):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(showtally.__name__).setLevel(logging.INFO)
    return options.run(build_session(), options) or 0
