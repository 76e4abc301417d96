"""Run a corpus query on a data directory, and preview the result or write it as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from showtally.llm import queries
from showtally.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected query."""
    queries_by_name = {
        name: query_fn
        for name, query_fn in inspect.getmembers(queries, inspect.isfunction)
        if query_fn.__module__ == queries.__name__
        and query_fn is not queries.read_table
    }
    parser = ArgumentParser(prog="python -m showtally.llm", description=__doc__)
    parser.add_argument("query", choices=sorted(queries_by_name))
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--output", help="new folder for the result")
    options = parser.parse_args(argv)
    result_df = queries_by_name[options.query](build_session(), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
