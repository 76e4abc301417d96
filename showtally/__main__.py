"""CLI entry point for `python -m showtally` and `spark-submit`."""

import sys

from showtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
