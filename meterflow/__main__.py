"""CLI entry point for `python -m meterflow` and spark-submit."""

import sys

from meterflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
