"""CLI entry point for ``python -m yearbook`` and spark-submit."""

import sys

from yearbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
