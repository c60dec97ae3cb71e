"""Command-line entry point for the corpus operators."""

import sys

from yearbook.cli import main
from yearbook.llm import queries

if __name__ == "__main__":
    sys.exit(main(modules=[queries]))
