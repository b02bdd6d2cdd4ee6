"""CLI entry point for `python -m feedsieve` and `spark-submit`."""

from feedsieve.cli import main

main()
