"""CLI entry point for ``python -m tickhouse`` and ``spark-submit``."""

from tickhouse.cli import main

main()
