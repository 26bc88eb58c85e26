"""CLI entry point for ``python -m parcelclock`` and ``spark-submit``."""

from parcelclock.cli import main

main()
