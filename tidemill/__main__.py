"""CLI entry point for ``python -m tidemill`` and ``spark-submit``."""

from tidemill.cli import main

main()
