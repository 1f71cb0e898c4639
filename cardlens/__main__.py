"""CLI entry point for ``python -m cardlens`` and ``spark-submit``."""

from cardlens.cli import main

main()
