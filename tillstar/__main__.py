"""Entry point for ``python -m tillstar`` and ``spark-submit``."""

from tillstar.cli import main

main()
