"""CLI entry point for ``python -m pairscore`` and ``spark-submit``."""

from pairscore.cli import main

if __name__ == "__main__":
    main()
