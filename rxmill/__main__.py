"""CLI entry point for ``python -m rxmill`` and ``spark-submit``."""

from rxmill.cli import main

if __name__ == "__main__":
    main()
