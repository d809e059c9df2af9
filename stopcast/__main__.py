"""CLI entry point for ``python -m stopcast`` and ``spark-submit``."""

from stopcast.cli import main

if __name__ == "__main__":
    main()
