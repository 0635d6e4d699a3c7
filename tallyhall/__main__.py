"""CLI entry point for ``python -m tallyhall`` and ``spark-submit``."""

from tallyhall.cli import main

if __name__ == "__main__":
    main()
