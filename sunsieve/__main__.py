"""CLI entry point for ``python -m sunsieve`` and ``spark-submit``."""

from sunsieve.cli import main

if __name__ == "__main__":
    main()
