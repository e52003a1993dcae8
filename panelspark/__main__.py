"""CLI entry point for ``python -m panelspark`` and ``spark-submit``."""

from panelspark.cli import main

if __name__ == "__main__":
    main()
