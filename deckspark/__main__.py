"""CLI entry point for ``python -m deckspark`` and spark-submit."""

from deckspark.cli import main

if __name__ == "__main__":
    main()
