"""CLI entry point for ``python -m carstrata`` and spark-submit."""

from carstrata.cli import main

if __name__ == "__main__":
    main()
