"""CLI entry point for ``python -m changewell`` and ``spark-submit changewell/__main__.py``."""

from changewell.cli import main

if __name__ == "__main__":
    main()
