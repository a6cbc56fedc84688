"""CLI entry point for ``python -m callweave`` and ``spark-submit``."""

from callweave.cli import main

if __name__ == "__main__":
    main()
