"""CLI entry point for ``python -m threadpulse`` and ``spark-submit``."""

from threadpulse.cli import main

if __name__ == "__main__":
    main()
