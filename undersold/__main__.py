"""CLI entry point for ``python -m undersold`` and ``spark-submit``."""

from undersold.cli import main

if __name__ == "__main__":
    main()
