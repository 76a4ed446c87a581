"""Entry point for ``python -m freightbook`` and ``spark-submit``."""

from freightbook.cli import main

if __name__ == "__main__":
    main()
