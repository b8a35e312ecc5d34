"""Entry point for ``python -m ledgerspark`` and ``spark-submit``."""

from ledgerspark.cli import main

if __name__ == "__main__":
    main()
