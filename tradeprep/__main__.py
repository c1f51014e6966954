"""Entry point for ``python -m tradeprep`` and for spark-submit."""

from tradeprep.cli import main

if __name__ == "__main__":
    main()
