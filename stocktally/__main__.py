"""Entry point for ``python -m stocktally`` and spark-submit."""

from stocktally.cli import main

if __name__ == "__main__":
    main()
