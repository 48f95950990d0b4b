"""Entry point for ``python -m coursewatch`` and for ``spark-submit``."""

from coursewatch.cli import main

if __name__ == "__main__":
    main()
