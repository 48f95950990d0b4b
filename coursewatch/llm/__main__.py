"""Entry point for ``python -m coursewatch.llm`` and ``spark-submit``."""

from coursewatch.llm.cli import main

if __name__ == "__main__":
    main()
