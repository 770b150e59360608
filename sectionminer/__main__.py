"""CLI entry point. Run ``python -m sectionminer``, or pass this file to ``spark-submit``."""

from sectionminer.cli import main

if __name__ == "__main__":
    main()
