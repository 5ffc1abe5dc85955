"""Entry point for ``python -m ebbwatch`` and for ``spark-submit``."""

from ebbwatch.cli import main

if __name__ == "__main__":
    main()
