"""Entry point for ``python -m scoopflow`` and ``spark-submit``."""

from scoopflow.cli import main

if __name__ == "__main__":
    main()
