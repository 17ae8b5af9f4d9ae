"""Entry point for ``python -m fareflow`` and ``spark-submit``."""

from fareflow.cli import main

if __name__ == "__main__":
    main()
