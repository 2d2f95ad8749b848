"""Entry point for ``python -m pulsecard`` and ``spark-submit``."""

from pulsecard.cli import main

if __name__ == "__main__":
    main()
