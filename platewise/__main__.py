"""Entry point for ``python -m platewise`` and ``spark-submit``."""

from platewise.cli import main

if __name__ == "__main__":
    main()
