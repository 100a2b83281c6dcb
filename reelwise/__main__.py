"""Entry point for ``python -m reelwise`` and for ``spark-submit``."""

from reelwise.cli import main

if __name__ == "__main__":
    main()
