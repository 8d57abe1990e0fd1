"""Entry point for ``python -m kithrank`` and ``spark-submit``."""

from kithrank.cli import main

if __name__ == "__main__":
    main()
