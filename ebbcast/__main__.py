"""Entry point for ``python -m ebbcast`` and ``spark-submit``."""

from ebbcast.cli import main

if __name__ == "__main__":
    main()
