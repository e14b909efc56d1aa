"""Entry point for ``python -m apronlake``; can also be passed to ``spark-submit``."""

import sys

from apronlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
