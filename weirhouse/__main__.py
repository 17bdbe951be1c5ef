"""CLI entry point for ``python -m weirhouse`` and ``spark-submit``."""

import sys

from weirhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
