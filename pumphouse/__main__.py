"""CLI entry point. Run ``python -m pumphouse`` or pass this file to ``spark-submit``."""

import sys

from pumphouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
