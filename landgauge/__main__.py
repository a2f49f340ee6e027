"""Entry point for ``python -m landgauge`` and ``spark-submit``."""

import sys

from landgauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
