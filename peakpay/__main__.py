"""CLI entry point for ``python -m peakpay`` and ``spark-submit``."""

import sys

from peakpay.cli import main

if __name__ == "__main__":
    sys.exit(main())
