"""Command-line entry point: ``python -m alarmsieve``."""

import sys

from alarmsieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
