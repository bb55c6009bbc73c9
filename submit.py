"""Entry point for spark-submit. Takes the same arguments as `python -m tickloom`."""

import sys

from tickloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
