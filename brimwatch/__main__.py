"""Entry point for `python -m brimwatch` and for `spark-submit`."""

import sys

from brimwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
