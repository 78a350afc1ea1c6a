"""CLI entry point for `python -m forgepulse` and spark-submit."""

import sys

from forgepulse.cli import main

if __name__ == "__main__":
    sys.exit(main())
