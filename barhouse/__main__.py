"""Entry point for `python -m barhouse` and for spark-submit."""

import sys

from barhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
