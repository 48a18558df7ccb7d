"""Entry point for `python -m fraudloom` and `spark-submit`."""

import sys

from fraudloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
