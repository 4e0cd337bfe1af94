"""CLI entry point for ``python -m cohortline`` and ``spark-submit cohortline/__main__.py``."""

import sys

from cohortline.cli import main

if __name__ == "__main__":
    sys.exit(main())
