"""Entry point for ``python -m termshift`` and application file for ``spark-submit``."""

import sys

from termshift.cli import main

if __name__ == "__main__":
    sys.exit(main())
