"""Entry point for ``python -m arrivalcast`` and ``spark-submit``."""

import sys

from arrivalcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
