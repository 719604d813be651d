"""Entry point for ``python -m crawlsieve`` and ``spark-submit``."""

import sys

from crawlsieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
