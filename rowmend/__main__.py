"""Entry point for ``python -m rowmend`` and ``spark-submit``."""

import sys

from rowmend.cli import main

if __name__ == "__main__":
    sys.exit(main())
