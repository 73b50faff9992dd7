"""Entry point for ``python -m sandtable`` and application file for ``spark-submit``."""

import sys

from sandtable.cli import main

if __name__ == "__main__":
    sys.exit(main())
