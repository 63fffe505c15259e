"""Entry point for `python -m tidygrid` and spark-submit."""

import sys

from tidygrid.cli import main

if __name__ == "__main__":
    sys.exit(main())
