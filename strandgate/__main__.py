"""Entry point for ``python -m strandgate`` and spark-submit."""

import sys

from strandgate.cli import main

if __name__ == "__main__":
    sys.exit(main())
