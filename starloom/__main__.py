"""Entry point for ``python -m starloom`` and ``spark-submit``."""

import sys

from starloom.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
