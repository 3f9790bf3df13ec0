"""CLI entry point. Run ``python -m hourmill`` or pass this file to ``spark-submit``."""

import sys

from hourmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
