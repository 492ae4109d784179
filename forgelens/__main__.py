"""Entry point of ``python -m forgelens``."""

import sys

from forgelens.cli import main

if __name__ == "__main__":
    sys.exit(main())
