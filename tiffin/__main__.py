"""Entry point for `python -m tiffin` and for spark-submit."""

import sys

from tiffin.cli import main

if __name__ == "__main__":
    sys.exit(main())
