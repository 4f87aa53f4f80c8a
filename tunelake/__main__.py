"""Entry point for `python -m tunelake`."""

import sys

from tunelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
