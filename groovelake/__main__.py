"""Entry point for `python -m groovelake`; see `groovelake.cli`."""

import sys

from groovelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
