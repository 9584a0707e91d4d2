"""Entry point for the command-line interface."""

import sys

from hearthline.cli import main

if __name__ == "__main__":
    sys.exit(main())
