"""CLI entry point, run with ``python -m hailhouse`` or as the ``spark-submit`` application file."""

import sys

from hailhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
