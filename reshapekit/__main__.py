"""Entry point for ``python -m reshapekit``; also works as a ``spark-submit`` script."""

import sys

from reshapekit.cli import main

if __name__ == "__main__":
    sys.exit(main())
