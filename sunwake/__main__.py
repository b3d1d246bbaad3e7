"""Entry point for ``python -m sunwake`` and spark-submit."""

import sys

from sunwake.cli import main

if __name__ == "__main__":
    sys.exit(main())
