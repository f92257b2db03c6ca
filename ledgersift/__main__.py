"""CLI entry point for ``python -m ledgersift`` and ``spark-submit``."""

import sys

from ledgersift.cli import main

sys.exit(main())
