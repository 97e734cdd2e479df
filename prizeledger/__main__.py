"""CLI entry point for ``python -m prizeledger`` and ``spark-submit``."""

import sys

from prizeledger.cli import main

sys.exit(main())
