"""CLI entry point: run ``python -m watchtally`` or pass this file to ``spark-submit``."""

import sys

from watchtally.cli import main

sys.exit(main())
