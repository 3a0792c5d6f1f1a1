"""Run with ``python -m ledgerwind``, or pass this file to ``spark-submit``."""

import sys

from ledgerwind.cli import main

sys.exit(main())
