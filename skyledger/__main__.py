"""Entry point for `python -m skyledger` and for spark-submit."""

import sys

from skyledger.cli import main

sys.exit(main())
