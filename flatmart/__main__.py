"""Entry point for `python -m flatmart` and for spark-submit."""

import sys

from flatmart.cli import main

sys.exit(main())
