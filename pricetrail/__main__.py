"""Entry point for ``python -m pricetrail`` and ``spark-submit``."""

import sys

from pricetrail.cli import main

sys.exit(main())
