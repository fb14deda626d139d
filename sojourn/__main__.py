"""Entry point for ``python -m sojourn`` and ``spark-submit``."""

import sys

from sojourn.cli import main

sys.exit(main())
