"""Entry point for ``python -m battedball`` and ``spark-submit``."""

import sys

from battedball.cli import main

sys.exit(main())
