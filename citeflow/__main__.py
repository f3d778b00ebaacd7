"""Entry point for ``python -m citeflow`` and ``spark-submit``."""

import sys

from citeflow.cli import main

sys.exit(main())
