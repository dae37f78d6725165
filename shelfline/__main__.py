"""Entry point for ``python -m shelfline`` and ``spark-submit``."""

import sys

from shelfline.cli import main

sys.exit(main())
