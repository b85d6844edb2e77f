"""Entry point for ``python -m duebook`` and ``spark-submit``."""

import sys

from duebook.cli import main

sys.exit(main())
