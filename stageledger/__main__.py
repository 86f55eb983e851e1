"""Entry point for ``python -m stageledger`` and for ``spark-submit``."""

import sys

from stageledger.cli import main

sys.exit(main())
