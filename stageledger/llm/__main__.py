"""Entry point for ``python -m stageledger.llm``."""

import sys

from stageledger.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
