"""Run a job with ``python -m revisit``, or by passing this file to ``spark-submit``."""

import sys

from revisit.cli import main

if __name__ == "__main__":
    sys.exit(main())
