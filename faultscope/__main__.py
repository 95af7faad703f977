"""Entry point for ``python -m faultscope`` and for ``spark-submit``."""

import logging
import sys

from faultscope.cli import main

if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("faultscope").setLevel(logging.INFO)
    sys.exit(main())
