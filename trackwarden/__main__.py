"""Entry point for `python -m trackwarden` and for `spark-submit`."""

import sys

from trackwarden.cli import main

sys.exit(main())
