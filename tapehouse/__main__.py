"""Entry point for `python -m tapehouse`."""

import sys

from tapehouse.cli import main

sys.exit(main())
