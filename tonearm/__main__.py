"""Entry point for `python -m tonearm` and for `spark-submit`."""

from tonearm.cli import main

main()
