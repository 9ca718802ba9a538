"""CLI entry point. Run `python -m millrace`, or pass this file to `spark-submit`."""

from millrace.cli import main

main()
