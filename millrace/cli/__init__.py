"""Run telemetry ingestion jobs, live tables, maintenance and queries on Spark."""

import argparse
import logging
from collections.abc import Sequence

from millrace.cli import ingest, live, query, upkeep
from millrace.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets `run`, a handler that takes the session and the parsed arguments."""
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__)
    parser.add_argument(
        "--no-metastore",
        action="store_true",
        help="keep the catalog in memory, which is enough for commands that use no table of an earlier run",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (ingest, live, upkeep, query):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    args.run(
        build_session(f"millrace {args.command}", metastore=not args.no_metastore), args
    )
