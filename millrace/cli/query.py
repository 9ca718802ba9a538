"""CLI command that runs a predefined query."""

import inspect
from argparse import Namespace
from datetime import date, datetime

from pyspark.sql import SparkSession

from millrace.cli import options
from millrace.plans import Plan, get_all_plans

# Parsers for the plan argument types that can be set from the command line.
_PARSERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def add_commands(subparsers) -> None:
    """Register the query subcommand."""
    parser = options.add_command(subparsers, "query", _query)
    parser.add_argument(
        "plan", choices=get_all_plans(), metavar="PLAN", help="one of: %(choices)s"
    )
    parser.add_argument("--data", required=True, metavar="FOLDER", help="the dataset")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an argument of the plan",
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="a new folder for the result; by default a sample is shown",
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a dataset."""
    plan = get_all_plans()[args.plan]
    result_df = plan(
        spark,
        args.data,
        **dict(_parse_query_argument(plan, setting) for setting in args.set),
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        print(inspect.getdoc(plan))
        result_df.show()


def _parse_query_argument(plan: Plan, setting: str) -> tuple[str, object]:
    parsers = {
        name: _PARSERS[type(parameter.default)]
        for name, parameter in inspect.signature(plan).parameters.items()
        if type(parameter.default) in _PARSERS
    }
    name, _, raw_value = setting.partition("=")
    if name not in parsers:
        raise ValueError(
            f"{plan.__name__} has no argument {name!r}; it takes: {', '.join(parsers) or 'none'}"
        )
    return name, parsers[name](raw_value)
