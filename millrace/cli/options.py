"""Shared CLI options and helpers that build objects from the parsed arguments."""

import os
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import SparkSession

from millrace.operators.documents import IndexMapping
from millrace.schemas import SAVED_CUT_SCHEMA
from millrace.sinks.http import Credentials
from millrace.sinks.jdbc import Database
from millrace.sources.cuts import StreamCut
from millrace.sources.streams import (
    EventStream,
    JobInput,
    DataFrameSource,
    EventStreamSource,
)
from millrace.storage.folders import ParquetFolder
from millrace.streaming.job import RunOptions

# Credentials are read from the environment because command-line arguments show up in process lists and logs.
USERNAME_ENV_VAR = "MILLRACE_USERNAME"
PASSWORD_ENV_VAR = "MILLRACE_PASSWORD"


def add_command(
    subparsers, name: str, handler: Callable[[SparkSession, Namespace], None]
) -> ArgumentParser:
    """Register a subcommand, using its handler's docstring as the help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    return parser


def add_stream_options(parser: ArgumentParser, any_source: bool = False) -> None:
    """Add the options that select a stream."""
    parser.add_argument(
        "--stream", required=True, metavar="SCOPE/NAME", help="the stream's name"
    )
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--streams", metavar="FOLDER", help="the folder that holds all streams"
    )
    if any_source:
        source_group.add_argument(
            "--source",
            metavar="FORMAT",
            help="read the `value` column of this Spark source instead",
        )
        _add_key_value_option(
            parser,
            "--source-option",
            "an option of that source, such as path=/data/lines",
        )


def add_database_options(parser: ArgumentParser) -> None:
    """Add the JDBC connection options."""
    parser.add_argument("--database", required=True, metavar="JDBC_URL")
    parser.add_argument(
        "--driver",
        metavar="CLASS",
        help="the JDBC driver class, if the URL does not select it",
    )
    _add_key_value_option(parser, "--property", "a connection property")
    parser.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="default: %(default)s",
    )


def add_mapping_options(parser: ArgumentParser) -> None:
    """Add the options that select a search index and its mapping."""
    parser.add_argument("--index", default="stream", help="default: %(default)s")
    parser.add_argument("--type", default="event", help="default: %(default)s")
    parser.add_argument(
        "--mappings",
        metavar="FOLDER",
        help="where INDEX.TYPE.json lies, if it is not bundled",
    )


def add_run_options(parser: ArgumentParser) -> None:
    """Add the job execution options, such as checkpoint location and trigger interval."""
    group = parser.add_argument_group("running")
    group.add_argument(
        "--checkpoint",
        required=True,
        metavar="FOLDER",
        help="the job's progress; reuse it to resume",
    )
    group.add_argument(
        "--interval",
        type=float,
        default=10,
        metavar="SECONDS",
        help="between batches (default: 10)",
    )
    group.add_argument(
        "--catch-up", action="store_true", help="process what is there, then stop"
    )
    group.add_argument(
        "--rebalance",
        action="store_true",
        help="spread few large input files over all cores",
    )
    group.add_argument(
        "--max-batch-bytes",
        type=int,
        default=RunOptions.max_batch_bytes,
        metavar="BYTES",
    )
    group.add_argument(
        "--shuffle-partitions", type=int, metavar="N", help="default: the session's"
    )
    group.add_argument(
        "--job-name", metavar="NAME", help="what Spark calls the streaming query"
    )


def add_job_options(parser: ArgumentParser) -> None:
    """Add the source, offset range and execution options for a single-stream job. Sink options are not included."""
    add_stream_options(parser, any_source=True)
    group = parser.add_argument_group("range, fixed at the first launch")
    group.add_argument(
        "--start-at-tail",
        action=BooleanOptionalAction,
        default=True,
        help="skip the stream's history, even if a start cut is given (default: on)",
    )
    group.add_argument(
        "--end-at-tail", action="store_true", help="stop at the tail seen at launch"
    )
    group.add_argument(
        "--start-cut",
        metavar="CUT",
        help="the first offsets to read, as in 0:1200,1:900",
    )
    group.add_argument(
        "--end-cut",
        metavar="CUT",
        help="the first offsets not to read; the job waits for them",
    )
    group.add_argument(
        "--cuts",
        metavar="FOLDER",
        help="a table of saved cuts; cuts are then given by name",
    )
    add_run_options(parser)


def build_stream(spark: SparkSession, args: Namespace) -> EventStream:
    """Build the event stream from the arguments defined by `add_stream_options`."""
    return EventStream.named(spark, args.streams, args.stream)


def build_job_input(spark: SparkSession, args: Namespace) -> JobInput:
    """Build the job input from the arguments defined by `add_job_options`."""
    if args.source:
        if args.start_cut or args.end_cut or args.end_at_tail:
            raise ValueError(
                "Cuts apply only to stream folders; choose the range with --source-option"
            )
        return DataFrameSource(
            spark.readStream.format(args.source)
            .options(**dict(args.source_option))
            .load()
        )
    start, end = (
        None if spec is None else _resolve_stream_cut(spark, args, spec)
        for spec in (args.start_cut, args.end_cut)
    )
    return EventStreamSource(
        build_stream(spark, args), start, end, args.start_at_tail, args.end_at_tail
    )


def build_database(args: Namespace) -> Database:
    """Build the database connection settings from the arguments defined by `add_database_options`."""
    creds = credentials()
    properties = {"user": creds.username, "password": creds.password} if creds else {}
    if args.driver:
        properties["driver"] = args.driver
    return Database(args.database, dict(args.property) | properties, args.connections)


def build_index_mapping(args: Namespace) -> IndexMapping:
    """Load the index mapping using the arguments defined by `add_mapping_options`."""
    return IndexMapping.load(args.index, args.type, args.mappings)


def build_run_options(args: Namespace) -> RunOptions:
    """Build the run options from the arguments defined by `add_run_options`."""
    return RunOptions(
        args.checkpoint,
        interval=timedelta(seconds=args.interval),
        catch_up=args.catch_up,
        rebalance=args.rebalance,
        max_batch_bytes=args.max_batch_bytes,
        shuffle_partitions=args.shuffle_partitions,
        name=args.job_name,
    )


def credentials() -> Credentials | None:
    """Return remote sink credentials from the environment, or None if no username is set."""
    username = os.environ.get(USERNAME_ENV_VAR)
    return (
        None
        if username is None
        else Credentials(username, os.environ.get(PASSWORD_ENV_VAR, ""))
    )


def _add_key_value_option(parser: ArgumentParser, flag: str, help_text: str) -> None:
    def pair(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser.add_argument(
        flag,
        type=pair,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def _resolve_stream_cut(
    spark: SparkSession, args: Namespace, cut_spec: str
) -> StreamCut:
    if args.cuts is None:
        return StreamCut.parse(cut_spec)
    cut = StreamCut.saved(
        ParquetFolder(spark, args.cuts, SAVED_CUT_SCHEMA).read(), args.stream, cut_spec
    )
    if not cut.offsets:
        raise LookupError(f"Stream {args.stream!r} has no saved cut {cut_spec!r}")
    return cut
