"""CLI commands that ingest a stream into a sink."""

from argparse import BooleanOptionalAction, Namespace

from pyspark.sql import SparkSession

from millrace import schemas
from millrace.cli import options
from millrace.operators.reports import DEFAULT_VENDOR
from millrace.sinks import jdbc, points
from millrace.sinks.documents import (
    REJECTED_DOCUMENT_SCHEMA,
    BulkEndpoint,
    RemoteIndex,
    TableIndex,
)
from millrace.sinks.http import HttpClient
from millrace.sources.streams import EventStream
from millrace.storage.folders import ParquetFolder
from millrace.storage.metric_table import MetricTable
from millrace.streaming.ingest import (
    CopyJob,
    DocumentsJob,
    DeduplicateEventsJob,
    PointsJob,
    ReadingsJob,
    ReportsJob,
)
from millrace.streaming.job import Job

_QUARANTINE_HELP = (
    "for events that cannot be sent; what a remote store refuses goes to FOLDER-refused"
)


def add_commands(subparsers) -> None:
    """Register the ingestion subcommands."""
    parser = _add_job_command(subparsers, "points", _run_points)
    parser.add_argument(
        "--sink",
        choices=points.POINT_SINKS,
        default="lines",
        help="default: %(default)s",
    )
    parser.add_argument(
        "--target", required=True, help="the sink's folder, or the store's URL"
    )
    parser.add_argument("--database", help="the store's database, for the http sink")
    parser.add_argument(
        "--batch-size",
        type=int,
        default=points.DEFAULT_BATCH_SIZE,
        help="default: %(default)s",
    )
    parser.add_argument(
        "--quarantine", required=True, metavar="FOLDER", help=_QUARANTINE_HELP
    )
    parser.add_argument(
        "--tap", metavar="FOLDER", help="keep the text of every event here"
    )

    parser = _add_job_command(subparsers, "readings", _readings)
    options.add_database_options(parser)
    parser.add_argument("--table", required=True, help="created if it is absent")
    parser.add_argument(
        "--batch-size",
        type=int,
        default=jdbc.DEFAULT_BATCH_SIZE,
        help="default: %(default)s",
    )
    parser.add_argument(
        "--quarantine", metavar="FOLDER", help="keep bad events here instead of failing"
    )
    parser.add_argument(
        "--exact", action="store_true", help="keep fractions and milliseconds"
    )
    parser.add_argument(
        "--at-least-once",
        action="store_true",
        help="append without staging; a retry may double rows",
    )

    parser = _add_job_command(subparsers, "documents", _run_documents)
    target_group = parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--table", help="keep the index in this Spark table")
    target_group.add_argument("--url", help="send the documents to this search cluster")
    options.add_mapping_options(parser)
    parser.add_argument(
        "--delete-index",
        action="store_true",
        help="empty the index at the first launch",
    )
    parser.add_argument(
        "--create-index", action=BooleanOptionalAction, default=True, help="default: on"
    )
    parser.add_argument(
        "--position-ids",
        action="store_true",
        help="give ids, so that resending is harmless",
    )
    parser.add_argument(
        "--quarantine", required=True, metavar="FOLDER", help=_QUARANTINE_HELP
    )

    parser = _add_job_command(subparsers, "reports", _run_reports)
    parser.add_argument(
        "--table", required=True, help="the Spark table, created if it is absent"
    )
    parser.add_argument(
        "--racks",
        metavar="FOLDER",
        help="a table of remote_addr, rack_label and valid_from",
    )
    parser.add_argument(
        "--vendor", default=DEFAULT_VENDOR, help="the key of the block inside Oem"
    )
    parser.add_argument(
        "--quarantine",
        required=True,
        metavar="FOLDER",
        help="for what cannot be stored",
    )

    parser = _add_job_command(subparsers, "copy", _run_copy)
    parser.add_argument(
        "--to", required=True, metavar="SCOPE/NAME", help="the stream to append to"
    )
    parser.add_argument(
        "--drop-resends",
        action="store_true",
        help="pass on each distinct payload only once",
    )


def _add_job_command(subparsers, name: str, run):
    parser = options.add_command(subparsers, name, run)
    options.add_job_options(parser)
    return parser


def _run_job(job: Job, spark: SparkSession, args: Namespace) -> None:
    job.run(
        options.build_job_input(spark, args), options=options.build_run_options(args)
    )


def _build_dead_letter_sink(
    spark: SparkSession, args: Namespace, columns: str
) -> ParquetFolder:
    return ParquetFolder(spark, f"{args.quarantine.rstrip('/')}-refused", columns)


def _run_points(spark: SparkSession, args: Namespace) -> None:
    """Convert schemaless JSON events to time-series points."""
    sink = points.create_point_sink(
        spark,
        args.sink,
        args.target,
        batch_size=args.batch_size,
        database=args.database,
        credentials=options.credentials(),
        refusals=_build_dead_letter_sink(spark, args, points.REJECTED_REQUEST_SCHEMA),
    )
    quarantine = ParquetFolder(spark, args.quarantine, schemas.REJECTED_EVENT_SCHEMA)
    audit_sink = (
        ParquetFolder(spark, args.tap, schemas.AUDITED_EVENT_SCHEMA)
        if args.tap
        else None
    )
    _run_job(PointsJob(args.stream, [sink], quarantine, audit_sink), spark, args)


def _readings(spark: SparkSession, args: Namespace) -> None:
    """Append device readings to a table in a SQL database."""
    database = options.build_database(args)
    exactly_once = not args.at_least_once
    table = jdbc.JdbcTable(
        spark,
        database,
        args.table,
        schemas.READING_ROW_SCHEMA,
        args.batch_size,
        exactly_once=exactly_once,
    )
    quarantine = (
        ParquetFolder(spark, args.quarantine, schemas.REJECTED_EVENT_SCHEMA)
        if args.quarantine
        else None
    )
    _run_job(ReadingsJob(table, quarantine, args.exact), spark, args)


def _run_documents(spark: SparkSession, args: Namespace) -> None:
    """Load JSON documents, unchanged, into a search index."""
    mapping = options.build_index_mapping(args)
    quarantine = ParquetFolder(spark, args.quarantine, schemas.REJECTED_EVENT_SCHEMA)
    if args.table:
        index = TableIndex(spark, args.table, mapping)
    else:
        endpoint = BulkEndpoint(HttpClient(args.url, options.credentials()))
        index = RemoteIndex(
            endpoint,
            mapping,
            _build_dead_letter_sink(spark, args, REJECTED_DOCUMENT_SCHEMA),
            args.position_ids,
        )
    _run_job(
        DocumentsJob(index, quarantine, args.delete_index, args.create_index),
        spark,
        args,
    )


def _run_reports(spark: SparkSession, args: Namespace) -> None:
    """Flatten hardware reports into the metric table."""
    quarantine = ParquetFolder(spark, args.quarantine, schemas.REJECTED_SAMPLE_SCHEMA)
    rack_lookup = (
        ParquetFolder(spark, args.racks, schemas.HOST_RACK_SCHEMA)
        if args.racks
        else None
    )
    _run_job(
        ReportsJob(
            MetricTable(spark, args.table), quarantine, rack_lookup, args.vendor
        ),
        spark,
        args,
    )


def _run_copy(spark: SparkSession, args: Namespace) -> None:
    """Copy events byte for byte into another stream."""
    target = EventStream.named(spark, args.streams, args.to)
    _run_job(
        DeduplicateEventsJob(target) if args.drop_resends else CopyJob(target),
        spark,
        args,
    )
