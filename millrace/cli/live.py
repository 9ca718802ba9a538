"""CLI commands that incrementally update result tables."""

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import SparkSession

from millrace.cli import options
from millrace.schemas import (
    DEVICE_READING_SCHEMA,
    EVENT_SCHEMA,
    FLAT_METRIC_SCHEMA,
    REJECTED_EVENT_SCHEMA,
)
from millrace.sources.streams import FolderSource
from millrace.storage.folders import ParquetFolder
from millrace.storage.point_store import DEFAULT_RETENTION, PointStore
from millrace.storage.reading_store import ReadingStore
from millrace.streaming.alerts import FailureAlertsJob, OverheatAlertsJob
from millrace.streaming.context import DocumentContextJob
from millrace.streaming.ingest import CopyJob
from millrace.streaming.presence import DeviceSessionsJob, SilentHostsJob
from millrace.streaming.upserts import (
    LatestDocumentsJob,
    PointStoreJob,
    ReadingWindowsJob,
)

# Maps each kind of live table to its job class and input schemas.
_LIVE_TABLES = {
    "reading-windows": (ReadingWindowsJob, [EVENT_SCHEMA]),
    "latest-documents": (LatestDocumentsJob, [EVENT_SCHEMA]),
    "document-context": (DocumentContextJob, [EVENT_SCHEMA, EVENT_SCHEMA]),
    "failure-alerts": (FailureAlertsJob, [DEVICE_READING_SCHEMA]),
    "device-sessions": (DeviceSessionsJob, [DEVICE_READING_SCHEMA]),
    "overheat-alerts": (OverheatAlertsJob, [FLAT_METRIC_SCHEMA]),
    "silent-hosts": (SilentHostsJob, [FLAT_METRIC_SCHEMA]),
}


def add_commands(subparsers) -> None:
    """Register the live table and store subcommands."""
    parser = options.add_command(subparsers, "live", _run_live_table)
    parser.add_argument("kind", choices=_LIVE_TABLES)
    parser.add_argument(
        "inputs",
        nargs="+",
        metavar="FOLDER",
        help="for document-context: documents, then readings",
    )
    parser.add_argument("--table", required=True)
    options.add_run_options(parser)

    parser = options.add_command(subparsers, "point-store", _run_point_store)
    options.add_job_options(parser)
    parser.add_argument("--table", required=True)
    parser.add_argument(
        "--days",
        type=float,
        default=DEFAULT_RETENTION.days,
        help="default: %(default)s",
    )
    parser.add_argument(
        "--quarantine",
        required=True,
        metavar="FOLDER",
        help="for events that make no point",
    )

    parser = options.add_command(subparsers, "reading-store", _run_reading_store)
    options.add_job_options(parser)
    parser.add_argument("--table", required=True)
    parser.add_argument(
        "--quarantine",
        required=True,
        metavar="FOLDER",
        help="for bad events and those without a key",
    )


def _run_live_table(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a result table as data arrives in its input folders."""
    job_class, input_schemas = _LIVE_TABLES[args.kind]
    if len(args.inputs) != len(input_schemas):
        raise ValueError(
            f"{args.kind} takes {len(input_schemas)} input folder(s), not {len(args.inputs)}"
        )
    sources = [
        FolderSource(ParquetFolder(spark, path, schema))
        for path, schema in zip(args.inputs, input_schemas)
    ]
    job_class(spark, args.table).run(*sources, options=options.build_run_options(args))


def _run_point_store(spark: SparkSession, args: Namespace) -> None:
    """Merge a stream's points into a Spark table with a retention period."""
    quarantine = ParquetFolder(spark, args.quarantine, REJECTED_EVENT_SCHEMA)
    job = PointStoreJob(
        PointStore(spark, args.table),
        args.stream,
        quarantine,
        timedelta(days=args.days),
    )
    job.run(
        options.build_job_input(spark, args), options=options.build_run_options(args)
    )


def _run_reading_store(spark: SparkSession, args: Namespace) -> None:
    """Upsert a stream's readings into a Spark table with one row per device, tag and time."""
    store = ReadingStore(
        spark, args.table, ParquetFolder(spark, args.quarantine, REJECTED_EVENT_SCHEMA)
    )
    CopyJob(store).run(
        options.build_job_input(spark, args), options=options.build_run_options(args)
    )
