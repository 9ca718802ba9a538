"""One-off commands for table maintenance, reconciliation and file loading."""

from argparse import ArgumentParser, Namespace
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

from millrace.cli import options
from millrace.operators.readings import reading_rows, reconcile
from millrace.operators.reports import DEFAULT_VENDOR
from millrace.schemas import READING_ROW_SCHEMA
from millrace.sinks.documents import TableIndex
from millrace.sinks.jdbc import JdbcTable
from millrace.sources.report_files import (
    FILE_SAMPLE_SCHEMA,
    UNREADABLE_FILE_SCHEMA,
    load_report_files,
)
from millrace.storage.backups import PointBackups
from millrace.storage.folders import ParquetFolder
from millrace.storage.metric_table import MetricTable
from millrace.storage.point_store import DEFAULT_RETENTION, PointStore


def add_commands(commands) -> None:
    """Register this module's commands."""
    options.add_stream_options(options.add_command(commands, "tail", _run_tail))
    options.add_stream_options(options.add_command(commands, "close", _run_close))

    _add_retention_options(options.add_command(commands, "expire", _run_expire))

    parser = options.add_command(commands, "backup", _run_backup)
    _add_retention_options(parser)
    parser.add_argument(
        "--backups", required=True, metavar="TABLE", help="created if it is absent"
    )

    parser = options.add_command(commands, "restore", _run_restore)
    parser.add_argument("--backups", required=True, metavar="TABLE")
    parser.add_argument("--table", required=True, help="created if it is absent")

    parser = options.add_command(commands, "compact", _run_compact)
    parser.add_argument("--table", required=True)

    parser = options.add_command(commands, "compact-index", _run_compact_index)
    parser.add_argument("--table", required=True)
    options.add_mapping_options(parser)

    parser = options.add_command(commands, "reconcile", _run_reconcile)
    options.add_stream_options(parser)
    options.add_database_options(parser)
    parser.add_argument("--table", required=True)
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="a new folder for the differences",
    )

    parser = options.add_command(commands, "report-files", _run_report_files)
    parser.add_argument("folder")
    parser.add_argument(
        "--load-id",
        required=True,
        help="a name for this load; repeating it adds nothing",
    )
    parser.add_argument(
        "--samples",
        required=True,
        metavar="FOLDER",
        help="the table of flattened samples",
    )
    parser.add_argument(
        "--quarantine", required=True, metavar="FOLDER", help="for unreadable files"
    )
    parser.add_argument(
        "--vendor", default=DEFAULT_VENDOR, help="the key of the block inside Oem"
    )


def _add_retention_options(parser: ArgumentParser) -> None:
    parser.add_argument("--table", required=True, help="the point store")
    parser.add_argument(
        "--days",
        type=float,
        default=DEFAULT_RETENTION.days,
        help="to keep (default: %(default)s)",
    )
    parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="an ISO time, in UTC unless it has a zone",
    )


def _run_tail(spark: SparkSession, args: Namespace) -> None:
    """Print a stream's tail position as a stream cut that can be passed to jobs."""
    print(options.build_stream(spark, args).tail())


def _run_close(spark: SparkSession, args: Namespace) -> None:
    """Mark a stream as complete so that jobs stop waiting for their end cut."""
    options.build_stream(spark, args).close()


def _run_backup(spark: SparkSession, args: Namespace) -> None:
    """Back up a point store and prune old backups."""
    backups = PointBackups(spark, args.backups)
    now = args.now or datetime.now(timezone.utc)
    backups.take(PointStore(spark, args.table), now)
    backups.prune(now, timedelta(days=args.days))


def _run_restore(spark: SparkSession, args: Namespace) -> None:
    """Merge all backups of a point store into a table with no retention policy."""
    PointBackups(spark, args.backups).restore(args.table)


def _run_expire(spark: SparkSession, args: Namespace) -> None:
    """Remove old points from a point store."""
    PointStore(spark, args.table).apply_retention(
        args.now or datetime.now(timezone.utc), timedelta(days=args.days)
    )


def _run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact and deduplicate a metric table's fragmented daily partitions."""
    for stats in MetricTable(spark, args.table).compact():
        print(
            f"{stats.day}: {stats.rows_before} -> {stats.rows_after} rows, {stats.files_before} -> {stats.files_after} files"
        )


def _run_compact_index(spark: SparkSession, args: Namespace) -> None:
    """Compact a document index by merging its loads, keeping every document."""
    TableIndex(spark, args.table, options.build_index_mapping(args)).compact()


def _run_reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile a readings table against its full stream and write out missing or extra rows."""
    table_df = JdbcTable(
        spark, options.build_database(args), args.table, READING_ROW_SCHEMA
    ).read()
    reconcile(
        reading_rows(options.build_stream(spark, args).read()), table_df
    ).write.parquet(args.output)


def _run_report_files(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of JSON report files into a table of samples."""
    samples_table = ParquetFolder(spark, args.samples, FILE_SAMPLE_SCHEMA)
    quarantine_table = ParquetFolder(spark, args.quarantine, UNREADABLE_FILE_SCHEMA)
    reports_df = load_report_files(
        spark, args.folder, samples_table, quarantine_table, args.load_id, args.vendor
    )
    print(f"{reports_df.count()} reports")
