"""Plans for stream-level operations: scans, copies, offsets, throughput and reject rates."""

from pyspark.sql import DataFrame, SparkSession

from millrace.analytics.rejects import compute_daily_reject_rates
from millrace.analytics.streams import (
    to_saved_cuts,
    compute_backlog,
    compute_hourly_segment_load,
    compute_midnight_cuts,
    compute_segment_bounds,
)
from millrace.operators.documents import validate_documents
from millrace.operators.points import validate_points
from millrace.operators.readings import check_reading_rows
from millrace.operators.reports import validate_samples
from millrace.plans.dataset import (
    DOCUMENT_STREAM,
    POINT_MEASUREMENT,
    POINT_STREAM,
    READING_STREAM,
    REPORT_STREAM,
    STREAM_CUTS,
    STREAMS,
    Dataset,
)
from millrace.plans.workspace import Workspace
from millrace.schemas import POSITION_KEY
from millrace.sources.streams import EventStream, FolderSource
from millrace.streaming.ingest import CopyJob, DeduplicateEventsJob


def stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a streaming read of the point stream from the start, and list every event with its size and digest."""
    return _copy_stream(
        Workspace(spark, "stream_scan"), Dataset(spark, data_dir).feed(POINT_STREAM)
    )


def scan_from_position(
    spark: SparkSession, data_dir: str, start_cut: str = "launch"
) -> DataFrame:
    """List the point events that a job receives when it starts from a saved stream cut."""
    source = Dataset(spark, data_dir).feed_between(POINT_STREAM, start_cut)
    return _copy_stream(Workspace(spark, "scan_from_position"), source)


def scan_bounded(
    spark: SparkSession,
    data_dir: str,
    start_cut: str = "backfill_start",
    end_cut: str = "backfill_end",
) -> DataFrame:
    """List the point events between two saved stream cuts, using a single batch read."""
    source = Dataset(spark, data_dir).feed_between(POINT_STREAM, start_cut, end_cut)
    return _summarise_events(source.resolve_range().select(source.folder.read()))


def copy_raw(
    spark: SparkSession,
    data_dir: str,
    start_cut: str = "backfill_start",
    end_cut: str = "stop",
) -> DataFrame:
    """Archive a range of the report stream byte for byte as a new stream, and list the copied events."""
    source = Dataset(spark, data_dir).feed_between(REPORT_STREAM, start_cut, end_cut)
    return _copy_stream(Workspace(spark, "copy_raw"), source)


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the reading stream, deduplicating byte-identical payloads, and list the remaining events."""
    source = Dataset(spark, data_dir).feed(READING_STREAM)
    deduplicated_df = _copy_stream(
        Workspace(spark, "stream_drop_resends"), source, DeduplicateEventsJob
    )
    return deduplicated_df.select("payload_sha256", "byte_count", *POSITION_KEY)


def stream_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the start offset, end offset and data volume of each segment in every stream."""
    dataset = Dataset(spark, data_dir)
    return compute_segment_bounds({name: dataset.table(name) for name in STREAMS})


def segment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each segment's hourly throughput with its peers', to identify where a stream needs to scale."""
    dataset = Dataset(spark, data_dir)
    return compute_hourly_segment_load({name: dataset.table(name) for name in STREAMS})


def cuts_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a cut of the point stream for each midnight, so that backfills can be requested by date."""
    cuts_df = compute_midnight_cuts(Dataset(spark, data_dir).table(POINT_STREAM))
    Workspace(spark, "cuts_by_time").save(
        STREAM_CUTS, to_saved_cuts(cuts_df, POINT_STREAM)
    )
    return cuts_df


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backlog of a consumer starting from each saved stream cut."""
    dataset = Dataset(spark, data_dir)
    return compute_backlog(
        {name: dataset.table(name) for name in STREAMS}, dataset.table(STREAM_CUTS)
    )


def reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily event (or sample) reject rates from a dry run of all four ingestion jobs."""
    dataset = Dataset(spark, data_dir)
    return compute_daily_reject_rates(
        {
            POINT_STREAM: validate_points(
                dataset.events(POINT_STREAM), POINT_MEASUREMENT
            ),
            READING_STREAM: check_reading_rows(dataset.events(READING_STREAM)),
            DOCUMENT_STREAM: validate_documents(dataset.events(DOCUMENT_STREAM)),
            REPORT_STREAM: validate_samples(dataset.events(REPORT_STREAM)),
        }
    )


def _copy_stream(
    workspace: Workspace, source: FolderSource, job_type: type[CopyJob] = CopyJob
) -> DataFrame:
    target = EventStream(workspace.spark, workspace.path("stream"))
    workspace.catch_up(job_type(target), source)
    return _summarise_events(target.read())


def _summarise_events(events_df: DataFrame) -> DataFrame:
    return events_df.selectExpr(
        *POSITION_KEY,
        "ingest_ts",
        "bigint(octet_length(payload)) AS byte_count",
        "sha2(payload, 256) AS payload_sha256",
    )
