"""Plans that run a streaming job over all available input and return its output table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.dataset import (
    DEVICE_READINGS,
    DOCUMENT_STREAM,
    FLAT_METRICS,
    POINT_MEASUREMENT,
    POINT_STREAM,
    READING_STREAM,
    Dataset,
)
from millrace.plans.workspace import Workspace
from millrace.storage.point_store import PointStore
from millrace.streaming.alerts import FailureAlertsJob, OverheatAlertsJob
from millrace.streaming.context import DocumentContextJob
from millrace.streaming.presence import DeviceSessionsJob, SilentHostsJob
from millrace.streaming.upserts import (
    LatestDocumentsJob,
    PointStoreJob,
    ReadingWindowsJob,
)


def stream_point_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a point table with field-level upserts and two-day retention."""
    workspace = Workspace(spark, "stream_point_store")
    job = PointStoreJob(
        PointStore(spark, workspace.table_name("points")),
        POINT_MEASUREMENT,
        workspace.quarantine(),
    )
    workspace.catch_up(job, Dataset(spark, data_dir).feed(POINT_STREAM))
    return job.read().drop("ingest_ts")


def stream_latest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest document for each ID."""
    workspace = Workspace(spark, "stream_latest_documents")
    job = LatestDocumentsJob(spark, workspace.table_name("latest_documents"))
    workspace.catch_up(job, Dataset(spark, data_dir).feed(DOCUMENT_STREAM))
    return job.read()


def stream_reading_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of hourly statistics and failure counts per device and tag."""
    workspace = Workspace(spark, "stream_reading_windows")
    job = ReadingWindowsJob(spark, workspace.table_name("reading_windows"))
    workspace.catch_up(job, Dataset(spark, data_dir).feed(READING_STREAM))
    return job.read()


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of one-hour sliding windows in which most of a device's reads failed."""
    workspace = Workspace(spark, "stream_failure_alerts")
    job = FailureAlertsJob(spark, workspace.table_name("failure_alerts"))
    workspace.catch_up(job, Dataset(spark, data_dir).feed(DEVICE_READINGS))
    return job.read()


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of device sessions, each ending after more than an hour of inactivity."""
    workspace = Workspace(spark, "stream_device_sessions")
    job = DeviceSessionsJob(spark, workspace.table_name("device_sessions"))
    workspace.catch_up(job, Dataset(spark, data_dir).feed(DEVICE_READINGS))
    return job.read()


def stream_overheat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of alerts that open when a CPU reaches 80 degrees and close at 72."""
    workspace = Workspace(spark, "stream_overheat_alerts")
    job = OverheatAlertsJob(spark, workspace.table_name("overheat_alerts"))
    workspace.catch_up(job, Dataset(spark, data_dir).feed(FLAT_METRICS))
    return job.read()


def stream_silent_hosts(
    spark: SparkSession, data_dir: str, until: datetime = datetime(2025, 4, 2)
) -> DataFrame:
    """Maintain a table of host reporting gaps longer than two hours, as of `until`."""
    workspace = Workspace(spark, "stream_silent_hosts")
    job = SilentHostsJob(spark, workspace.table_name("silences"), until=until)
    workspace.catch_up(job, Dataset(spark, data_dir).feed(FLAT_METRICS))
    return job.read()


def stream_document_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each document with a summary of its device's readings over the preceding ten minutes."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "stream_document_context")
    job = DocumentContextJob(spark, workspace.table_name("document_context"))
    workspace.catch_up(job, dataset.feed(DOCUMENT_STREAM), dataset.feed(READING_STREAM))
    return job.read()
