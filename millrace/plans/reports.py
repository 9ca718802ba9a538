"""Plans for the stream of nested hardware reports."""

from pyspark.sql import DataFrame, SparkSession

from millrace.analytics.streams import find_sequence_gaps
from millrace.operators import reports
from millrace.plans.dataset import (
    HOST_RACKS,
    REPORT_MEASUREMENT,
    REPORT_STREAM,
    Dataset,
)
from millrace.plans.workspace import Workspace
from millrace.schemas import REJECTED_SAMPLE_SCHEMA
from millrace.sources.cuts import CutRange
from millrace.storage.daily_rollup import DailyRollup
from millrace.storage.metric_table import MetricTable
from millrace.streaming.ingest import ReportsJob


def flatten_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten reports to one row per sample, with numeric and text values in separate columns."""
    return reports.flatten_reports(Dataset(spark, data_dir).events(REPORT_STREAM))


def ingest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reports job from the start of the stream, adding rack labels, and return the metric table."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "ingest_reports")
    table = MetricTable(spark, workspace.table_name("metrics"))
    job = ReportsJob(
        table,
        workspace.parquet("quarantine", REJECTED_SAMPLE_SCHEMA),
        dataset.folder(HOST_RACKS),
    )
    workspace.catch_up(job, dataset.feed(REPORT_STREAM))
    return table.read()


def reports_to_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert report samples to points; the points job would skip them because they are nested in an array."""
    return reports.samples_to_points(
        flatten_reports(spark, data_dir), REPORT_MEASUREMENT
    )


def report_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing reports from gaps in each host's sequence numbers."""
    return find_sequence_gaps(
        reports.parse_reports(Dataset(spark, data_dir).events(REPORT_STREAM))
    )


def refresh_daily_rollup(
    spark: SparkSession, data_dir: str, cut_name: str = "stop"
) -> DataFrame:
    """Build a daily rollup up to a saved stream cut, refresh it incrementally with later reports, and return it."""
    dataset = Dataset(spark, data_dir)
    events_df = dataset.events(REPORT_STREAM)
    cut = dataset.cut(REPORT_STREAM, cut_name)
    rollup = DailyRollup(
        spark, Workspace(spark, "refresh_daily_rollup").table_name("daily_rollup")
    )
    rollup.create()
    for load_number, cut_range in enumerate(
        [CutRange(end=cut), CutRange(start=cut)], start=1
    ):
        rollup.refresh(
            reports.flatten_reports(cut_range.select(events_df)), load_number
        )
    return rollup.read()
