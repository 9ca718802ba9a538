"""The input dataset for all plans: a directory with one Parquet file or subdirectory per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millrace import schemas
from millrace.operators.frames import repartition_small_input
from millrace.operators.points import to_deliverable_points
from millrace.sources.cuts import StreamCut
from millrace.sources.streams import EventStream, FolderSource, EventStreamSource
from millrace.storage.folders import ParquetFolder

POINT_STREAM = "point_stream"
READING_STREAM = "reading_stream"
DOCUMENT_STREAM = "document_stream"
REPORT_STREAM = "report_stream"
STREAMS = (POINT_STREAM, READING_STREAM, DOCUMENT_STREAM, REPORT_STREAM)

FLAT_METRICS = "flat_metrics"
DEVICE_READINGS = "device_readings"
STREAM_CUTS = "stream_cuts"
HOST_RACKS = "host_racks"
FAN_INSPECTIONS = "fan_inspections"

TABLES = {
    **dict.fromkeys(STREAMS, schemas.EVENT_SCHEMA),
    FLAT_METRICS: schemas.FLAT_METRIC_SCHEMA,
    DEVICE_READINGS: schemas.DEVICE_READING_SCHEMA,
    STREAM_CUTS: schemas.SAVED_CUT_SCHEMA,
    HOST_RACKS: schemas.HOST_RACK_SCHEMA,
    FAN_INSPECTIONS: schemas.FAN_INSPECTION_SCHEMA,
}

# The scoped names of the point and report streams, used as the measurement names for their points.
POINT_MEASUREMENT = "plant/telemetry"
REPORT_MEASUREMENT = "plant/reports"


@dataclass(frozen=True)
class Dataset:
    """A reader for the `TABLES` stored under `path`, using their declared schemas."""

    spark: SparkSession
    path: str

    def folder(self, name: str) -> ParquetFolder:
        """Return the Parquet folder that stores a table."""
        return ParquetFolder(self.spark, f"{self.path}/{name}.parquet", TABLES[name])

    def table(self, name: str) -> DataFrame:
        """Read a table as a DataFrame."""
        return self.folder(name).read()

    def events(self, name: str) -> DataFrame:
        """Read a stream's events, repartitioning small inputs so that decoding uses all cores."""
        return repartition_small_input(self.table(name), schemas.POSITION_KEY)

    def points(self) -> DataFrame:
        """Return the points that the points job would write for the entire point stream."""
        return to_deliverable_points(self.events(POINT_STREAM), POINT_MEASUREMENT)

    def cut(self, stream_name: str, cut_name: str) -> StreamCut:
        """Load a saved stream cut by name."""
        return StreamCut.saved(self.table(STREAM_CUTS), stream_name, cut_name)

    def feed(self, name: str) -> FolderSource:
        """Create a job source that reads a stream or table from the beginning."""
        return FolderSource(self.folder(name))

    def feed_between(
        self, stream_name: str, start_cut: str, end_cut: str | None = None
    ) -> EventStreamSource:
        """Create a job source that reads a stream from the saved `start_cut`, stopping at `end_cut` if given."""
        return EventStreamSource(
            EventStream(self.spark, self.folder(stream_name).path),
            start_cut=self.cut(stream_name, start_cut),
            end_cut=self.cut(stream_name, end_cut) if end_cut else None,
            start_at_tail=False,
        )
