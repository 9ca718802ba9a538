"""Jobs that upsert each batch into a table with one row per key."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.times import HOUR_MS, duration_ms, is_plausible_time, utc_hour
from millrace.operators.decoding import filter_accepted
from millrace.operators.documents import IndexMapping, index_documents
from millrace.operators.points import validate_points
from millrace.operators.readings import READING
from millrace.operators.records import validate_records
from millrace.schemas import POSITION_SCHEMA, WRITE_ORDER
from millrace.storage.folders import Sink
from millrace.storage.keyed_tables import LatestRecordTable, PartialAggregateTable
from millrace.storage.point_store import DEFAULT_RETENTION, PointStore
from millrace.storage.tables import partition_by_day, partition_by_hash
from millrace.streaming.ingest import write_to_sinks
from millrace.streaming.job import Job

_LATEST_DOCUMENT_SCHEMA = f"id STRING, t TIMESTAMP, v FLOAT, source STRING, {POSITION_SCHEMA}, ingest_ts TIMESTAMP"

_WINDOW_KEY = ("device_id", "tag_name", "window_start")
_READING_WINDOW_SCHEMA = (
    "device_id STRING, tag_name STRING, window_start TIMESTAMP, event_count BIGINT, failed_count BIGINT, "
    "min_reading BIGINT, max_reading BIGINT, reading_total DECIMAL(38, 0)"
)
_WINDOW_AGGREGATIONS = {
    "event_count": "sum",
    "failed_count": "sum",
    "min_reading": "min",
    "max_reading": "max",
    "reading_total": "sum",
}
_WINDOW_RESULT_EXPRS = (
    "event_count",
    "failed_count",
    "min_reading",
    "max_reading",
    "try_divide(double(reading_total), event_count - failed_count) AS mean_reading",
)


class PointStoreJob(Job):
    """Maintains a point store that holds only the points within the `retention` period.

    Retention is measured from the maximum `ingest_ts` seen so far, so a replay expires the same rows as the
    original run. Expired rows are hidden from `read` and the view immediately. They are physically deleted
    whenever the cutoff crosses an hour boundary, and at the end of a run.
    """

    def __init__(
        self,
        store: PointStore,
        measurement: str,
        quarantine: Sink,
        retention: timedelta = DEFAULT_RETENTION,
    ):
        self.store = store
        self.measurement = measurement
        self.quarantine = quarantine
        self.retention = retention

    @property
    def destinations(self) -> Sequence[Sink]:
        return [self.store, self.quarantine]

    def write(self, batch: DataFrame, load_id: str) -> None:
        (max_ingest_ms,) = batch.selectExpr("unix_millis(max(ingest_ts))").first()
        if max_ingest_ms is None:
            return
        previous_cutoff_ms = self.store.cutoff_ms()
        cutoff_ms = max_ingest_ms - duration_ms(self.retention)
        if previous_cutoff_ms is not None:
            cutoff_ms = max(cutoff_ms, previous_cutoff_ms)
            if cutoff_ms // HOUR_MS > previous_cutoff_ms // HOUR_MS:
                self.store.expire_before(cutoff_ms)
        validated = validate_points(batch, self.measurement).filter(
            f"reason IS NOT NULL OR time_ms >= {cutoff_ms}"
        )
        write_to_sinks(
            validated.drop("measurement", "tags"),
            [self.store],
            self.quarantine,
            load_id,
        )
        self.store.hide_before(cutoff_ms)

    def on_finish(self) -> None:
        if (cutoff_ms := self.store.cutoff_ms()) is not None:
            self.store.expire_before(cutoff_ms)

    def read(self) -> DataFrame:
        """Return the values that have not expired."""
        return self.store.read()


class LatestDocumentsJob(Job):
    """Keeps the latest document by `t` for each `id`, breaking ties in favor of the last write."""

    def __init__(self, spark: SparkSession, name: str, num_buckets: int = 8):
        self.table = LatestRecordTable(
            spark,
            name,
            _LATEST_DOCUMENT_SCHEMA,
            partition_by_hash("id", num_buckets),
            ["id"],
            ["t", *WRITE_ORDER],
        )
        self.mapping = IndexMapping.load()

    @property
    def destinations(self) -> Sequence[Sink]:
        return [self.table]

    def write(self, batch: DataFrame, load_id: str) -> None:
        self.table.upsert(
            index_documents(batch, self.mapping).dropna(subset=["id", "t"]), load_id
        )

    def read(self) -> DataFrame:
        """Return the latest document for each id."""
        return self.table.read().drop("ingest_ts")


class ReadingWindowsJob(Job):
    """Computes hourly statistics per device and tag directly from raw reading events.

    Each batch writes only its partial aggregates, so the job is stateless and never drops late events.
    """

    def __init__(self, spark: SparkSession, name: str):
        partitioning = partition_by_day("unix_millis(window_start)")
        self.table = PartialAggregateTable(
            spark,
            name,
            _READING_WINDOW_SCHEMA,
            partitioning,
            _WINDOW_KEY,
            _WINDOW_AGGREGATIONS,
            _WINDOW_RESULT_EXPRS,
        )

    @property
    def destinations(self) -> Sequence[Sink]:
        return [self.table]

    def write(self, batch: DataFrame, load_id: str) -> None:
        readings = filter_accepted(validate_records(batch, READING)).filter(
            f"device_id IS NOT NULL AND tag_name IS NOT NULL AND {is_plausible_time('time_ms')}"
        )
        aggregate_inputs = readings.selectExpr(
            "device_id",
            "tag_name",
            f"{utc_hour('time_ms')} AS window_start",
            "1 AS event_count",
            "int(NOT success) AS failed_count",
            "if(success, reading, NULL) AS min_reading",
            "if(success, reading, NULL) AS max_reading",
            "CAST(if(success, reading, NULL) AS DECIMAL(19, 0)) AS reading_total",
        )
        self.table.append(aggregate_inputs, load_id)

    def read(self) -> DataFrame:
        """Return the current statistics for each window."""
        return self.table.current()
