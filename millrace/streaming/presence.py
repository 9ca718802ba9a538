"""Jobs for device sessionization and host inactivity detection.

Both store activity spans instead of raw rows. Late data can only extend or merge existing spans, so the stored
spans are the only history needed to process a new batch.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from millrace.functions.times import duration_ms, epoch_ms, is_plausible_time
from millrace.operators.frames import with_columns
from millrace.operators.metrics import filter_series_rows
from millrace.operators.ordered import merge_spans
from millrace.session import reliable_checkpoint
from millrace.storage.folders import Sink
from millrace.storage.tables import Table, partition_by_day, create_or_replace_view
from millrace.streaming.job import Job


class ActivitySpanTable(Table):
    """Activity spans per key, separated by more than `max_gap` and partitioned by end date."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        key: str,
        max_gap: timedelta,
        counts: Sequence[str] = (),
    ):
        columns = [
            f"{key} STRING",
            *(f"{column} BIGINT" for column in ("start_ms", "end_ms", *counts)),
        ]
        super().__init__(spark, name, ", ".join(columns), partition_by_day("end_ms"))
        self.key = key
        self.max_gap_ms = duration_ms(max_gap)
        self.counts = counts

    def absorb(self, events: DataFrame, load_id: str) -> None:
        """Merge events (key, `time_ms` and counts) into the stored spans, rewriting only the affected partitions."""
        spans = reliable_checkpoint(
            self._merge(with_columns(events, start_ms="time_ms", end_ms="time_ms"))
        )
        (min_start_ms,) = spans.selectExpr("min(start_ms)").first()
        if min_start_ms is None:
            return
        gap = "greatest(old.start_ms - new.end_ms, new.start_ms - old.end_ms)"
        join_condition = expr(
            f"old.{self.key} = new.{self.key} AND {gap} <= {self.max_gap_ms}"
        )
        candidate_parts = self.parts_since(min_start_ms - self.max_gap_ms)
        affected_spans = (
            self.read(candidate_parts)
            .alias("old")
            .join(spans.alias("new"), join_condition, "left_semi")
        )
        affected_parts = (
            self.parts_for(affected_spans.unionByName(spans)) if candidate_parts else []
        )
        self.rewrite(
            affected_parts,
            lambda stored: self._merge(stored.unionByName(spans)),
            load_id,
        )

    def _merge(self, spans: DataFrame) -> DataFrame:
        return merge_spans(spans, [self.key], self.max_gap_ms, self.counts)


class DeviceSessionsJob(Job):
    """Sessionizes typed readings per device, starting a new session after a gap longer than `max_gap`."""

    parses_payloads = False

    def __init__(
        self, spark: SparkSession, name: str, max_gap: timedelta = timedelta(hours=1)
    ):
        self.sessions = ActivitySpanTable(
            spark, name, "device_id", max_gap, counts=["row_count", "failed_count"]
        )

    @property
    def destinations(self) -> Sequence[Sink]:
        return [self.sessions]

    def transform(self, *inputs: DataFrame) -> DataFrame:
        (readings,) = inputs
        return readings.filter(
            f"device_id IS NOT NULL AND {is_plausible_time('time_ms')}"
        ).selectExpr(
            "device_id", "time_ms", "1 AS row_count", "int(NOT success) AS failed_count"
        )

    def write(self, batch: DataFrame, load_id: str) -> None:
        self.sessions.absorb(batch, load_id)

    def read(self) -> DataFrame:
        """Return the current sessions."""
        return self.sessions.read().selectExpr(
            "device_id",
            "timestamp_millis(start_ms) AS start_ts",
            "timestamp_millis(end_ms) AS end_ts",
            "row_count",
            "failed_count",
        )


class _HostActivityTable(ActivitySpanTable):
    """Activity spans per host, with a view of the inactivity periods between and after them."""

    def __init__(
        self,
        spark: SparkSession,
        view_name: str,
        max_inactivity: timedelta,
        until: datetime | None,
    ):
        super().__init__(spark, f"{view_name}_activity", "remote_addr", max_inactivity)
        self.view_name = view_name
        self._clock_ms = (
            epoch_ms(until) if until else "unix_millis(current_timestamp())"
        )

    def create(self) -> None:
        """Create the table and its view. The view tolerates spans that overlap during a partition rewrite."""
        super().create()
        create_or_replace_view(
            self.spark,
            self.view_name,
            f"""SELECT remote_addr, timestamp_millis(seen_ms) AS last_seen_ts, timestamp_millis(back_ms) AS back_ts,
                    coalesce(back_ms, {self._clock_ms}) - seen_ms AS silent_ms
                FROM (SELECT remote_addr, max(end_ms) OVER host AS seen_ms, lead(start_ms) OVER host AS back_ms
                      FROM {self.name} WHERE start_ms <= {self._clock_ms}
                      WINDOW host AS (PARTITION BY remote_addr ORDER BY start_ms))
                WHERE coalesce(back_ms, {self._clock_ms}) - seen_ms > {self.max_gap_ms}""",
        )

    def silences(self) -> DataFrame:
        """Refresh the table and return the inactivity view."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.view_name)


class SilentHostsJob(Job):
    """Detects periods in which a host sent no flat metric samples for longer than `max_inactivity`.

    Activity spans are stored in `<name>_activity`. `name` is a view of the gaps, evaluated against the wall
    clock at query time, so inactivity is detected even if all input stops. For a historical replay, `until`
    sets a fixed evaluation time and excludes later samples.
    """

    parses_payloads = False

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        max_inactivity: timedelta = timedelta(hours=2),
        until: datetime | None = None,
    ):
        self.until = until
        self.activity = _HostActivityTable(spark, name, max_inactivity, until)

    @property
    def destinations(self) -> Sequence[Sink]:
        return [self.activity]

    def transform(self, *inputs: DataFrame) -> DataFrame:
        (flat_metrics,) = inputs
        samples = filter_series_rows(flat_metrics, required=["remote_addr"]).select(
            "remote_addr", "time_ms"
        )
        return (
            samples.filter(f"time_ms <= {epoch_ms(self.until)}")
            if self.until
            else samples
        )

    def write(self, batch: DataFrame, load_id: str) -> None:
        self.activity.absorb(batch, load_id)

    def read(self) -> DataFrame:
        """Return the inactivity periods; `back_ts` is null while the host is still inactive."""
        return self.activity.silences()
