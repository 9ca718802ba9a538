"""Jobs that maintain alert tables, where late-arriving data can raise, update or retract alerts.

Each job stores its deduplicated input records, partitioned by day. A micro-batch appends its records and
recomputes only the alerts they can affect.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.times import (
    LAST_CALENDAR_MS,
    MINUTE_MS,
    floor_to_interval,
    is_plausible_time,
)
from millrace.operators.frames import aggregate, with_columns
from millrace.operators.joins import join_lookup, broadcast_if_small
from millrace.operators.metrics import (
    COMPONENT_KEY,
    CORE_CELSIUS,
    distinct_samples,
    filter_numeric_rows,
)
from millrace.operators.ordered import BY_TIME, max_before, scan
from millrace.session import reliable_checkpoint
from millrace.storage.folders import Sink
from millrace.storage.keyed_tables import KeyedTable
from millrace.storage.tables import Table, partition_by_day, with_adjacent_days
from millrace.streaming.job import Job

_WINDOW_MS = 60 * MINUTE_MS
_SLIDE_MS = 15 * MINUTE_MS

_ATTEMPT_SCHEMA = (
    "device_id STRING, slot_ms BIGINT, tag_name STRING, time_ms BIGINT, success BOOLEAN"
)
_FAILURE_ALERT_SCHEMA = "device_id STRING, window_start TIMESTAMP, attempt_count BIGINT, failed_count BIGINT"

_TEMPERATURE_SAMPLE_SCHEMA = (
    "remote_addr STRING, context_id STRING, time_ms BIGINT, metric_value DOUBLE"
)
_OVERHEAT_ALERT_SCHEMA = (
    "remote_addr STRING, context_id STRING, opened_ts TIMESTAMP, closed_ts TIMESTAMP, "
    "peak_celsius DOUBLE, sample_count BIGINT"
)


class FailureAlertsJob(Job):
    """Alerts on one-hour windows, sliding every 15 minutes, in which more than half of a device's reads failed.

    Typed readings with the same device, tag and time count as one attempt, which succeeded if any of them did.
    """

    parses_payloads = False

    def __init__(self, spark: SparkSession, name: str, min_attempts: int = 6):
        self.min_attempts = min_attempts
        self.alerts = Table(
            spark,
            name,
            _FAILURE_ALERT_SCHEMA,
            partition_by_day("unix_millis(window_start)"),
        )
        self.attempts = KeyedTable(
            spark,
            f"{name}_attempts",
            _ATTEMPT_SCHEMA,
            partition_by_day("time_ms"),
            _deduplicate_attempts,
        )

    @property
    def destinations(self) -> Sequence[Sink]:
        return [self.alerts, self.attempts]

    def transform(self, *inputs: DataFrame) -> DataFrame:
        (readings_df,) = inputs
        valid_df = readings_df.filter(
            f"device_id IS NOT NULL AND tag_name IS NOT NULL AND {is_plausible_time('time_ms')}"
        )
        return valid_df.selectExpr(
            "device_id",
            f"{floor_to_interval('time_ms', _SLIDE_MS)} AS slot_ms",
            "tag_name",
            "time_ms",
            "success",
        )

    def write(self, batch_df: DataFrame, load_id: str) -> None:
        self.attempts.append(_deduplicate_attempts(batch_df), load_id)
        new_parts = self.attempts.parts(load_id)
        days = with_adjacent_days(part.partition for part in new_parts)

        # A new attempt affects every window that contains it, and recomputing those needs the slots on both sides.
        overlap_ms = _WINDOW_MS - _SLIDE_MS
        slots_df = (
            self.attempts.read(new_parts).select("device_id", "slot_ms").distinct()
        )
        nearby_slots_df = _explode_slots(slots_df, -overlap_ms, overlap_ms)
        windows_df = _explode_slots(slots_df, -overlap_ms, 0).selectExpr(
            "device_id", "timestamp_millis(slot_ms) AS window_start"
        )
        candidates_df = self._alerts_among(
            self.attempts.read(self.attempts.parts_in(days), matching=nearby_slots_df)
        )
        updated_df = candidates_df.join(windows_df, windows_df.columns, "left_semi")
        self.alerts.rewrite(
            self.alerts.parts_in(days),
            lambda existing_df: existing_df.join(
                windows_df, windows_df.columns, "left_anti"
            ).unionByName(updated_df),
            load_id,
        )
        self.attempts.settle()

    def read(self) -> DataFrame:
        """Return the current alerts."""
        return self.alerts.read()

    def _alerts_among(self, attempts_df: DataFrame) -> DataFrame:
        slot_counts_df = aggregate(
            attempts_df,
            ["device_id", "slot_ms"],
            attempts="count(*)",
            failed="count_if(NOT success)",
        )
        return aggregate(
            _explode_slots(slot_counts_df, _SLIDE_MS - _WINDOW_MS, 0),
            ["device_id", "timestamp_millis(slot_ms) AS window_start"],
            attempt_count="sum(attempts)",
            failed_count="sum(failed)",
        ).filter(
            f"attempt_count >= {self.min_attempts} AND failed_count * 2 > attempt_count"
        )


class OverheatAlertsJob(Job):
    """Opens an alert when a processor reaches `open_celsius` and closes it once it cools to `close_celsius`.

    Alerts are partitioned by close date, with open alerts in the last partition, because a batch cannot
    change alerts that closed before its earliest sample.
    """

    parses_payloads = False

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        open_celsius: float = 80,
        close_celsius: float = 72,
    ):
        if close_celsius >= open_celsius:
            raise ValueError(
                "An alert must close below the temperature at which it opens"
            )
        self.open_celsius = open_celsius
        self.close_celsius = close_celsius
        close_date_partitioning = partition_by_day(
            f"coalesce(unix_millis(closed_ts), {LAST_CALENDAR_MS})"
        )
        self.alerts = Table(
            spark, name, _OVERHEAT_ALERT_SCHEMA, close_date_partitioning
        )
        merge = partial(distinct_samples, keys=COMPONENT_KEY)
        self.samples = KeyedTable(
            spark,
            f"{name}_samples",
            _TEMPERATURE_SAMPLE_SCHEMA,
            partition_by_day("time_ms"),
            merge,
        )

    @property
    def destinations(self) -> Sequence[Sink]:
        return [self.alerts, self.samples]

    def transform(self, *inputs: DataFrame) -> DataFrame:
        (metrics_df,) = inputs
        return filter_numeric_rows(metrics_df, [CORE_CELSIUS]).select(
            *COMPONENT_KEY, "time_ms", "metric_value"
        )

    def write(self, batch_df: DataFrame, load_id: str) -> None:
        self.samples.append(distinct_samples(batch_df, COMPONENT_KEY), load_id)
        new_parts = self.samples.parts(load_id)
        if not new_parts:
            return
        first_day = min(part.partition for part in new_parts)
        candidate_parts = [
            part for part in self.alerts.parts() if part.partition >= first_day
        ]
        stale_df, updated_df = self._revise(
            self.alerts.read(candidate_parts), self.samples.read(new_parts)
        )
        added_df, retracted_df = (
            reliable_checkpoint(df)
            for df in (updated_df.subtract(stale_df), stale_df.subtract(updated_df))
        )
        affected_parts = self.alerts.parts_for(added_df.union(retracted_df))
        self.alerts.rewrite(
            affected_parts,
            lambda df: df.subtract(retracted_df).union(added_df),
            load_id,
        )
        self.samples.settle()

    def read(self) -> DataFrame:
        """Return the current alerts; `closed_ts` is null for open alerts."""
        return self.alerts.read()

    def _revise(
        self, alerts_df: DataFrame, new_samples_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Reprocess each affected series from its earliest new sample, or from the start of any alert open then.

        Returns the stored alerts from that point on and the recomputed alerts that replace them.
        """
        affected_series_df = aggregate(
            new_samples_df, COMPONENT_KEY, resume_ms="min(time_ms)"
        )
        affected_alerts_df = join_lookup(
            alerts_df, affected_series_df, COMPONENT_KEY
        ).filter("closed_ts IS NULL OR unix_millis(closed_ts) >= resume_ms")
        start_times_df = affected_series_df.union(
            affected_alerts_df.selectExpr(*COMPONENT_KEY, "unix_millis(opened_ts)")
        )
        resume_times_df = broadcast_if_small(
            aggregate(start_times_df, COMPONENT_KEY, resume_ms="min(resume_ms)")
        )
        (earliest_ms,) = resume_times_df.selectExpr("min(resume_ms)").first()

        samples_df = self.samples.scan(self.samples.parts_since(earliest_ms))
        replay_df = self.samples.merge(
            join_lookup(samples_df, resume_times_df, COMPONENT_KEY).filter(
                "time_ms >= resume_ms"
            )
        )
        stale_df = join_lookup(alerts_df, resume_times_df, COMPONENT_KEY).filter(
            "unix_millis(opened_ts) >= resume_ms"
        )
        return stale_df.drop("resume_ms"), reliable_checkpoint(
            self._alerts_among(replay_df)
        )

    def _alerts_among(self, samples_df: DataFrame) -> DataFrame:
        """Compute alerts, which stay open while a series' latest hot sample is newer than its latest cool one."""
        flagged_df = with_columns(
            samples_df,
            hot=f"metric_value >= {self.open_celsius}",
            cool=f"metric_value <= {self.close_celsius}",
        )
        running_state_df = scan(
            flagged_df,
            COMPONENT_KEY,
            BY_TIME,
            hot_ms=max_before("CASE WHEN hot THEN time_ms END"),
            cool_ms=max_before("CASE WHEN cool THEN time_ms END"),
        )
        return aggregate(
            running_state_df.filter("hot OR hot_ms > coalesce(cool_ms, 0)"),
            [*COMPONENT_KEY, "cool_ms"],
            opened_ts="timestamp_millis(min(time_ms))",
            closed_ts="timestamp_millis(max(CASE WHEN cool THEN time_ms END))",
            peak_celsius="max(metric_value)",
            sample_count="count_if(NOT cool)",
        ).drop("cool_ms")


def _deduplicate_attempts(reads: DataFrame) -> DataFrame:
    return aggregate(
        reads,
        ["device_id", "slot_ms", "tag_name", "time_ms"],
        success="bool_or(success)",
    )


def _explode_slots(
    df: DataFrame, start_offset_ms: int, end_offset_ms: int
) -> DataFrame:
    """Explode each row into one row per slot in the inclusive offset range, relative to its `slot_ms`."""
    slots_expr = (
        f"sequence(slot_ms + {start_offset_ms}, slot_ms + {end_offset_ms}, {_SLIDE_MS})"
    )
    return df.selectExpr("* EXCEPT (slot_ms)", f"explode({slots_expr}) AS slot_ms")
