"""A point store backed by a Spark table, with field-level upserts and time-based retention."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.times import duration_ms, epoch_ms
from millrace.operators.points import FIELD_SORT_KEY, explode_fields
from millrace.schemas import POSITION_SCHEMA, WRITE_ORDER
from millrace.storage.keyed_tables import LatestRecordTable
from millrace.storage.tables import MAX_LOADS, partition_by_day, get_day_partition

DEFAULT_RETENTION = timedelta(days=2)

_CUTOFF_PROPERTY = "millrace.cutoff_ms"

STORED_VALUE_SCHEMA = (
    "series STRING, time_ms BIGINT, field_key STRING, num_value DOUBLE, bool_value BOOLEAN, "
    f"ingest_ts TIMESTAMP, {POSITION_SCHEMA}"
)


class PointStore:
    """Stores the latest write for each series, time and field, partitioned by event date."""

    def __init__(self, spark: SparkSession, name: str, max_loads: int = MAX_LOADS):
        self.table = LatestRecordTable(
            spark,
            name,
            STORED_VALUE_SCHEMA,
            partition_by_day("time_ms"),
            FIELD_SORT_KEY,
            WRITE_ORDER,
            max_loads,
        )

    def create(self) -> None:
        """Create the table if it does not exist."""
        self.table.create()

    def append(self, df: DataFrame, load_id: str) -> None:
        """Upsert valid points. Fields omitted from a write keep their existing values."""
        self.table.upsert(explode_fields(df), load_id)

    def read(self) -> DataFrame:
        """Return unexpired values, each with the position of its source event."""
        cutoff_ms = self.cutoff_ms()
        df = self.table.read()
        return df if cutoff_ms is None else df.filter(f"time_ms >= {cutoff_ms}")

    def cutoff_ms(self) -> int | None:
        """Return the time before which points are hidden, or None if no cutoff is set."""
        value = self.table.get_property(_CUTOFF_PROPERTY)
        return None if value is None else int(value)

    def hide_before(self, cutoff_ms: int) -> None:
        """Immediately hide points before `cutoff_ms` from `read` and the view, without modifying data files."""
        self.table.show_only(f"time_ms >= {cutoff_ms}")
        self.table.set_property(_CUTOFF_PROPERTY, str(cutoff_ms))

    def apply_retention(
        self, now: datetime, duration: timedelta = DEFAULT_RETENTION
    ) -> None:
        """Delete points that are more than `duration` older than `now`."""
        self.expire_before(epoch_ms(now) - duration_ms(duration))

    def expire_before(self, cutoff_ms: int) -> None:
        """Drop earlier partitions without scanning them, and rewrite the cutoff day if it has expired points."""
        cutoff_day = get_day_partition(cutoff_ms)
        parts = self.table.parts()
        self.table.drop_parts([part for part in parts if part.partition < cutoff_day])
        boundary_parts = [part for part in parts if part.partition == cutoff_day]
        if (
            boundary_parts
            and not self.table.scan(boundary_parts)
            .filter(f"time_ms < {cutoff_ms}")
            .isEmpty()
        ):
            self.table.rewrite(
                boundary_parts, lambda df: df.filter(f"time_ms >= {cutoff_ms}")
            )
