"""A reading store that uses upserts to deduplicate resends, corrections and overlapping backfills."""

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.decoding import filter_accepted, filter_rejected
from millrace.operators.frames import persisted
from millrace.operators.readings import check_keyed_readings
from millrace.schemas import POSITION_SCHEMA, WRITE_ORDER
from millrace.storage.folders import Sink
from millrace.storage.keyed_tables import LatestRecordTable
from millrace.storage.tables import MAX_LOADS, partition_by_day

_KEY = ("time_ms", "device_id", "tag_name")
_STORED_READING_SCHEMA = (
    "device_id STRING, tag_name STRING, time_ms BIGINT, device_name STRING, exact_value DOUBLE, "
    f"success BOOLEAN, ingest_ts TIMESTAMP, {POSITION_SCHEMA}"
)


class ReadingStore:
    """Stores the most recently ingested reading for each device, tag and millisecond.

    Each row records its source event, so loads are idempotent and can run in any order.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        quarantine: Sink,
        max_loads: int = MAX_LOADS,
    ):
        self.table = LatestRecordTable(
            spark,
            name,
            _STORED_READING_SCHEMA,
            partition_by_day("time_ms"),
            _KEY,
            WRITE_ORDER,
            max_loads,
        )
        self.quarantine = quarantine

    def create(self) -> None:
        """Create the table and the quarantine if they do not exist."""
        self.table.create()
        self.quarantine.create()

    def append(self, df: DataFrame, load_id: str) -> None:
        """Upsert raw reading events, quarantining those that are invalid or have no key."""
        with persisted(check_keyed_readings(df)) as validated_df:
            self.table.upsert(filter_accepted(validated_df), load_id)
            self.quarantine.append(
                filter_rejected(validated_df).hint("rebalance"), load_id
            )

    def read(self) -> DataFrame:
        """Return the current readings."""
        return self.table.read()
