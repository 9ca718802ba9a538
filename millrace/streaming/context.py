"""Stream-stream join that enriches each document with a summary of its device's preceding readings."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.times import (
    FIRST_CALENDAR_MS,
    LAST_CALENDAR_MS,
    duration_ms,
    floor_to_interval,
)
from millrace.operators.decoding import filter_accepted
from millrace.operators.documents import IndexMapping, index_documents
from millrace.operators.frames import aggregate, with_columns, union_all
from millrace.operators.joins import join_lookup
from millrace.operators.readings import READING
from millrace.operators.records import validate_records
from millrace.schemas import POSITION_KEY, POSITION_SCHEMA
from millrace.session import reliable_checkpoint
from millrace.storage.folders import Sink
from millrace.storage.keyed_tables import KeyedTable, LatestRecordTable
from millrace.storage.tables import partition_by_day, with_adjacent_days
from millrace.streaming.job import Job

_READING_SCHEMA = (
    f"{POSITION_SCHEMA}, id STRING, slot_ms BIGINT, time_ms BIGINT, success BOOLEAN"
)
_DOCUMENT_KEY = (*POSITION_KEY, "id", "t", "slot_ms")
_CONTEXT_SCHEMA = (
    f"{POSITION_SCHEMA}, id STRING, t TIMESTAMP, slot_ms BIGINT, "
    "reading_count BIGINT, failed_count BIGINT, last_reading_ms BIGINT"
)


class DocumentContextJob(Job):
    """Counts, for each document, the readings of device `id` in the `lookback` window ending at `t`.

    Takes two inputs: documents, then readings. Spark's native stream-stream outer join would need a watermark
    and would pair every document with every nearby reading. Instead, both sides are partitioned by day and
    bucketed into time slots of length `lookback`, and a batch recomputes only the documents in affected slots.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        lookback: timedelta = timedelta(minutes=10),
    ):
        if not timedelta(0) < lookback <= timedelta(days=1):
            raise ValueError("The lookback must be positive and at most one day")
        self.lookback_ms = duration_ms(lookback)
        self.mapping = IndexMapping.load()
        # A document's reading count never decreases, so the highest count identifies its latest summary.
        self.results = LatestRecordTable(
            spark,
            name,
            _CONTEXT_SCHEMA,
            partition_by_day("slot_ms"),
            _DOCUMENT_KEY,
            ["reading_count"],
        )
        self.readings = KeyedTable(
            spark,
            f"{name}_readings",
            _READING_SCHEMA,
            partition_by_day("slot_ms"),
            lambda df: df.distinct(),
        )

    @property
    def destinations(self) -> Sequence[Sink]:
        return [self.results, self.readings]

    def transform(self, *inputs: DataFrame) -> DataFrame:
        documents, readings = inputs
        return with_columns(documents, is_document="true").union(
            with_columns(readings, is_document="false")
        )

    def write(self, batch: DataFrame, load_id: str) -> None:
        """Append the new readings, then upsert summaries for new documents and for stored ones they affect."""
        self.readings.append(
            self._decode_readings(batch.filter("NOT is_document")), load_id
        )
        new_parts = self.readings.parts(load_id)
        stale_documents = self.results.read(
            self.results.parts_in(
                with_adjacent_days(part.partition for part in new_parts)
            ),
            matching=self._with_next_slot(
                self.readings.read(new_parts).select("id", "slot_ms").distinct(), 1
            ),
        )
        new_documents = self._decode_documents(batch.filter("is_document"))
        documents = reliable_checkpoint(
            stale_documents.select(*_DOCUMENT_KEY).unionByName(new_documents)
        )

        days = (
            documents.selectExpr(f"string({self.results.partitioning.expression})")
            .distinct()
            .collect()
        )
        readings = self.readings.read(
            self.readings.parts_in(with_adjacent_days(day for (day,) in days)),
            matching=self._with_next_slot(
                documents.select("id", "slot_ms").distinct(), -1
            ),
        )
        self.results.upsert(self._summarise(documents, readings), load_id)
        self.readings.settle()

    def read(self) -> DataFrame:
        """Return every document processed so far with its current summary."""
        return self.results.read().drop("slot_ms")

    def _decode_readings(self, events: DataFrame) -> DataFrame:
        in_time_range = f"time_ms >= {FIRST_CALENDAR_MS - self.lookback_ms} AND time_ms <= {LAST_CALENDAR_MS}"
        readings = filter_accepted(validate_records(events, READING)).filter(
            f"device_id IS NOT NULL AND {in_time_range}"
        )
        return with_columns(
            readings,
            id="device_id",
            slot_ms=floor_to_interval("time_ms", self.lookback_ms),
        )

    def _decode_documents(self, events: DataFrame) -> DataFrame:
        documents = index_documents(events, self.mapping).dropna(subset=["id", "t"])
        return with_columns(
            documents, slot_ms=floor_to_interval("unix_millis(t)", self.lookback_ms)
        ).select(*_DOCUMENT_KEY)

    def _with_next_slot(self, df: DataFrame, direction: int) -> DataFrame:
        """Emit each row twice: in its own slot and in the next (1) or previous (-1) slot."""
        slots = f"array(slot_ms, slot_ms + {direction * self.lookback_ms})"
        return df.selectExpr("* EXCEPT (slot_ms)", f"explode({slots}) AS slot_ms")

    def _summarise(self, documents: DataFrame, readings: DataFrame) -> DataFrame:
        """Compute lookback counts as the difference of two cumulative sums, avoiding a range join.

        A window partition holds at most one row per millisecond of two slots, regardless of the device's event rate.
        """
        timeline_keys = ["id", "slot_ms", "time_ms"]
        documents = with_columns(documents, time_ms="unix_millis(t)")
        timeline = aggregate(
            union_all(
                [
                    documents.select(*timeline_keys),
                    self._with_next_slot(readings.select(*timeline_keys, "success"), 1),
                ]
            ),
            timeline_keys,
            has_document="bool_or(success IS NULL)",
            reads="count(success)",
            failures="count_if(NOT success)",
        )
        cumulative = "PARTITION BY id, slot_ms ORDER BY time_ms"
        before_lookback = f"{cumulative} RANGE BETWEEN UNBOUNDED PRECEDING AND {self.lookback_ms + 1} PRECEDING"
        summaries = timeline.selectExpr(
            *timeline_keys,
            "has_document",
            f"sum(reads) OVER ({cumulative}) - coalesce(sum(reads) OVER ({before_lookback}), 0) AS reading_count",
            f"sum(failures) OVER ({cumulative}) - coalesce(sum(failures) OVER ({before_lookback}), 0) AS failed_count",
            f"max(CASE WHEN reads > 0 THEN time_ms END) OVER ({cumulative}) AS newest_ms",
        ).filter("has_document")
        summaries = with_columns(
            summaries, last_reading_ms="CASE WHEN reading_count > 0 THEN newest_ms END"
        )
        return join_lookup(documents, summaries, timeline_keys)
