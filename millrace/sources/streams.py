"""Event streams: append-only logs of payloads, stored as Parquet files that producers add to a directory.

A job's input can be an event stream, any other append-only directory, or any streaming DataFrame.
"""

import logging
import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.text import identifier
from millrace.operators.frames import aggregate
from millrace.schemas import EVENT_SCHEMA
from millrace.sources.cuts import CutRange, StreamCut
from millrace.storage import files
from millrace.storage.folders import ParquetFolder

_log = logging.getLogger(__name__)

# Spark skips names that begin with an underscore.
_CLOSED_MARKER = "_closed"

_STREAM_NAME_PATTERN = re.compile(r"(?:[^\W_][\w.-]*/)?[^\W_][\w.-]*")


class EventStream(ParquetFolder):
    """A stream with producer-assigned positions, whose offsets increase within each segment."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, EVENT_SCHEMA)

    @classmethod
    def named(cls, spark: SparkSession, root: str, name: str) -> "EventStream":
        """Return the stream `name` or `scope/name` under the `root` directory."""
        if not _STREAM_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"A stream is named 'name' or 'scope/name', not {name!r}")
        return cls(spark, f"{root.rstrip('/')}/{name}")

    def tail(self) -> StreamCut:
        """Return the cut just after the latest event in each segment. Reads only the two position columns."""
        return StreamCut.from_rows(
            aggregate(self.read(), ["segment_id"], cut_offset="max(event_offset) + 1")
        )

    def short_of(self, cut: StreamCut) -> StreamCut:
        """Return `cut` restricted to the segments that have no event at or after `offset - 1` yet."""
        if not cut.offsets:
            return cut
        inclusive_cut = StreamCut(
            {segment: offset - 1 for segment, offset in cut.offsets.items()}
        )
        events_df = self.read()
        reached_df = events_df.filter(
            events_df.segment_id.isin(list(cut.offsets))
        ).filter(inclusive_cut.is_beyond())
        reached_ids = {
            segment
            for (segment,) in reached_df.select("segment_id").distinct().collect()
        }
        return StreamCut(
            {
                segment: offset
                for segment, offset in cut.offsets.items()
                if segment not in reached_ids
            }
        )

    def close(self) -> None:
        """Mark the stream as complete so that jobs stop waiting for an end cut."""
        files.ensure_directory(self.spark, f"{self.path}/{_CLOSED_MARKER}")

    def is_closed(self) -> bool:
        """Return whether any process has called `close`."""
        return files.exists(self.spark, f"{self.path}/{_CLOSED_MARKER}")


class JobInput(ABC):
    """Base class for sources that a job can read."""

    @abstractmethod
    def open(self, max_batch_bytes: int) -> DataFrame:
        """Return the entire input as a streaming DataFrame."""

    def resolve_range(self) -> CutRange:
        """Return the range that a job launched now would read."""
        return CutRange()


@dataclass(frozen=True)
class DataFrameSource(JobInput):
    """A source backed by a streaming DataFrame, with text or binary events in the column named by `payload`.

    The caller's source controls the starting position and batch size. The `segment_id`, `event_offset` and
    `ingest_ts` columns are used if present; otherwise positions are null and `ingest_ts` is the batch timestamp.
    """

    rows: DataFrame
    payload: str = "value"

    def open(self, max_batch_bytes: int) -> DataFrame:
        defaults = {
            "segment_id": "bigint(NULL)",
            "event_offset": "bigint(NULL)",
            "ingest_ts": "current_timestamp()",
        }
        envelope = (
            f"coalesce({name}, {sql})" if name in self.rows.columns else sql
            for name, sql in defaults.items()
        )
        return self.rows.selectExpr(
            *envelope, f"binary({identifier(self.payload)})"
        ).toDF(*defaults, "payload")


@dataclass(frozen=True)
class FolderSource(JobInput):
    """A source that streams an append-only directory from the beginning, creating it if it is missing."""

    folder: ParquetFolder

    def open(self, max_batch_bytes: int) -> DataFrame:
        self.folder.create()
        return self.folder.read_stream(max_batch_bytes)


@dataclass(frozen=True)
class EventStreamSource(FolderSource):
    """A source that reads a range of an event stream.

    By default the job skips existing events and runs indefinitely. `start_at_tail` and `end_at_tail` override
    the corresponding cuts, so a backfill needs `start_at_tail=False`.
    """

    folder: EventStream
    start_cut: StreamCut | None = None
    end_cut: StreamCut | None = None
    start_at_tail: bool = True
    end_at_tail: bool = False

    def resolve_range(self) -> CutRange:
        if self.start_at_tail and self.start_cut is not None:
            _log.warning("The start cut is ignored, because the job starts at the tail")
        if self.end_at_tail and self.end_cut is not None:
            _log.warning("The end cut is ignored, because the job ends at the tail")
        tail = self.folder.tail() if self.start_at_tail or self.end_at_tail else None
        return CutRange(
            tail if self.start_at_tail else self.start_cut,
            tail if self.end_at_tail else self.end_cut,
        )
