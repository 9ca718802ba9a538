"""Micro-batch job execution and checkpoint recovery."""

import logging
import threading
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import duration_ms
from millrace.operators.decoding import partition_for_decoding
from millrace.session import overriding
from millrace.sources.cuts import CutRange
from millrace.sources.footers import estimate_task_sizes
from millrace.sources.streams import FolderSource, JobInput
from millrace.storage import files
from millrace.storage.folders import Sink
from millrace.storage.tables import BatchRange

_log = logging.getLogger(__name__)

# State never expires here, so keep it on disk in RocksDB rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class RunOptions:
    """Runtime options for a streaming job.

    checkpoint: checkpoint directory on shared storage. Reusing the directory resumes the same job.
    interval: trigger interval at which new input is written and checkpointed.
    catch_up: process the available input and stop, even if an end cut has not been reached.
    rebalance: repartition events before parsing, which helps when there are fewer files than cores.
    max_batch_bytes: maximum input per micro-batch, which also bounds reprocessing after a failure.
    shuffle_partitions: overrides the session setting. A stateful job keeps the value from its first launch.
    name: the Spark streaming query name.
    max_task_bytes: maximum uncompressed event bytes decoded per task. Larger batches get more tasks.
    """

    checkpoint: str
    interval: timedelta = timedelta(seconds=10)
    catch_up: bool = False
    rebalance: bool = False
    max_batch_bytes: int = 256 * 1024**3
    shuffle_partitions: int | None = None
    name: str | None = None
    max_task_bytes: int = 32 * 1024**2


class Job(ABC):
    """A streaming job that writes each micro-batch to its sinks under a single load id.

    Spark commits a batch only after `write` returns, and replays an uncommitted batch with the same load
    id. Sinks that are idempotent per load id therefore get exactly-once delivery.
    """

    # Whether per-row processing is expensive enough to justify a shuffle for more parallelism.
    parses_payloads = True

    @property
    @abstractmethod
    def destinations(self) -> Sequence[Sink]:
        """The sinks to create before the first batch."""

    @abstractmethod
    def write(self, batch: DataFrame, load_id: str) -> None:
        """Write one micro-batch."""

    def transform(self, *inputs: DataFrame) -> DataFrame:
        """Build the streaming plan upstream of `write`. Override to union inputs or add stateful operators.

        Only filters and projections applied here are pushed down to the scan.
        """
        (df,) = inputs
        return df

    def on_first_launch(self) -> None:
        """Called before anything is written, and never on a restart."""

    def on_finish(self) -> None:
        """Called when `run` completes successfully."""

    def start(self, *sources: JobInput, options: RunOptions) -> StreamingQuery:
        """Launch or resume the job in the background.

        With an end cut, the job runs until every segment has reached that cut or the stream is closed, then
        processes the remaining input and stops automatically.
        """
        return self._launch(sources, options)[0]

    def run(self, *sources: JobInput, options: RunOptions) -> list[int]:
        """Run the job until it completes, fails or is interrupted. Checkpointed progress is always preserved.

        Returns the segments, if any, that had not reached the end cut.
        """
        query, end_monitor = self._launch(sources, options)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if end_monitor.failure:
            raise end_monitor.failure
        self.on_finish()
        if end_monitor.unreached:
            _log.warning(
                "The job has ended before segments %s reached the end cut",
                end_monitor.unreached,
            )
        return end_monitor.unreached

    def _launch(
        self, sources: Sequence[JobInput], options: RunOptions
    ) -> tuple[StreamingQuery, "_Ending"]:
        inputs = [source.open(options.max_batch_bytes) for source in sources]
        spark = inputs[0].sparkSession
        job_id, ranges = self._launch_record(spark, sources, options.checkpoint)
        for destination in self.destinations:
            destination.create()

        inputs = [cut_range.select(df) for df, cut_range in zip(inputs, ranges)]
        # Pass-through events are repartitioned in `write_batch`, once the batch size is known.
        is_passthrough = type(self).transform is Job.transform and _has_binary_payload(
            inputs[0]
        )
        if options.rebalance and self.parses_payloads and not is_passthrough:
            inputs = [
                df.repartition(spark.sparkContext.defaultParallelism) for df in inputs
            ]
        # Parquet footer statistics are accurate only if the batch contains every row of its files.
        reads_whole_files = (
            is_passthrough
            and isinstance(sources[0], FolderSource)
            and ranges[0] == CutRange()
        )

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            if self.parses_payloads and _has_binary_payload(batch):
                task_sizes = (
                    estimate_task_sizes(batch, "payload") if reads_whole_files else None
                )
                batch = partition_for_decoding(
                    batch,
                    options.max_task_bytes,
                    options.rebalance and is_passthrough,
                    task_sizes,
                )
            self.write(batch, BatchRange(job_id, batch_id, batch_id).load_id)

        writer = (
            self.transform(*inputs)
            .writeStream.option("checkpointLocation", f"{options.checkpoint}/progress")
            .foreachBatch(write_batch)
        )
        end_monitor = _Ending(sources, ranges)
        available_now = end_monitor.has_come() or options.catch_up
        interval = f"{duration_ms(options.interval)} milliseconds"
        writer = (
            writer.trigger(availableNow=True)
            if available_now
            else writer.trigger(processingTime=interval)
        )
        # A query copies the session config at startup, so a temporary override is enough.
        with overriding(spark, _build_query_settings(spark, options)):
            query = writer.start(queryName=options.name)
        if end_monitor.is_fixed and not available_now:
            threading.Thread(
                target=end_monitor.stop_when_due,
                args=(query, options.interval),
                daemon=True,
            ).start()
        return query, end_monitor

    def _launch_record(
        self, spark: SparkSession, sources: Sequence[JobInput], checkpoint: str
    ) -> tuple[str, list[CutRange]]:
        """Load the job id and cut ranges, or create and save them on first launch.

        Resolving the stream tail again on a restart would skip events that arrived during the downtime.
        """
        path = f"{checkpoint}/launch.json"
        if files.exists(spark, path):
            record = files.load_json(spark, path)
            return record["job_id"], [
                CutRange.from_json(range_json) for range_json in record["ranges"]
            ]
        job_id = f"job-{uuid.uuid4().hex[:12]}"
        ranges = [source.resolve_range() for source in sources]
        self.on_first_launch()
        files.save_json(
            spark,
            path,
            {"job_id": job_id, "ranges": [cut_range.to_json() for cut_range in ranges]},
        )
        return job_id, ranges


class _Ending:
    """Monitors whether a job's input streams have reached their end cuts."""

    def __init__(self, sources: Sequence[JobInput], ranges: Sequence[CutRange]):
        self.is_fixed = all(cut_range.end is not None for cut_range in ranges)
        self.failure: Exception | None = None
        self._awaited = [
            (source.folder, cut_range.end)
            for source, cut_range in zip(sources, ranges)
            if cut_range.end is not None
        ]

    @property
    def unreached(self) -> list[int]:
        """The segments that had not reached their end cut as of the last poll."""
        return sorted(segment for _, cut in self._awaited for segment in cut.offsets)

    def has_come(self) -> bool:
        """Return whether every input is bounded and has either reached its end cut or been closed.

        Check for closed streams first so that no final events are missed.
        """
        closed = [stream.is_closed() for stream, _ in self._awaited]
        self._awaited = [
            (stream, stream.short_of(cut)) for stream, cut in self._awaited
        ]
        return self.is_fixed and all(
            is_closed or not cut.offsets
            for is_closed, (_, cut) in zip(closed, self._awaited)
        )

    def stop_when_due(self, query: StreamingQuery, poll_interval: timedelta) -> None:
        """Poll until the inputs are complete, then drain and stop the query."""
        try:
            while query.isActive and not self.has_come():
                time.sleep(poll_interval.total_seconds())
            # Wait twice: the first call may return after a source poll that began before the last events arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        except Exception as error:
            _log.error("The job is stopped before its end cut: %s", error)
            self.failure = error
        query.stop()


def _has_binary_payload(df: DataFrame) -> bool:
    return ("payload", "binary") in df.dtypes


def _build_query_settings(spark: SparkSession, options: RunOptions) -> dict[str, str]:
    settings = {
        key: value
        for key, value in _STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    if options.shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.shuffle_partitions)
    return settings
