"""Ingestion jobs that decode a stream, write valid records to sinks and quarantine invalid ones."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from millrace.operators.decoding import filter_accepted, decode_text, filter_rejected
from millrace.operators.documents import validate_documents
from millrace.operators.frames import with_columns, persisted
from millrace.operators.metrics import to_metric_rows, with_racks
from millrace.operators.points import validate_events, validate_points
from millrace.operators.readings import check_reading_rows
from millrace.operators.records import fail_on_rejects
from millrace.operators.reports import DEFAULT_VENDOR, validate_samples
from millrace.sinks.documents import DocumentIndex
from millrace.sinks.retry import RetryPolicy
from millrace.storage.folders import Sink, ParquetFolder
from millrace.streaming.job import Job


@dataclass
class PointsJob(Job):
    """Converts schemaless events to time-series points.

    By convention, `measurement` is the scope-qualified stream name. `tap` receives the text of every event,
    including malformed ones.
    """

    measurement: str
    sinks: Sequence[Sink]
    quarantine: Sink
    tap: Sink | None = None

    @property
    def destinations(self) -> Sequence[Sink]:
        return [*self.sinks, self.quarantine, *([self.tap] if self.tap else [])]

    def write(self, batch: DataFrame, load_id: str) -> None:
        if self.tap:
            self.tap.append(decode_text(batch), load_id)
        write_to_sinks(
            validate_points(batch, self.measurement),
            self.sinks,
            self.quarantine,
            load_id,
        )


@dataclass
class PointArchiveJob(Job):
    """Archives all points to a table, even those a point store would reject; only non-JSON events are quarantined.

    Intended for scheduled incremental runs; each row records the `run_number` that wrote it.
    """

    measurement: str
    table: Sink
    quarantine: Sink
    run_number: int = 1

    @property
    def destinations(self) -> Sequence[Sink]:
        return [self.table, self.quarantine]

    def write(self, batch: DataFrame, load_id: str) -> None:
        validated = with_columns(
            validate_events(batch, self.measurement), run_number=str(self.run_number)
        )
        write_to_sinks(validated, [self.table], self.quarantine, load_id)


@dataclass
class ReadingsJob(Job):
    """Loads device readings into a relational table.

    Without a `quarantine`, the job fails on an invalid event and writes nothing from that batch.
    `exact` preserves fractions and milliseconds. Failed table writes are retried according to `retry`.
    """

    table: Sink
    quarantine: Sink | None = None
    exact: bool = False
    retry: RetryPolicy = RetryPolicy()

    @property
    def destinations(self) -> Sequence[Sink]:
        return [self.table, *([self.quarantine] if self.quarantine else [])]

    def write(self, batch: DataFrame, load_id: str) -> None:
        with persisted(check_reading_rows(batch, exact=self.exact)) as validated:
            if not self.quarantine:
                fail_on_rejects(validated).count()
            self.retry.run(
                lambda: self.table.append(filter_accepted(validated), load_id),
                passing=(Exception,),
            )
            if self.quarantine:
                self.quarantine.append(
                    filter_rejected(validated).hint("rebalance"), load_id
                )


@dataclass
class DocumentsJob(Job):
    """Loads JSON documents, unchanged, into a search index.

    `delete_index` clears the index on the job's first launch, never on a restart. If `create_index` is false,
    the index must already exist.
    """

    index: DocumentIndex
    quarantine: Sink
    delete_index: bool = False
    create_index: bool = True

    def __post_init__(self):
        if self.delete_index and not self.create_index:
            raise ValueError("A job that deletes the index must also create it")

    @property
    def destinations(self) -> Sequence[Sink]:
        return [self.index, self.quarantine] if self.create_index else [self.quarantine]

    def on_first_launch(self) -> None:
        if self.delete_index:
            self.index.delete()

    def write(self, batch: DataFrame, load_id: str) -> None:
        write_to_sinks(
            validate_documents(batch, self.index.mapping),
            [self.index],
            self.quarantine,
            load_id,
        )


@dataclass
class ReportsJob(Job):
    """Flattens nested hardware reports into the metric table.

    `host_racks` is reloaded for every batch, so changes to the lookup table take effect without a restart.
    """

    table: Sink
    quarantine: Sink
    host_racks: ParquetFolder | None = None
    vendor: str = DEFAULT_VENDOR

    @property
    def destinations(self) -> Sequence[Sink]:
        return [self.table, self.quarantine]

    def write(self, batch: DataFrame, load_id: str) -> None:
        host_racks = self.host_racks.read() if self.host_racks else None
        samples = validate_samples(batch, self.vendor).drop(
            "report_name", "context_label", "non_numeric_value"
        )
        with persisted(samples) as validated:
            self.quarantine.append(
                validated.filter("reason IS NOT NULL").hint("rebalance"), load_id
            )
            self.table.append(
                to_metric_rows(with_racks(filter_accepted(validated), host_racks)),
                load_id,
            )


@dataclass
class CopyJob(Job):
    """Copies events byte for byte to another stream or any other sink that accepts raw events."""

    target: Sink

    parses_payloads = False

    @property
    def destinations(self) -> Sequence[Sink]:
        return [self.target]

    def write(self, batch: DataFrame, load_id: str) -> None:
        self.target.append(batch, load_id)


@dataclass
class DeduplicateEventsJob(CopyJob):
    """Copies one event per distinct non-null payload, with no time limit on deduplication.

    The state store holds digests, not payloads. Spark does not deduplicate map-side, so to limit skew a first
    pass salts the key into `lanes` buckets; at most that many copies of a payload then reach a single task.
    """

    lanes: int = 256

    def transform(self, *inputs: DataFrame) -> DataFrame:
        (events,) = inputs
        salted = with_columns(
            events.filter("payload IS NOT NULL"),
            digest="unhex(sha2(payload, 256))",
            lane=f"pmod(xxhash64(segment_id, event_offset), {self.lanes})",
        )
        return (
            salted.dropDuplicates(["digest", "lane"])
            .dropDuplicates(["digest"])
            .drop("digest", "lane")
        )

    def write(self, batch: DataFrame, load_id: str) -> None:
        # Materialize the batch to update the state store; a target that already has this load would not evaluate it.
        with persisted(batch):
            batch.count()
            super().write(batch, load_id)


@dataclass
class FanOutJob(Job):
    """Runs several stateless jobs on a single read of a stream, with a shared checkpoint."""

    jobs: Sequence[Job]

    def __post_init__(self):
        if any(type(job).transform is not Job.transform for job in self.jobs):
            raise ValueError(
                "A job with a streaming plan of its own cannot share a record of progress"
            )

    @property
    def destinations(self) -> Sequence[Sink]:
        return [destination for job in self.jobs for destination in job.destinations]

    def on_first_launch(self) -> None:
        for job in self.jobs:
            job.on_first_launch()

    def on_finish(self) -> None:
        for job in self.jobs:
            job.on_finish()

    def write(self, batch: DataFrame, load_id: str) -> None:
        with persisted(batch):
            for job in self.jobs:
                job.write(batch, load_id)


def write_to_sinks(
    validated: DataFrame, sinks: Sequence[Sink], quarantine: Sink, load_id: str
) -> None:
    """Write accepted rows to every sink and rejected rows to `quarantine`.

    The batch is persisted so it is decoded only once. Rejected rows are rebalanced to avoid small files.
    """
    with persisted(validated):
        for sink in sinks:
            sink.append(filter_accepted(validated), load_id)
        quarantine.append(filter_rejected(validated).hint("rebalance"), load_id)
