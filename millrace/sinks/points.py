"""Sinks that write points as gzipped line protocol to files or to a store's write endpoint."""

import gzip
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from millrace.operators.points import with_line_protocol
from millrace.schemas import DELIVERED_POINT_SCHEMA, POSITION_KEY
from millrace.sinks.http import (
    Client,
    Credentials,
    HttpClient,
    Request,
    RequestRejectedError,
    exchange,
    iter_rows,
)
from millrace.sinks.retry import RetryPolicy
from millrace.storage.folders import Sink, AtomicFolderSink, ParquetFolder

DEFAULT_BATCH_SIZE = 5000

POINT_SINKS = ("lines", "http", "parquet")

REJECTED_REQUEST_SCHEMA = "lines STRING, reason STRING"

_BAD_CONTENT_STATUSES = (400, 422)


class LineFileSink(AtomicFolderSink):
    """A sink that writes gzipped text files of at most `batch_size` lines each, ready for bulk import."""

    def __init__(
        self, spark: SparkSession, path: str, batch_size: int = DEFAULT_BATCH_SIZE
    ):
        super().__init__(spark, path)
        self.batch_size = batch_size

    def read(self) -> DataFrame:
        """Return all written lines in a `line_text` column."""
        return self.spark.read.text(
            self.path, lineSep="\n", recursiveFileLookup=True
        ).toDF("line_text")

    def _write(self, df: DataFrame, path: str) -> None:
        lines_df = df if "line_text" in df.columns else with_line_protocol(df)
        lines_df.select("line_text").write.option(
            "maxRecordsPerFile", self.batch_size
        ).text(path, compression="gzip")


@dataclass(frozen=True)
class RemotePointStore:
    """A sink for a store's `/write` endpoint.

    Delivery is at least once: failed requests are retried, and the load fails once retries are exhausted,
    so the job commits no progress. The store merges duplicate points, which makes retries idempotent.

    The store can also reject individual points, such as one with the wrong field type, while accepting the rest.
    Such a request would block the job indefinitely, so it goes to the dead-letter sink `refusals`, if provided.
    """

    client: Client
    database: str
    batch_size: int = DEFAULT_BATCH_SIZE
    retry: RetryPolicy = RetryPolicy()
    refusals: Sink | None = None

    def create(self) -> None:
        """Create the dead-letter sink, if any. An administrator must create the database and its retention policy."""
        if self.refusals:
            self.refusals.create()

    def append(self, df: DataFrame, load_id: str) -> None:
        """Send deliverable points from each task. Writing the rejections is the action that triggers the requests."""
        # Drop the dead-letter sink from the copy sent to executors, because it references the SparkSession.
        send_all = partial(
            replace(self, refusals=None).send_all, strict=self.refusals is None
        )
        rejected_df = (
            with_line_protocol(df)
            .select(*POSITION_KEY, "line_text")
            .mapInArrow(send_all, REJECTED_REQUEST_SCHEMA)
        )
        if self.refusals:
            self.refusals.append(rejected_df, load_id)
        else:
            rejected_df.write.format("noop").mode("append").save()

    def send_all(
        self, batches: Iterator[pa.RecordBatch], strict: bool = True
    ) -> Iterator[pa.RecordBatch]:
        """Send one task's (segment, offset, line) rows in batches.

        Requests rejected for invalid content raise an error if `strict` is set and are yielded otherwise.
        """
        rows = iter_rows(batches)
        while points := list(islice(rows, self.batch_size)):
            lines = "".join(f"{line}\n" for _, _, line in points)
            request = Request(
                "POST",
                "/write",
                params={"db": self.database, "precision": "ms"},
                headers={
                    "Content-Type": "text/plain; charset=utf-8",
                    "Content-Encoding": "gzip",
                },
                body=gzip.compress(lines.encode(), compresslevel=3),
                positions=tuple((segment, offset) for segment, offset, _ in points),
            )
            try:
                self.retry.run(
                    partial(exchange, self.client, request), passing=(OSError,)
                )
            except RequestRejectedError as error:
                if strict or error.status not in _BAD_CONTENT_STATUSES:
                    raise
                yield pa.record_batch({"lines": [lines], "reason": [error.detail]})


def create_point_sink(
    spark: SparkSession,
    sink_type: str,
    target: str,
    *,
    batch_size: int = DEFAULT_BATCH_SIZE,
    database: str | None = None,
    credentials: Credentials | None = None,
    refusals: Sink | None = None,
) -> Sink:
    """Create a sink of one of the `POINT_SINKS` types. `target` is its output directory or URL."""
    if batch_size < 1:
        raise ValueError("The batch size must be at least 1")
    if sink_type == "lines":
        return LineFileSink(spark, target, batch_size)
    if sink_type == "parquet":
        return ParquetFolder(spark, target, DELIVERED_POINT_SCHEMA)
    if sink_type != "http":
        raise ValueError(
            f"Unsupported point sink {sink_type!r}; use one of {', '.join(POINT_SINKS)}"
        )
    if database is None:
        raise ValueError("The http sink needs a database name")
    return RemotePointStore(
        HttpClient(target, credentials), database, batch_size, refusals=refusals
    )
