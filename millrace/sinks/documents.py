"""Search index sinks: a Spark table, a remote cluster's bulk endpoint, or bulk requests saved as files."""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from millrace.functions.text import identifier, literal
from millrace.functions.times import utc_date
from millrace.operators.documents import BulkLimits, IndexMapping, with_bulk_lines
from millrace.operators.frames import aggregate, with_columns
from millrace.schemas import POSITION_SCHEMA
from millrace.session import overriding
from millrace.sinks.http import (
    Client,
    Request,
    RequestRejectedError,
    exchange,
    is_retryable_status,
    iter_rows,
)
from millrace.sinks.retry import RetryPolicy
from millrace.storage.folders import Sink, AtomicFolderSink
from millrace.storage.tables import Partitioning, Table

REJECTED_DOCUMENT_SCHEMA = f"{POSITION_SCHEMA}, body_line STRING, reason STRING"


class DocumentIndex(Sink, Protocol):
    """A sink for accepted documents that also supports deleting the index."""

    mapping: IndexMapping

    def delete(self) -> None:
        """Delete the index and its documents if it exists."""


class _BulkTable(Table):
    """A document table that stores one bulk batch per file.

    The `shelf` partition column combines the write date and the bulk capacity, so that limiting the records
    per file also limits the bytes per file.
    """

    def __init__(
        self, spark: SparkSession, name: str, columns: str, limits: BulkLimits
    ):
        self.limits = limits
        self._capacity = limits.capacity("octet_length(source)")
        partition_expr = f"concat(string({utc_date('unix_millis(now())')}), '_', string({self._capacity}))"
        super().__init__(
            spark,
            name,
            columns,
            Partitioning("shelf", "STRING", partition_expr, gather=False),
        )

    def _insert(self, df: DataFrame, load_id: str, gather: bool) -> None:
        """Insert documents, writing a group of large ones separately only if its total exceeds the byte limit."""
        capacity_df = with_columns(df, capacity=self._capacity)
        totals_df = aggregate(
            capacity_df, ["capacity"], size="sum(octet_length(source))"
        )
        oversized_df = totals_df.filter(
            f"capacity < {self.limits.documents} AND size > {self.limits.bytes}"
        )
        write_filters = {
            row.capacity: capacity_df.capacity == row.capacity
            for row in oversized_df.collect()
        }
        write_filters[self.limits.documents] = ~capacity_df.capacity.isin(
            list(write_filters)
        )
        for capacity, condition in write_filters.items():
            with overriding(
                df.sparkSession, {"spark.sql.files.maxRecordsPerFile": capacity}
            ):
                super()._insert(capacity_df.filter(condition), load_id, gather)


class TableIndex:
    """An index backed by a Spark table that holds the raw `source` and the mapping's searchable columns.

    Each data file holds one bulk batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        mapping: IndexMapping,
        limits: BulkLimits = BulkLimits(),
    ):
        self.mapping = mapping
        mapped_cols = [
            f"{identifier(key)} {sql_type}"
            for key, sql_type in mapping.column_types.items()
        ]
        columns = [
            POSITION_SCHEMA,
            "index_name STRING, type_name STRING",
            *mapped_cols,
            "unfit BOOLEAN, source STRING",
        ]
        self.table = _BulkTable(spark, name, ", ".join(columns), limits)

    def create(self) -> None:
        """Create the index with its mapping if it does not exist."""
        self.table.create()

    def delete(self) -> None:
        """Drop the table if it exists."""
        self.table.drop()

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append documents. `df` must include the mapping's columns."""
        name_cols = {
            "index_name": literal(self.mapping.index_name),
            "type_name": literal(self.mapping.type_name),
        }
        self.table.append(with_columns(df, **name_cols), load_id)

    def compact(self) -> None:
        """Compact each job's loads, except its latest, into one per partition. Does not deduplicate documents."""
        self.table.fold()

    def read(self) -> DataFrame:
        """Return the stored documents."""
        return self.table.read()


class BulkFileSink(AtomicFolderSink):
    """A sink that writes one newline-delimited JSON file per bulk request, partitioned by `request_id`.

    Expects the output of `assign_bulks`.
    """

    def _write(self, df: DataFrame, path: str) -> None:
        pairs_df = df.selectExpr(
            "request_id", r"concat(action_line, '\n', body_line) AS pair"
        )
        pairs_df.write.option("maxRecordsPerFile", 0).partitionBy("request_id").text(
            path, compression="none"
        )


class _Document(NamedTuple):
    segment_id: int
    event_offset: int
    action_line: str
    body_line: str
    byte_count: int


@dataclass(frozen=True)
class BulkEndpoint:
    """An executor-side client for a search cluster's `/_bulk` endpoint."""

    client: Client
    limits: BulkLimits = BulkLimits()
    retry: RetryPolicy = RetryPolicy()

    def call(self, request: Request) -> bytes:
        """Send one request, with retries."""
        return self.retry.run(
            lambda: exchange(self.client, request), passing=(OSError,)
        )

    def index_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Index a task's documents and yield those that the cluster permanently rejects."""
        for bulk in self._fill_bulks(map(_Document._make, iter_rows(batches))):
            if rejected := self._index(bulk):
                yield pa.RecordBatch.from_pylist(rejected)

    def _fill_bulks(self, documents: Iterable[_Document]) -> Iterator[list[_Document]]:
        bulk, bulk_bytes = [], 0
        for document in documents:
            if bulk and (
                len(bulk) == self.limits.documents
                or bulk_bytes + document.byte_count > self.limits.bytes
            ):
                yield bulk
                bulk, bulk_bytes = [], 0
            bulk.append(document)
            bulk_bytes += document.byte_count
        if bulk:
            yield bulk

    def _index(self, bulk: list[_Document]) -> list[dict]:
        """Index one bulk batch and return its rejection records.

        Each document succeeds or fails independently, so a retry resends only those with a retryable status.
        """
        pending, rejected = list(bulk), []

        def send_pending() -> None:
            items = json.loads(exchange(self.client, _build_bulk_request(pending)))[
                "items"
            ]
            results = [
                (document, item["index"])
                for document, item in zip(pending, items, strict=True)
            ]
            pending.clear()
            for document, result in results:
                if is_retryable_status(result["status"]):
                    pending.append(document)
                elif "error" in result:
                    rejected.append(_build_rejection_record(document, result["error"]))
            if pending:
                raise ConnectionError(
                    f"The index was too busy for {len(pending)} documents"
                )

        self.retry.run(send_pending, passing=(OSError,))
        return rejected


@dataclass(frozen=True)
class RemoteIndex:
    """An index on a search cluster. Rejected documents go to the dead-letter sink `refusals`.

    Delivery is at least once: replaying a load duplicates its documents unless `position_ids` is enabled.
    """

    endpoint: BulkEndpoint
    mapping: IndexMapping
    refusals: Sink
    position_ids: bool = False

    def create(self) -> None:
        """Create the index with its mapping if it does not exist."""
        body = json.dumps({"mappings": self.mapping.definition}).encode()
        headers = {"Content-Type": "application/json"}
        try:
            self.endpoint.call(
                Request(
                    "PUT", f"/{self.mapping.index_name}", headers=headers, body=body
                )
            )
        except RequestRejectedError as error:
            if "already_exists" not in error.detail:
                raise

    def delete(self) -> None:
        """Delete the index if it exists."""
        try:
            self.endpoint.call(Request("DELETE", f"/{self.mapping.index_name}"))
        except RequestRejectedError as error:
            if error.status != 404:
                raise

    def append(self, df: DataFrame, load_id: str) -> None:
        """Send accepted documents from each task. The dead-letter write is the action that triggers the requests."""
        lines_df = with_bulk_lines(
            df,
            self.mapping.index_name,
            self.mapping.type_name,
            position_ids=self.position_ids,
        )
        rejected_df = lines_df.select(*_Document._fields).mapInArrow(
            self.endpoint.index_all, REJECTED_DOCUMENT_SCHEMA
        )
        self.refusals.create()
        self.refusals.append(rejected_df, load_id)


def _build_bulk_request(documents: list[_Document]) -> Request:
    return Request(
        "POST",
        "/_bulk",
        headers={"Content-Type": "application/x-ndjson"},
        body="".join(
            f"{document.action_line}\n{document.body_line}\n" for document in documents
        ).encode(),
        positions=tuple(
            (document.segment_id, document.event_offset) for document in documents
        ),
    )


def _build_rejection_record(document: _Document, error: object) -> dict:
    return {
        "segment_id": document.segment_id,
        "event_offset": document.event_offset,
        "body_line": document.body_line,
        "reason": json.dumps(error),
    }
