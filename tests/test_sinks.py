"""Test the point store, search index and database sinks. No test connects to an external service."""

import gzip
import io
import json
import pickle
import sys
import urllib.error
import urllib.request
import urllib.response
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark import cloudpickle

from millrace.operators.documents import (
    BulkLimits,
    IndexMapping,
    assign_bulks,
    index_documents,
    with_bulk_lines,
)
from millrace.operators.frames import aggregate, persisted
from millrace.operators.points import to_deliverable_points
from millrace.sinks.documents import BulkFileSink, TableIndex
from millrace.sinks.http import (
    Credentials,
    HttpClient,
    Request,
    RequestRejectedError,
    Response,
    exchange,
)
from millrace.sinks.points import (
    REJECTED_REQUEST_SCHEMA,
    RemotePointStore,
    create_point_sink,
)
from millrace.storage.folders import ParquetFolder
from millrace.storage.tables import BatchRange
from tests.support import column, events, collect_tuples

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Dummy credentials for tests only.
CREDENTIALS = Credentials("nobody", "not-a-secret")


@dataclass
class ScriptedClient:
    """Fake HTTP client that records requests to disk and replays scripted responses and errors, then succeeds."""

    folder: Path
    script: tuple = ()

    def send(self, request: Request) -> Response:
        index = len(list(self.folder.glob("*.request")))
        (self.folder / f"{index:03}.request").write_bytes(pickle.dumps(vars(request)))
        response = (
            self.script[index]
            if index < len(self.script)
            else make_bulk_response(*[201] * len(request.positions))
        )
        if isinstance(response, Exception):
            raise response
        return response

    def requests(self) -> list[Request]:
        return [
            Request(**pickle.loads(file.read_bytes()))
            for file in sorted(self.folder.glob("*.request"))
        ]


def make_bulk_response(*statuses: int) -> Response:
    outcomes = [
        {"status": status, **({"error": "no"} if status >= 400 else {})}
        for status in statuses
    ]
    return Response(
        200,
        json.dumps({"items": [{"index": outcome} for outcome in outcomes]}).encode(),
    )


@pytest.fixture(scope="module")
def points(spark):
    return to_deliverable_points(
        events(spark, [json.dumps({"t": time_ms, "v": 1}) for time_ms in range(5)]), "m"
    )


def make_documents(spark, sizes):
    return index_documents(
        events(spark, ['{\n"pad":"%s"}' % ("é" * size) for size in sizes]),
        IndexMapping.load(),
    )


def test_line_sink_writes_gzipped_batches(spark, points, tmp_path):
    create_point_sink(spark, "lines", str(tmp_path), batch_size=2).append(
        points, "load"
    )
    batches = [
        gzip.decompress(file.read_bytes()).decode()
        for file in sorted(tmp_path.rglob("*.gz"))
    ]
    assert batches == [
        "m v=1.0 0\nm v=1.0 1\n",
        "m v=1.0 2\nm v=1.0 3\n",
        "m v=1.0 4\n",
    ]


def test_unsupported_point_sink_raises_value_error(spark):
    with pytest.raises(ValueError, match="Unsupported point sink 'index'"):
        create_point_sink(spark, "index", "anywhere")


def test_rejected_request_is_written_to_dead_letter_folder(spark, points, tmp_path):
    client = ScriptedClient(tmp_path, (Response(204), Response(400, b"partial write")))
    dead_letter_folder = ParquetFolder(
        spark, f"{tmp_path}/refused", REJECTED_REQUEST_SCHEMA
    )
    RemotePointStore(client, "plant", batch_size=2, refusals=dead_letter_folder).append(
        points, "load"
    )
    assert len(client.requests()) == 3
    assert collect_tuples(dead_letter_folder.read()) == [
        ("m v=1.0 2\nm v=1.0 3\n", "partial write")
    ]


@pytest.mark.parametrize(
    ("status", "error_type"),
    [(400, RequestRejectedError), (429, OSError), (503, OSError)],
)
def test_distinguishes_rejected_requests_from_transient_errors(
    monkeypatch, status, error_type
):
    def raise_http_error(request, timeout):
        raise urllib.error.HTTPError(request.full_url, status, "", {}, io.BytesIO())

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    with pytest.raises(error_type):
        exchange(HttpClient("http://store.invalid"), Request("GET", "/"))


def test_bulk_file_sink_writes_one_file_per_request_within_limits(spark, tmp_path):
    sizes = [1] * 100 + [200] * 10 + [5000] + [1, 300] * 20
    bulk_df = assign_bulks(
        with_bulk_lines(make_documents(spark, sizes), "stream", "event"),
        BulkLimits(32, 3200),
    )
    BulkFileSink(spark, str(tmp_path)).append(bulk_df, "load")
    bodies = [file.read_bytes() for file in tmp_path.rglob("*.txt")]
    assert len(bodies) == len(set(column(bulk_df, "request_id")))
    assert sum(body.count(b"\n") for body in bodies) == 2 * len(sizes)
    for body in bodies:
        *lines, trailing_bytes = body.split(b"\n")
        assert trailing_bytes == b"" and set(lines[::2]) == {
            b'{"index":{"_index":"stream","_type":"event"}}'
        }
        assert len(lines) <= 2 * 32 and (len(body) <= 3200 or len(lines) == 2)


def test_table_index_writes_one_file_per_bulk_batch(spark, table_name):
    index = TableIndex(spark, table_name, IndexMapping.load(), BulkLimits(documents=4))
    index.create()
    index.append(make_documents(spark, [1] * 10), "load")
    assert column(
        spark.table(table_name).groupBy("_metadata.file_path").count(), "count"
    ) == [2, 4, 4]


def test_index_compaction_preserves_documents_and_respects_bulk_limits(
    spark, table_name
):
    index = TableIndex(
        spark, table_name, IndexMapping.load(), BulkLimits(documents=32, bytes=3200)
    )
    index.create()
    with persisted(make_documents(spark, [1] * 20 + [700] * 2)) as documents_df:
        for batch_id in range(4):
            index.append(documents_df, BatchRange("job", batch_id, batch_id).load_id)
    index.compact()
    stored_df = index.table.scan()
    file_stats = collect_tuples(
        aggregate(
            stored_df,
            ["_metadata.file_path"],
            n="count(*)",
            size="sum(octet_length(source))",
        )
    )
    assert (
        sum(count for _, count, _ in file_stats) == 88
        and len({part.load_id for part in index.table.parts()}) == 2
    )
    assert all(count <= 32 and size <= 3200 for _, count, size in file_stats)
