"""Tests for job start/end offsets and recovery. All events are synthetic, and some are intentionally malformed."""

import json
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from millrace import schemas
from millrace.operators.documents import IndexMapping
from millrace.operators.points import explode_point_entries, to_points
from millrace.operators.records import encode_records
from millrace.plans.dataset import Dataset
from millrace.sinks.documents import TableIndex
from millrace.sinks.points import LineFileSink
from millrace.sources.cuts import StreamCut
from millrace.sources.streams import (
    EventStream,
    FolderSource,
    DataFrameSource,
    EventStreamSource,
)
from millrace.storage.folders import ParquetFolder
from millrace.storage.metric_table import MetricTable
from millrace.streaming import ingest
from millrace.streaming.job import RunOptions
from tests.support import assert_same_rows, column, crash_after, events

GOOD, MALFORMED = '{"t":1,"v":1}', '{"t":'


@pytest.fixture
def stream(spark, tmp_path):
    return EventStream(spark, f"{tmp_path}/stream")


@pytest.fixture
def options(tmp_path):
    return RunOptions(
        f"{tmp_path}/checkpoint", interval=timedelta(milliseconds=100), catch_up=True
    )


@pytest.fixture
def folder(spark, tmp_path):
    return lambda name, schema=schemas.REJECTED_EVENT_SCHEMA: ParquetFolder(
        spark, f"{tmp_path}/{name}", schema
    )


THREE = StreamCut({0: 3})
SEVEN = StreamCut({0: 7})


@pytest.mark.parametrize(
    ("switches", "offsets", "ends_by_itself"),
    [
        ({}, range(10, 15), False),
        ({"start_cut": THREE}, range(10, 15), False),
        ({"start_at_tail": False}, range(15), False),
        ({"start_at_tail": False, "end_at_tail": True}, range(10), True),
        (
            {"start_at_tail": False, "start_cut": THREE, "end_cut": SEVEN},
            range(3, 7),
            True,
        ),
        (
            {
                "start_at_tail": False,
                "start_cut": THREE,
                "end_cut": SEVEN,
                "end_at_tail": True,
            },
            range(3, 10),
            True,
        ),
        ({"end_at_tail": True}, range(0), True),
    ],
)
def test_start_and_end_options_select_offset_range(
    spark, stream, options, folder, switches, offsets, ends_by_itself
):
    stream.append(events(spark, [GOOD] * 10), "before launch")
    job = ingest.CopyJob(folder("copy", schemas.EVENT_SCHEMA))
    source = EventStreamSource(stream, **switches)
    query = job.start(source, options=replace(options, catch_up=False))
    stream.append(events(spark, [GOOD] * 3, first_offset=10), "while running")
    query.processAllAvailable()
    assert query.awaitTermination(60) if ends_by_itself else query.isActive
    query.stop()

    stream.append(events(spark, [GOOD] * 2, first_offset=13), "while down")
    job.run(source, options=options)
    assert column(job.target.read(), "event_offset") == list(offsets)


def test_job_waits_for_end_cut_beyond_tail(spark, stream, options, folder):
    stream.append(events(spark, [GOOD] * 2), "before launch")
    job = ingest.CopyJob(folder("copy", schemas.EVENT_SCHEMA))
    query = job.start(
        EventStreamSource(stream, end_cut=SEVEN, start_at_tail=False),
        options=replace(options, catch_up=False),
    )
    query.processAllAvailable()
    assert not query.awaitTermination(1)
    stream.append(events(spark, [GOOD] * 5, first_offset=4), "later")
    assert query.awaitTermination(60)
    assert column(job.target.read(), "event_offset") == [0, 1, 4, 5, 6]


@pytest.mark.parametrize("closed", [True, False])
def test_job_returns_segments_that_did_not_reach_end_cut(
    spark, stream, options, folder, closed
):
    stream.append(
        events(spark, [GOOD] * 3).union(events(spark, [GOOD], segment_id=1)), "all"
    )
    if closed:
        stream.close()
    source = EventStreamSource(
        stream, end_cut=StreamCut({0: 3, 1: 9, 2: 0}), start_at_tail=False
    )
    job = ingest.CopyJob(folder("copy", schemas.EVENT_SCHEMA))
    assert job.run(source, options=replace(options, catch_up=not closed)) == [1, 2]
    assert job.target.read().count() == 4


def test_job_creates_missing_stream_and_discovers_new_segments(
    spark, stream, options, folder
):
    job = ingest.CopyJob(folder("copy", schemas.EVENT_SCHEMA))
    job.run(EventStreamSource(stream), options=options)
    stream.append(events(spark, [b"\xff", b"", None], segment_id=8), "first")
    job.run(EventStreamSource(stream), options=options)
    assert_same_rows(job.target.read(), stream.read())


def test_points_match_for_batch_and_streaming_input(
    spark, sample_dir, table_name, tmp_path
):
    source = Dataset(spark, sample_dir).folder("point_stream")
    writer = explode_point_entries(
        to_points(source.read_stream(10**9), "m")
    ).writeStream.trigger(availableNow=True)
    writer.start(
        format="memory", queryName=table_name, checkpointLocation=str(tmp_path)
    ).awaitTermination()
    assert_same_rows(
        spark.table(table_name), explode_point_entries(to_points(source.read(), "m"))
    )


def test_fan_out_writes_exactly_once_after_crash_between_sinks(
    spark, stream, options, folder, table_name
):
    line_sink = LineFileSink(spark, folder("lines").path)
    audit_sink = folder("audit", schemas.AUDITED_EVENT_SCHEMA)
    points_job = ingest.PointsJob("m", [line_sink], folder("no points"), tap=audit_sink)
    documents_job = ingest.DocumentsJob(
        TableIndex(spark, table_name, IndexMapping.load()), folder("no documents")
    )
    job = ingest.FanOutJob([points_job, documents_job])
    stream.append(
        events(spark, [GOOD, GOOD, GOOD + " and more", "{}", MALFORMED]), "first"
    )
    for sink in (line_sink, documents_job.index):
        with crash_after(sink, "append"):
            job.run(FolderSource(stream), options=options)
    job.run(FolderSource(stream), options=options)
    assert line_sink.read().count() == 3
    outputs = (
        audit_sink,
        points_job.quarantine,
        documents_job.index,
        documents_job.quarantine,
    )
    assert [column(output.read(), "event_offset") for output in outputs] == [
        [0, 1, 2, 3, 4],
        [3, 4],
        [0, 1, 3],
        [2, 4],
    ]


def test_fan_out_rejects_stateful_job(folder):
    with pytest.raises(ValueError, match="of its own"):
        ingest.FanOutJob([ingest.DeduplicateEventsJob(folder("copy"))])


def test_archive_job_loads_incrementally(spark, stream, options, folder):
    table = folder("points", schemas.ARCHIVED_POINT_SCHEMA)
    for run_number, payloads in enumerate(
        [[GOOD, "42", MALFORMED], [], [GOOD]], start=1
    ):
        stream.append(
            events(spark, payloads, first_offset=10 * run_number), str(run_number)
        )
        ingest.PointArchiveJob("m", table, folder("quarantine"), run_number).run(
            FolderSource(stream), options=options
        )
    assert column(table.read(), "run_number") == [1, 1, 3]
    assert column(folder("quarantine").read(), "reason") == ["malformed"]


def test_point_document_and_report_jobs_accept_events_without_offsets(
    spark, options, folder, table_name, tmp_path
):
    event = json.dumps(
        {"v": 1, "MetricValues": [{"Timestamp": "2025-03-27T23:00:00Z"}]}
    )
    spark.createDataFrame([(event,)] * 2).write.text(f"{tmp_path}/lines")
    line_sink = LineFileSink(spark, folder("points").path)
    metric_table = MetricTable(spark, f"{table_name}_metrics")
    index = TableIndex(spark, table_name, IndexMapping.load())
    jobs = [
        ingest.PointsJob("m", [line_sink], folder("no points")),
        ingest.DocumentsJob(index, folder("no documents")),
        ingest.ReportsJob(
            metric_table, folder("no samples", schemas.REJECTED_SAMPLE_SCHEMA)
        ),
    ]
    ingest.FanOutJob(jobs).run(
        DataFrameSource(spark.readStream.text(f"{tmp_path}/lines")), options=options
    )
    assert [output.read().count() for output in (line_sink, index, metric_table)] == [
        2,
        2,
        2,
    ]


def test_readings_job_fails_on_invalid_event_until_quarantine_is_configured(
    spark, stream, options, folder
):
    table = folder("rows", schemas.READING_ROW_SCHEMA)
    quarantine = folder("quarantine")
    stream.append(
        events(spark, ['{"value":1}', '{"value":"fault"}', '{"timestamp":1e18}']),
        "first",
    )
    with pytest.raises(StreamingQueryException, match="offset 1: bad_value"):
        ingest.ReadingsJob(table).run(FolderSource(stream), options=options)
    assert table.read().isEmpty()
    ingest.ReadingsJob(table, quarantine).run(FolderSource(stream), options=options)
    assert column(table.read(), "value") == [1]
    assert_same_rows(
        quarantine.read().select("payload", "reason"),
        [(b'{"value":"fault"}', "bad_value"), (b'{"timestamp":1e18}', "bad_time")],
    )


def test_index_is_deleted_on_first_run_but_not_on_restart(
    spark, stream, options, folder, table_name
):
    index = TableIndex(spark, table_name, IndexMapping.load())
    job = ingest.DocumentsJob(index, folder("quarantine"), delete_index=True)
    stream.append(events(spark, [GOOD] * 4), "first")
    job.run(
        FolderSource(stream),
        options=replace(options, checkpoint=folder("earlier job").path),
    )

    rebuild_source = EventStreamSource(stream, start_cut=THREE, start_at_tail=False)
    job.run(rebuild_source, options=options)
    stream.append(events(spark, [GOOD], first_offset=4), "second")
    job.run(rebuild_source, options=options)
    assert column(index.read(), "event_offset") == [3, 4]


def test_index_is_not_created_when_create_index_is_false(
    spark, stream, options, folder, table_name
):
    job = ingest.DocumentsJob(
        TableIndex(spark, table_name, IndexMapping.load()),
        folder("q"),
        create_index=False,
    )
    stream.append(events(spark, [GOOD]), "first")
    with pytest.raises(StreamingQueryException, match="TABLE_OR_VIEW_NOT_FOUND"):
        job.run(FolderSource(stream), options=options)


def test_reports_are_written_to_day_partitions_exactly_once_after_crash(
    spark, stream, options, folder, table_name
):
    samples = [
        {"Timestamp": timestamp}
        for timestamp in ("2025-03-27T23:00:00-02:00", "2025-03-27T23:00:00Z", None)
    ]
    stream.append(
        events(spark, [json.dumps({"MetricValues": samples}), MALFORMED]), "first"
    )
    job = ingest.ReportsJob(
        MetricTable(spark, table_name),
        folder("quarantine", schemas.REJECTED_SAMPLE_SCHEMA),
    )
    with crash_after(job, "write"):
        job.run(FolderSource(stream), options=options)
    job.run(FolderSource(stream), options=options)
    assert [day.isoformat() for day in column(job.table.read_with_day(), "day")] == [
        "2025-03-27",
        "2025-03-28",
    ]
    assert column(job.quarantine.read(), "reason") == ["no_time", "unreadable"]


def test_deduplicates_events_across_restarts(spark, stream, options, folder):
    job = ingest.DeduplicateEventsJob(folder("copy", schemas.EVENT_SCHEMA))
    stream.append(events(spark, ["a", "a", "", None]), "first")
    with crash_after(job, "write"):
        job.run(FolderSource(stream), options=options)
    job.run(FolderSource(stream), options=options)
    stream.append(events(spark, ["a", "a ", ""], segment_id=1), "second")
    job.run(FolderSource(stream), options=options)
    assert column(job.target.read(), "payload") == [b"", b"a", b"a "]
