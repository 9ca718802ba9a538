"""Test that large batches are split into tasks of bounded size. All events are synthetic, and some are deliberately malformed."""

from dataclasses import replace
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, spark_partition_id

from millrace import schemas
from millrace.operators.decoding import partition_for_decoding
from millrace.session import overriding
from millrace.sinks.points import LineFileSink
from millrace.sources.cuts import StreamCut
from millrace.sources.footers import estimate_task_sizes
from millrace.sources.streams import EventStream, FolderSource, EventStreamSource
from millrace.storage.folders import ParquetFolder
from millrace.streaming.ingest import PointsJob
from millrace.streaming.job import RunOptions
from tests.support import (
    assert_same_rows,
    column,
    crash_after,
    events,
    get_max_rows_per_file,
    recorded_tasks,
)

PAYLOADS = [*(f'{{"t":{1000 + i},"v":true}}' for i in range(400)), '{"t":', "", None]

# Maximum number of these events that fit within the `max_task_bytes` set below.
MAX_TASK_EVENTS = 40


@pytest.fixture
def feed(spark, tmp_path):
    stream = EventStream(spark, f"{tmp_path}/stream")
    stream.append(events(spark, PAYLOADS), "one file")
    return FolderSource(stream)


@pytest.fixture
def options(tmp_path):
    return RunOptions(f"{tmp_path}/checkpoint", catch_up=True, max_task_bytes=2048)


@pytest.fixture
def quarantine(spark, tmp_path):
    return ParquetFolder(spark, f"{tmp_path}/quarantine", schemas.REJECTED_EVENT_SCHEMA)


def test_small_batch_is_shuffled_only_when_rebalance_is_enabled(spark):
    small_df = events(spark, PAYLOADS)
    empty_df = events(spark, [])
    assert partition_for_decoding(small_df, 1024**2) is small_df
    assert partition_for_decoding(empty_df, 1024**2, rebalance=True) is empty_df
    assert (
        partition_for_decoding(small_df, 1024**2, rebalance=True).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_identical_events_with_null_payloads_are_split_across_partitions(spark):
    duplicates_df = spark.range(1000, numPartitions=1).selectExpr(
        "binary(NULL) AS payload"
    )
    partition_sizes = column(
        partition_for_decoding(duplicates_df, 3200)
        .groupBy(spark_partition_id())
        .count(),
        "count",
    )
    assert sum(partition_sizes) == 1000 and max(partition_sizes) <= 100


@pytest.mark.parametrize("rebalance", [False, True])
def test_points_job_decodes_large_file_in_small_tasks(
    spark, tmp_path, feed, options, quarantine, rebalance
):
    point_sink = ParquetFolder(
        spark, f"{tmp_path}/points", schemas.DELIVERED_POINT_SCHEMA
    )
    PointsJob("m", [point_sink], quarantine).run(
        feed, options=replace(options, rebalance=rebalance)
    )
    assert get_max_rows_per_file(point_sink.read()) <= MAX_TASK_EVENTS
    assert column(point_sink.read(), "time_ms") == list(range(1000, 1400))
    assert column(quarantine.read(), "event_offset") == [400, 401, 402]


def test_small_tasks_write_each_line_exactly_once(
    spark, tmp_path, feed, options, quarantine
):
    line_sink = LineFileSink(spark, f"{tmp_path}/lines")
    PointsJob("m", [line_sink], quarantine).run(feed, options=options)
    assert get_max_rows_per_file(line_sink.read()) <= MAX_TASK_EVENTS
    assert column(line_sink.read(), "line_text") == [
        f"m v=true {ms}" for ms in range(1000, 1400)
    ]


def test_small_tasks_audit_each_event_exactly_once_after_crash_recovery(
    spark, tmp_path, feed, options, quarantine
):
    audit_sink = ParquetFolder(spark, f"{tmp_path}/audit", schemas.AUDITED_EVENT_SCHEMA)
    line_sink = LineFileSink(spark, f"{tmp_path}/lines")
    job = PointsJob("m", [line_sink], quarantine, tap=audit_sink)
    with crash_after(audit_sink, "append"):
        job.run(feed, options=options)
    job.run(feed, options=options)
    assert get_max_rows_per_file(audit_sink.read()) <= MAX_TASK_EVENTS
    assert_same_rows(
        audit_sink.read().select("event_offset", "event_text"),
        list(enumerate(PAYLOADS)),
    )
    assert line_sink.read().count() == 400


@pytest.mark.parametrize("max_task_bytes", [2048, 1024**2])
def test_points_job_scans_stream_once(
    spark, tmp_path, feed, options, quarantine, max_task_bytes
):
    line_sink = LineFileSink(spark, f"{tmp_path}/lines")
    with recorded_tasks(spark) as tasks:
        PointsJob("m", [line_sink], quarantine).run(
            feed, options=replace(options, max_task_bytes=max_task_bytes)
        )
    # Allow a margin because Spark also counts each cached block as a row.
    assert sum(task.scanned for task in tasks) < 1.1 * len(PAYLOADS)
    assert (line_sink.read().count(), quarantine.read().count()) == (400, 3)


def test_task_size_estimates_from_parquet_footers_match_scan(spark, feed, settings):
    repeated_df = events(spark, ["é" * 1000, "", None] * 200)
    with overriding(spark, {"parquet.block.row.count.limit": 150}):
        feed.folder.append(repeated_df.union(repeated_df), "row groups")
    feed.folder.append(events(spark, []), "empty")
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "3k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    scan_df = feed.folder.read()
    task_stats = (
        scan_df.groupBy(spark_partition_id())
        .agg(count("*"), F.sum(octet_length("payload")))
        .collect()
    )
    assert len(task_stats) > 3
    assert_same_rows(
        [
            estimate
            for estimate in estimate_task_sizes(scan_df, "payload")
            if any(estimate)
        ],
        [row[1:] for row in task_stats],
    )
    assert estimate_task_sizes(scan_df, "payload", max_footers=3) is None


def test_files_without_size_statistics_are_decoded_in_small_tasks(
    spark, tmp_path, options, quarantine
):
    stream = EventStream(spark, f"{tmp_path}/stream")
    line_sink = LineFileSink(spark, f"{tmp_path}/lines")
    stream.create()
    duckdb.from_arrow(events(spark, PAYLOADS).toArrow()).write_parquet(
        f"{stream.path}/no sizes.parquet"
    )
    assert estimate_task_sizes(stream.read(), "payload") is None
    PointsJob("m", [line_sink], quarantine).run(FolderSource(stream), options=options)
    assert (
        get_max_rows_per_file(line_sink.read()) <= MAX_TASK_EVENTS
        and line_sink.read().count() == 400
    )


def test_events_outside_stream_cuts_do_not_add_tasks(
    spark, tmp_path, feed, options, quarantine
):
    line_sink = LineFileSink(spark, f"{tmp_path}/lines")
    bounded_source = EventStreamSource(
        feed.folder, end_cut=StreamCut({0: 10}), start_at_tail=False
    )
    PointsJob("m", [line_sink], quarantine).run(bounded_source, options=options)
    assert get_max_rows_per_file(line_sink.read()) == line_sink.read().count() == 10


def test_events_from_file_without_payload_column_are_quarantined(
    spark, tmp_path, feed, options, quarantine
):
    events(spark, ["", ""], segment_id=1).drop("payload").write.parquet(
        f"{feed.folder.path}/bare"
    )
    PointsJob("m", [LineFileSink(spark, f"{tmp_path}/lines")], quarantine).run(
        feed, options=options
    )
    assert (
        column(quarantine.read().filter("segment_id = 1"), "reason")
        == ["null_payload"] * 2
    )


def test_corrupt_file_is_skipped_when_ignore_corrupt_files_is_enabled(
    spark, tmp_path, feed, options, quarantine, settings
):
    settings({"spark.sql.files.ignoreCorruptFiles": "true"})
    # Write a deliberately unreadable Parquet file.
    Path(feed.folder.path, "corrupt.parquet").write_text("no footer here")
    line_sink = LineFileSink(spark, f"{tmp_path}/lines")
    PointsJob("m", [line_sink], quarantine).run(feed, options=options)
    assert line_sink.read().count() == 400
