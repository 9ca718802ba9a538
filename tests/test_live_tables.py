"""Tests that live tables converge to the same result regardless of arrival order, batching, crashes and restarts."""

import json
import random
import time
from datetime import datetime, timedelta

import pytest

from millrace.plans import get_all_plans
from millrace.plans.dataset import POINT_MEASUREMENT, TABLES
from millrace.schemas import DEVICE_READING_SCHEMA, EVENT_SCHEMA, FLAT_METRIC_SCHEMA
from millrace.sources.streams import FolderSource
from millrace.storage.folders import ParquetFolder
from millrace.storage.point_store import PointStore
from millrace.storage.quarantine import QuarantineTable
from millrace.streaming.alerts import FailureAlertsJob, OverheatAlertsJob
from millrace.streaming.context import DocumentContextJob
from millrace.streaming.job import RunOptions
from millrace.streaming.presence import DeviceSessionsJob, SilentHostsJob
from millrace.streaming.upserts import (
    LatestDocumentsJob,
    PointStoreJob,
    ReadingWindowsJob,
)
from tests import awkward_data
from tests.support import (
    DAY,
    HOUR,
    START_MS,
    assert_same_rows,
    column,
    crash_after,
    events,
    list_data_files,
    make_flat_samples,
    collect_tuples,
)


def point_store_job(spark, name):
    quarantine = QuarantineTable(spark, f"{name}_rejects")
    return PointStoreJob(
        PointStore(spark, name, max_loads=2), POINT_MEASUREMENT, quarantine
    )


def silent_hosts_job(spark, name):
    return SilentHostsJob(spark, name, until=datetime(2025, 4, 2))


LIVE_TABLES = {
    "stream_point_store": (point_store_job, ["point_stream"]),
    "stream_latest_documents": (LatestDocumentsJob, ["document_stream"]),
    "stream_reading_windows": (ReadingWindowsJob, ["reading_stream"]),
    "stream_failure_alerts": (FailureAlertsJob, ["device_readings"]),
    "stream_device_sessions": (DeviceSessionsJob, ["device_readings"]),
    "stream_overheat_alerts": (OverheatAlertsJob, ["flat_metrics"]),
    "stream_silent_hosts": (silent_hosts_job, ["flat_metrics"]),
    "stream_document_context": (
        DocumentContextJob,
        ["document_stream", "reading_stream"],
    ),
}


@pytest.fixture(scope="module")
def arrivals(tmp_path_factory):
    """Return directories for the full edge-case dataset and its three batches: earlier, later and late-arriving rows."""
    rng = random.Random(1)
    full_dataset = awkward_data.generate_tables()
    batches = [{}, {}, {}]
    for name in sorted(
        {name for _, input_names in LIVE_TABLES.values() for name in input_names}
    ):
        time_col_index = 6 if name == "device_readings" else 2
        rows = sorted(full_dataset[name], key=lambda row: row[time_col_index])
        for row_index, row in enumerate(rows):
            batches[2 if rng.random() < 0.2 else 2 * row_index // len(rows)].setdefault(
                name, []
            ).append(row)
    data_dirs = [tmp_path_factory.mktemp("arrival") for _ in range(4)]
    for data_dir, tables in zip(data_dirs, [full_dataset, *batches]):
        awkward_data.write_dataset(data_dir, tables)
    return data_dirs


@pytest.mark.parametrize("plan", LIVE_TABLES)
def test_incremental_batches_with_crash_match_single_batch_result(
    spark, arrivals, table_name, tmp_path, plan
):
    make_job, input_names = LIVE_TABLES[plan]
    full_dir, *batch_dirs = arrivals
    sources = [
        FolderSource(ParquetFolder(spark, f"{tmp_path}/{name}", TABLES[name]))
        for name in input_names
    ]
    options = RunOptions(f"{tmp_path}/checkpoint", catch_up=True)
    for batch_index, batch_dir in enumerate(batch_dirs):
        for name, source in zip(input_names, sources):
            source.folder.append(
                ParquetFolder(
                    spark, f"{batch_dir}/{name}.parquet", TABLES[name]
                ).read(),
                str(batch_index),
            )
        job = make_job(spark, table_name)
        if batch_index == 1:
            with crash_after(job, "write"):
                job.run(*sources, options=options)
        job.run(*sources, options=options)
    expected = collect_tuples(get_all_plans()[plan](spark, str(full_dir)))
    assert expected
    assert_same_rows(job.read().drop("ingest_ts"), expected)


def prepare_job(job):
    for destination in job.destinations:
        destination.create()
    return job


def make_readings(spark, time_offsets_ms, success):
    rows = [
        ("tag", None, "device", None, 0, success, START_MS + ms, None, None)
        for ms in time_offsets_ms
    ]
    return spark.createDataFrame(rows, DEVICE_READING_SCHEMA)


def test_late_row_merges_two_sessions_and_deletes_originals(spark, table_name):
    job = prepare_job(DeviceSessionsJob(spark, table_name))
    job.write(
        job.transform(make_readings(spark, [DAY - HOUR, DAY + HOUR], True)), "first"
    )
    assert column(spark.table(table_name), "row_count") == [1, 1]
    job.write(job.transform(make_readings(spark, [DAY], False)), "late")
    assert collect_tuples(
        spark.table(table_name).select("row_count", "failed_count")
    ) == [(3, 1)]


def test_late_successes_retract_alerts_across_day_boundary(spark, table_name):
    job = prepare_job(FailureAlertsJob(spark, table_name))
    job.write(job.transform(make_readings(spark, range(DAY, DAY + 6), False)), "first")
    assert column(spark.table(table_name), "failed_count") == [6] * 4
    job.write(job.transform(make_readings(spark, range(DAY, DAY + 3), True)), "late")
    assert spark.table(table_name).isEmpty()


def test_late_low_temperature_sample_splits_multi_day_open_alert(spark, table_name):
    def write_and_collect_alerts(load_id, celsius_by_day):
        samples = [
            ("h", "core", "CoreCelsius", day * DAY, celsius)
            for day, celsius in celsius_by_day.items()
        ]
        job.write(job.transform(make_flat_samples(spark, samples)), load_id)
        return sorted(
            collect_tuples(
                job.read().selectExpr(
                    "closed_ts IS NULL", "peak_celsius", "sample_count"
                )
            )
        )

    job = prepare_job(OverheatAlertsJob(spark, table_name))
    assert write_and_collect_alerts("first", {0: 95, 1: 75}) == [(True, 95, 2)]
    assert write_and_collect_alerts("second", {3: 75, 4: 80}) == [(True, 95, 4)]
    assert write_and_collect_alerts("late", {2: 72}) == [(False, 95, 2), (True, 80, 1)]


def test_currently_silent_host_is_detected_using_wall_clock(spark, table_name):
    job = prepare_job(SilentHostsJob(spark, table_name))
    now_ms = int(datetime.now().timestamp() * 1000) - START_MS
    samples = [
        ("silent", "c", "m", now_ms - 3 * HOUR, 1),
        ("alive", "c", "m", now_ms - HOUR, 1),
    ]
    job.write(job.transform(make_flat_samples(spark, samples)), "first")
    assert collect_tuples(job.read().select("remote_addr", "back_ts")) == [
        ("silent", None)
    ]


def test_points_expire_as_ingest_time_advances(spark, table_name):
    job = prepare_job(point_store_job(spark, table_name))
    job.write(
        events(
            spark, [json.dumps({"t": START_MS + ms, "v": 1}) for ms in (-DAY, 0, HOUR)]
        ),
        "first",
    )
    later_event_df = events(spark, [None]).selectExpr(
        "* EXCEPT (ingest_ts)", "ingest_ts + INTERVAL 49 HOURS AS ingest_ts"
    )
    job.write(later_event_df, "second")
    assert column(spark.table(table_name), "time_ms") == [START_MS + HOUR]


def test_expired_points_are_filtered_from_view_immediately_and_purged_after_run(
    spark, table_name, tmp_path
):
    job = prepare_job(point_store_job(spark, table_name))
    job.write(
        events(
            spark, [json.dumps({"t": START_MS + ms, "v": 1}) for ms in (-2 * DAY, 0)]
        ),
        "first",
    )
    later_event_df = events(spark, [None]).selectExpr(
        "* EXCEPT (ingest_ts)", "ingest_ts + INTERVAL 1 MINUTE AS ingest_ts"
    )
    job.write(later_event_df, "second")
    assert (
        column(spark.table(table_name), "time_ms")
        == column(job.read(), "time_ms")
        == [START_MS]
    )
    job.run(
        FolderSource(ParquetFolder(spark, f"{tmp_path}/in", EVENT_SCHEMA)),
        options=RunOptions(f"{tmp_path}/job", catch_up=True),
    )
    assert column(job.store.table.scan(), "time_ms") == [START_MS]
    assert column(job.quarantine.read(), "reason") == ["null_payload"]


def test_running_job_detects_silent_host_without_new_input(spark, table_name, tmp_path):
    job = SilentHostsJob(spark, table_name)
    source = FolderSource(ParquetFolder(spark, f"{tmp_path}/in", FLAT_METRIC_SCHEMA))
    query = job.start(
        source,
        options=RunOptions(f"{tmp_path}/job", interval=timedelta(milliseconds=100)),
    )
    try:
        deadline = time.time() + 15
        source.folder.append(
            make_flat_samples(
                spark, [("h", "c", "m", int(deadline * 1000) - 2 * HOUR - START_MS, 1)]
            ),
            "only",
        )
        query.processAllAvailable()
        assert job.read().isEmpty() or time.time() > deadline
        time.sleep(max(deadline + 0.1 - time.time(), 0))
        assert column(job.read(), "remote_addr") == ["h"]
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("job_type", "table"), [(SilentHostsJob, "activity"), (OverheatAlertsJob, "alerts")]
)
def test_late_row_modifies_only_affected_day_partition(
    spark, table_name, job_type, table
):
    def make_batch(rows):
        return job.transform(
            make_flat_samples(
                spark,
                [
                    (host, "core", "CoreCelsius", ms, celsius)
                    for host, ms, celsius in rows
                ],
            )
        )

    job = prepare_job(job_type(spark, table_name))
    spikes = [
        (host, day * DAY + ms, celsius)
        for host in "ab"
        for day in range(4)
        for ms, celsius in ((5, 90), (9, 60))
    ]
    job.write(make_batch(spikes), "first")
    files_before = list_data_files(getattr(job, table))
    job.write(make_batch([("a", DAY + 1, 99)]), "late")
    assert {
        file.parts[-3] for file in files_before ^ list_data_files(getattr(job, table))
    } == {"day=2025-03-28"}


def test_reading_windows_job_does_not_use_state_store(spark, table_name, tmp_path):
    source = FolderSource(ParquetFolder(spark, f"{tmp_path}/in", EVENT_SCHEMA))
    source.folder.append(
        events(
            spark,
            [json.dumps({"deviceID": "d", "tagName": "t", "timestamp": START_MS})],
        ),
        "only",
    )
    ReadingWindowsJob(spark, table_name).run(
        source, options=RunOptions(f"{tmp_path}/job", catch_up=True)
    )
    assert column(spark.table(table_name), "event_count") == [1] and not list(
        tmp_path.rglob("state")
    )
