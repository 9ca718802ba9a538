"""Test that loads are idempotent and that table rewrites, compaction and retention do not lose rows."""

import json
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import PySparkException
from millrace.operators.frames import aggregate
from millrace.operators.groups import last_per_key
from millrace.operators.metrics import to_metric_rows
from millrace.operators.points import to_deliverable_points
from millrace.schemas import READING_ROW_SCHEMA, REJECTED_EVENT_SCHEMA
from millrace.storage.backups import PointBackups
from millrace.storage.daily_rollup import DailyRollup
from millrace.storage.folders import ParquetFolder
from millrace.storage.keyed_tables import KeyedTable, PartialAggregateTable
from millrace.storage.metric_table import DayCompactionResult, MetricTable
from millrace.storage.point_store import PointStore
from millrace.storage.reading_store import ReadingStore
from millrace.storage.tables import BatchRange, Table, partition_by_hash
from tests.support import (
    DAY,
    HOUR,
    START,
    START_MS,
    assert_same_rows,
    column,
    events,
    list_data_files,
    make_flat_samples,
)


class SimulatedInterruption(Exception):
    pass


def interrupt_after_first_drop(monkeypatch, table: Table) -> None:
    """Make the next rewrite fail after writing its rows and dropping only one of the old parts."""

    def drop_first_and_raise(parts):
        if parts:
            monkeypatch.undo()
            table.drop_parts(list(parts)[:1])
            raise SimulatedInterruption

    monkeypatch.setattr(table, "drop_parts", drop_first_and_raise)


def test_folder_append_is_atomic_and_idempotent(spark, tmp_path):
    folder = ParquetFolder(spark, str(tmp_path / "out"), "id BIGINT")
    folder.create()
    with pytest.raises(PySparkException, match="made up"):
        folder.append(spark.range(4).filter("id < 3 OR raise_error('made up')"), "a")
    assert column(folder.read(), "id") == []
    for load_id in "aab":
        folder.append(spark.range(2), load_id)
    assert column(folder.read(), "id") == [0, 0, 1, 1]


def test_retried_load_fully_overwrites_previous_attempt(spark, table_name):
    table = Table(spark, table_name, "id BIGINT", partition_by_hash("id", 4))
    table.create()
    table.append(spark.range(100, 102), "other")
    table.append(spark.range(20), "load")
    table.append(spark.range(1), "load")
    assert column(table.read(), "id") == [0, 100, 101]


def test_rejects_changes_to_table_not_created_by_library(spark, table_name):
    spark.range(3).write.saveAsTable(table_name)
    table = Table(spark, table_name, "id BIGINT", partition_by_hash("id", 4))
    for operation in (
        table.create,
        table.drop,
        partial(table.append, spark.range(1), "load"),
    ):
        with pytest.raises(ValueError, match="not created by this library"):
            operation()
    assert spark.table(table_name).count() == 3


def test_interrupted_rewrite_is_applied_exactly_once_on_retry(
    spark, table_name, monkeypatch
):
    def add_one(df):
        return aggregate(df, ["id"], n="sum(n) + 1")

    table = Table(spark, table_name, "id BIGINT, n BIGINT", partition_by_hash("id", 4))
    table.create()
    table.append(spark.range(20).selectExpr("id", "1 AS n"), "first")
    interrupt_after_first_drop(monkeypatch, table)
    with pytest.raises(SimulatedInterruption):
        table.rewrite(table.parts(), add_one, "second")
    table.rewrite(table.parts(), add_one, "second")
    assert column(table.read(), "n") == [2] * 20


def test_keyed_table_returns_latest_records_before_and_after_merging_loads(
    spark, table_name
):
    get_latest_records = partial(last_per_key, keys=["id"], order=["version"])
    table = KeyedTable(
        spark,
        table_name,
        "id BIGINT, version INT",
        partition_by_hash("id", 1),
        get_latest_records,
        max_loads=2,
    )
    table.create()
    for version, row_count, expected_part_count, expected_versions in [
        (5, 2, 1, [5, 5]),
        (3, 3, 2, [3, 5, 5]),
        (9, 1, 1, [3, 5, 9]),
    ]:
        table.upsert(
            spark.range(row_count).selectExpr("id", f"{version} AS version"),
            f"v{version}",
        )
        assert (len(table.parts()), column(table.read(), "version")) == (
            expected_part_count,
            expected_versions,
        )


def make_load_id(batch_id: int) -> str:
    return BatchRange("job", batch_id, batch_id).load_id


def test_small_upserts_do_not_rewrite_large_base_files(spark, table_name):
    get_latest_records = partial(last_per_key, keys=["id"], order=["version"])
    table = KeyedTable(
        spark,
        table_name,
        "id BIGINT, version INT",
        partition_by_hash("id", 1),
        get_latest_records,
    )
    table.create()
    table.upsert(spark.range(200_000).selectExpr("id", "0 AS version"), make_load_id(0))
    base_files = list_data_files(table)
    for batch_id in range(1, 37):
        table.upsert(
            spark.sql(f"SELECT {batch_id} AS id, 1 AS version"), make_load_id(batch_id)
        )
    assert base_files < list_data_files(table) and len(table.parts()) <= table.max_loads
    assert table.read().selectExpr("count(*)", "sum(version)").first() == (200_000, 36)


def test_auto_compaction_limits_parts_without_losing_or_duplicating_rows(
    spark, table_name, monkeypatch
):
    table = Table(
        spark, table_name, "id BIGINT", partition_by_hash("id", 2), max_loads=2
    )
    table.create()
    df = spark.range(4, numPartitions=1)
    for batch_id in range(3):
        table.append(df, make_load_id(batch_id))
    interrupt_after_first_drop(monkeypatch, table)
    with pytest.raises(SimulatedInterruption):
        table.append(df, make_load_id(3))
    assert table.read().count() == 16
    for batch_id in (*range(3, 10), 9, 4):
        table.append(df, make_load_id(batch_id))
    assert (
        column(table.read(), "id")
        == column(spark.table(table_name), "id")
        == sorted([0, 1, 2, 3] * 10)
    )
    assert len(list_data_files(table)) <= 2 * (table.max_loads + 1)


def test_sums_remain_correct_when_compaction_is_interrupted(
    spark, table_name, monkeypatch
):
    table = PartialAggregateTable(
        spark,
        table_name,
        "id BIGINT, n BIGINT",
        partition_by_hash("id", 1),
        ["id"],
        {"n": "sum"},
        ["n"],
    )
    table.create()
    for batch_id in range(4):
        table.append(
            spark.range(batch_id + 1).selectExpr("id", "1 AS n"), make_load_id(batch_id)
        )
    interrupt_after_first_drop(monkeypatch, table)
    with pytest.raises(SimulatedInterruption):
        table.fold()
    assert column(spark.table(table_name), "n") == [1, 2, 3, 4]
    table.fold()
    assert (
        column(table.current(), "n") == [1, 2, 3, 4]
        and len(list_data_files(table)) == 2
    )


def test_restore_skips_incomplete_backup_and_prune_deletes_expired_backups(
    spark, table_name, monkeypatch
):
    store = PointStore(spark, table_name)
    backups = PointBackups(spark, f"{table_name}_backups")
    store.create()
    store.append(to_deliverable_points(events(spark, ['{"v":1}']), "m"), "all")
    for days in (0, 1):
        backups.take(store, START + timedelta(days=days))
    monkeypatch.setattr(
        store, "read", partial(store.read().where, "raise_error('made up')")
    )
    with pytest.raises(PySparkException, match="made up"):
        backups.take(store, START + timedelta(days=2))
    backups.prune(START + timedelta(days=2), timedelta(days=1))
    assert len(list_data_files(backups.table)) == 1
    for _ in range(2):
        assert column(
            backups.restore(f"{table_name}_restored").read(), "backup_name"
        ) == ["20250328000000"]


@pytest.fixture
def fragmented(spark, table_name):
    """Return a metric table with two days of rows in three loads, with duplicates within and across loads."""
    table = MetricTable(spark, table_name)
    table.create()
    for load_index, values in enumerate([(1, 1), (1, 2), (3,)]):
        samples = [
            (None, "c", "m", ms, value) for ms in (DAY - 1, DAY) for value in values
        ]
        table.append(
            to_metric_rows(make_flat_samples(spark, samples).coalesce(1)),
            f"load-{load_index}",
        )
    return table


def test_read_range_prunes_day_partitions(fragmented):
    for file in list_data_files(fragmented):
        if "2025-03-28" in str(file):
            file.write_text(
                "Made-up damage, which only a read of this day would notice."
            )
    assert fragmented.read_range(START, START + timedelta(days=1)).count() == 5


def test_compaction_merges_files_deduplicates_and_is_idempotent(fragmented):
    assert fragmented.compact() == [
        DayCompactionResult(day, 5, 3, 3, 1) for day in ("2025-03-27", "2025-03-28")
    ]
    compacted_files = list_data_files(fragmented)
    assert len(compacted_files) == 2
    assert fragmented.compact() == [] and list_data_files(fragmented) == compacted_files
    assert column(fragmented.read(), "value") == [1, 1, 2, 2, 3, 3]


def test_interrupted_compaction_resumes_without_data_loss(fragmented, monkeypatch):
    interrupt_after_first_drop(monkeypatch, fragmented)
    with pytest.raises(SimulatedInterruption):
        fragmented.compact()
    assert fragmented.read().count() == 6
    fragmented.compact()
    assert (fragmented.read().count(), len(list_data_files(fragmented))) == (6, 2)


def test_retention_frees_storage_and_modifies_only_partitions_with_expired_points(
    spark, table_name
):
    cutoff_ms = START_MS + DAY + 6 * HOUR
    expired_times = [-(2**63), 0, START_MS, cutoff_ms - 1]
    retained_times = [cutoff_ms, cutoff_ms + DAY, 2**63 - 1]
    store = PointStore(spark, table_name)
    store.create()
    store.append(
        to_deliverable_points(
            events(
                spark,
                [json.dumps({"t": t, "v": 1}) for t in expired_times + retained_times],
            ),
            "m",
        ),
        "all",
    )
    files_before = list_data_files(store.table)

    store.apply_retention(datetime(2025, 3, 29, 6), timedelta(days=1))
    files_after = list_data_files(store.table)
    assert (
        column(store.read(), "time_ms")
        == column(spark.read.parquet(*map(str, files_after)), "time_ms")
        == retained_times
    )
    assert [file.parts[-3] for file in files_after - files_before] == ["day=2025-03-28"]
    store.apply_retention(datetime(2025, 3, 29, 6), timedelta(days=1))
    assert list_data_files(store.table) == files_after


@pytest.mark.parametrize("order", [("old", "new"), ("new", "old", "new", "old")])
def test_upserted_readings_are_independent_of_load_order(
    spark, table_name, tmp_path, order
):
    def make_reading(value):
        return json.dumps(
            {"deviceID": "d", "tagName": "t", "timestamp": 1500, "value": value}
        )

    loads = {
        "old": events(spark, [make_reading(1.5), "{}"]),
        "new": events(spark, [make_reading(2.5)], first_offset=9),
    }
    store = ReadingStore(
        spark, table_name, ParquetFolder(spark, str(tmp_path), REJECTED_EVENT_SCHEMA)
    )
    store.create()
    for load_id in order:
        store.append(loads[load_id], load_id)
    assert_same_rows(
        spark.table(table_name).select("time_ms", "exact_value"), [(1500, 2.5)]
    )
    assert column(store.quarantine.read(), "reason") == ["no_key"]


def test_rollup_overwrites_only_affected_days_and_ignores_replayed_loads(
    spark, table_name
):
    initial_df = make_flat_samples(
        spark, [("h", "c", "m", ms, 1) for ms in (0, DAY, DAY + 1)]
    )
    late_df = make_flat_samples(spark, [("h", "c", "m", DAY, 5)])
    rollup = DailyRollup(spark, table_name)
    rollup.create()
    rollup.refresh(initial_df, 1)
    files_before = list_data_files(rollup.days)
    rollup.refresh(late_df, 2)
    assert [file.parts[-3] for file in files_before & list_data_files(rollup.days)] == [
        "day=2025-03-27"
    ]
    rollup.refresh(initial_df, 1)
    assert_same_rows(
        rollup.read().select("sample_count", "mean_value", "last_load"),
        [(1, 1.0, 1), (2, 3.0, 2)],
    )
