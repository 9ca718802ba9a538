"""Tests that metric table compaction scales by adding tasks while keeping task size bounded."""

from unittest.mock import patch

import pytest

from millrace.operators.metrics import to_metric_rows
from millrace.storage.metric_table import DayCompactionResult, MetricTable
from tests.support import (
    DAY,
    assert_same_rows,
    list_data_files,
    make_flat_samples,
    recorded_tasks,
)


def make_fragmented_table(spark, name: str, days: int, rows_a_day: int) -> MetricTable:
    """Create a table with the same rows loaded twice and a compaction target of 100 rows per task."""
    samples = [
        ("host", "c", "m", day * DAY + ms, 1)
        for day in range(days)
        for ms in range(rows_a_day)
    ]
    table = MetricTable(spark, name, max_hashed_rows=100)
    table.create()
    for load_id in ("load", "replay"):
        table.append(
            to_metric_rows(make_flat_samples(spark, samples).coalesce(1)), load_id
        )
    return table


def test_compaction_splits_large_file_across_small_tasks(spark, table_name, settings):
    settings(
        {
            "spark.sql.files.openCostInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    metrics_df = to_metric_rows(
        make_flat_samples(
            spark, [("host", "c", "m", ms, ms) for ms in range(20_000)]
        ).coalesce(1)
    )
    table = MetricTable(spark, table_name, max_hashed_rows=1000)
    table.create()
    table.append(metrics_df, "load")
    with recorded_tasks(spark) as tasks:
        table.compact()
    assert max(max(task.sent, task.received) for task in tasks) <= 2000
    assert_same_rows(table.read(), metrics_df)


def test_large_day_partitions_are_compacted_with_single_shuffle(spark, table_name):
    table = make_fragmented_table(spark, table_name, days=3, rows_a_day=200)
    with recorded_tasks(spark) as tasks:
        assert table.compact() == [
            DayCompactionResult(f"2025-03-{day}", 400, 2, 200, 1)
            for day in (27, 28, 29)
        ]
    assert sum(task.sent for task in tasks) < 1300


def test_multi_day_compaction_resumes_after_crash_following_first_rewrite(
    spark, table_name
):
    table = make_fragmented_table(spark, table_name, days=70, rows_a_day=4)
    original_rewrite = table.rewrite

    def rewrite_and_crash(*args, **kwargs):
        original_rewrite(*args, **kwargs)
        raise RuntimeError("made-up crash")

    with patch.object(table, "rewrite", rewrite_and_crash), pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        table.compact()
    assert table.read().distinct().count() == 280
    table.compact()
    assert (table.read().count(), len(list_data_files(table))) == (280, 70)
    assert table.compact() == []


def test_heavily_duplicated_row_does_not_cause_shuffle_skew(spark, table_name):
    samples = [("host", "c", "m", ms, 1) for ms in [0] * 1000 + list(range(200))]
    table = MetricTable(spark, table_name, max_hashed_rows=100)
    table.create()
    table.append(to_metric_rows(make_flat_samples(spark, samples)), "load")
    with recorded_tasks(spark) as tasks:
        table.compact()
    assert max(task.received for task in tasks) < 250
    assert table.read().count() == 200


@pytest.mark.parametrize("max_hashed_rows", [10, 1000])
def test_compaction_deduplicates_edge_case_rows_and_preserves_spark_conf(
    spark, table_name, max_hashed_rows
):
    samples = [
        (host, None, "m", ms, value)
        for host in (None, "", "host", "Host", "host ")
        for ms in (0, DAY, 40_000 * DAY)
        for value in (1, 2, "nan")
    ]
    metrics_df = to_metric_rows(make_flat_samples(spark, samples).coalesce(1))
    table = MetricTable(spark, table_name, max_hashed_rows=max_hashed_rows)
    table.create()
    assert table.compact() == []
    original_conf = spark.conf.getAll
    table.append(metrics_df, "load")
    table.append(metrics_df.union(metrics_df), "replays")
    days = ("2025-03-27", "2025-03-28", "2100-01-01")
    assert table.compact() == [DayCompactionResult(day, 45, 2, 15, 1) for day in days]
    assert_same_rows(table.read(), metrics_df)
    assert spark.conf.getAll == original_conf
