"""Tests that metric table appends limit the number of rows sorted per task."""

from millrace.operators.metrics import to_metric_rows
from millrace.storage.metric_table import MetricTable
from tests.support import (
    DAY,
    assert_same_rows,
    column,
    list_data_files,
    make_flat_samples,
)


def make_multi_day_rows(spark, row_count: int, day_count: int):
    """Return a single-partition DataFrame of metric rows assigned to days round-robin."""
    samples = [("host", "c", "m", i % day_count * DAY, i) for i in range(row_count)]
    return to_metric_rows(make_flat_samples(spark, samples).coalesce(1))


def count_rows_per_write_task(table: MetricTable) -> list[int]:
    task_ids_df = table.read().selectExpr(
        "regexp_extract(input_file_name(), 'part-([0-9]+)') AS task"
    )
    return column(task_ids_df.groupBy("task").count(), "count")


def test_append_with_few_days_avoids_sort_and_shuffle(spark, table_name):
    table = MetricTable(spark, table_name)
    metrics_df = make_multi_day_rows(spark, 600, 6)
    table.create()
    table.append(metrics_df, "load")
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan and "Exchange" not in plan
    assert len(list_data_files(table)) == 6
    assert_same_rows(table.read(), metrics_df)


def test_large_append_with_many_days_is_repartitioned_by_time_range(spark, table_name):
    table = MetricTable(spark, table_name, max_sorted_rows=100)
    metrics_df = make_multi_day_rows(spark, 600, 40)
    table.create()
    table.append(metrics_df.union(metrics_df), "load")
    assert max(count_rows_per_write_task(table)) <= 150
    assert len(table.parts()) == 40
    assert_same_rows(table.read(), metrics_df.union(metrics_df))


def test_small_append_with_many_days_writes_one_file_per_day(spark, table_name):
    table = MetricTable(spark, table_name)
    metrics_df = make_multi_day_rows(spark, 120, 40)
    table.create()
    table.append(metrics_df, "load")
    assert (
        count_rows_per_write_task(table) == [120] and len(list_data_files(table)) == 40
    )
    assert_same_rows(table.read(), metrics_df)
