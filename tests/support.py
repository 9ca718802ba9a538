"""Test helpers for building small inputs and comparing results."""

import math
from collections import defaultdict
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from millrace.schemas import EVENT_SCHEMA, FLAT_METRIC_SCHEMA

MINUTE = 60_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR

START = datetime(2025, 3, 27, tzinfo=timezone.utc)
START_MS = int(START.timestamp()) * 1000

# The embedded Derby database bundled with Spark. It runs in the driver process and opens no port.
DATABASE_URL = "jdbc:derby:memory:tests;create=true"


def collect_dicts(result) -> list[dict]:
    """Collect a DataFrame or Arrow table as dicts, converting timestamps to epoch microseconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us")).cast(pa.int64())
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names).to_pylist()


def collect_tuples(result) -> list[tuple]:
    """Collect rows as tuples, with the same conversions as `collect_dicts`."""
    return [tuple(row.values()) for row in collect_dicts(result)]


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values in ascending order."""
    return sorted(row[name] for row in collect_dicts(df.select(name)))


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two multisets of rows are equal within a floating-point tolerance."""
    actual, expected = (
        sorted(
            collect_tuples(rows) if isinstance(rows, (DataFrame, pa.Table)) else rows,
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        assert all(
            _values_match(left, right, tolerance)
            for left, right in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def group_by_key(rows, key_func) -> dict:
    """Group rows by the result of `key_func`."""
    groups = defaultdict(list)
    for row in rows:
        groups[key_func(row)].append(row)
    return dict(groups)


def events(spark, payloads, segment_id: int = 0, first_offset: int = 0) -> DataFrame:
    """Create events at consecutive offsets, all ingested at `START`. Text payloads are encoded as UTF-8."""
    encoded = [
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    ]
    rows = [
        (segment_id, offset, START, payload)
        for offset, payload in enumerate(encoded, first_offset)
    ]
    return spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1)


def make_flat_samples(spark, samples) -> DataFrame:
    """Create flat metric records from (host, context, metric, milliseconds since `START`, value) tuples."""
    rows = [
        (
            "Poll",
            "Poll",
            host,
            START_MS + ms,
            metric,
            float(value),
            None,
            context,
            None,
            "rack",
            None,
        )
        for host, context, metric, ms, value in samples
    ]
    return spark.createDataFrame(rows, FLAT_METRIC_SCHEMA)


@contextmanager
def crash_after(owner, method: str):
    """Patch the named method to raise after it completes, and assert that the streaming query fails."""
    original_method = getattr(owner, method)

    def call_then_raise(*args):
        original_method(*args)
        raise RuntimeError("made-up crash")

    with patch.object(owner, method, call_then_raise), pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        yield


def list_data_files(table) -> set[Path]:
    """Return a managed table's data files on disk, including any not tracked by the catalog."""
    warehouse = Path(urlparse(table.spark.conf.get("spark.sql.warehouse.dir")).path)
    return set((warehouse / table.name).rglob("*.parquet"))


def get_max_rows_per_file(df: DataFrame) -> int:
    """Return the maximum row count per input file of `df`."""
    return max(
        column(
            df.selectExpr("input_file_name() AS file").groupBy("file").count(), "count"
        )
    )


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


class TaskMetrics(NamedTuple):
    """Input, shuffle read and shuffle write record counts for a task."""

    scanned: int
    received: int
    sent: int


@contextmanager
def recorded_tasks(spark):
    """Yield a list that is populated on exit with `TaskMetrics` for every task run in the block."""
    sc, tasks = spark.sparkContext._jsc.sc(), []
    first_stage_id = sc.dagScheduler().nextStageId()
    yield tasks
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        completed_tasks = sc.statusStore().taskList(stage_id, 0, 10_000).iterator()
        while completed_tasks.hasNext():
            metrics = completed_tasks.next().taskMetrics().get()
            scan = metrics.inputMetrics()
            shuffle_read = metrics.shuffleReadMetrics()
            shuffle_write = metrics.shuffleWriteMetrics()
            tasks.append(
                TaskMetrics(
                    scan.recordsRead(),
                    shuffle_read.recordsRead(),
                    shuffle_write.recordsWritten(),
                )
            )


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot change the order."""
    exact_values = [repr(None if isinstance(value, float) else value) for value in row]
    return exact_values, [
        (1, value) if isinstance(value, float) else (0, 0) for value in row
    ]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return type(left) is type(right) and left == right
