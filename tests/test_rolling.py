"""Test that rolling baselines shuffle samples once, split dense series across tasks, and match a Python reference."""

import math
import random
from datetime import timedelta
from itertools import product
from statistics import fmean, stdev

import pytest

from millrace.analytics.rolling import find_rolling_outliers
from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    START_MS,
    assert_same_rows,
    make_flat_samples,
    group_by_key,
    recorded_tasks,
)


def compute_expected_scores(samples, lookback_ms: int):
    """Yield a scored row for each sample with a nonzero z-score and at least two distinct baseline values."""
    for series_key, rows in group_by_key(samples, lambda sample: sample[:3]).items():
        values = dict(sorted(row[3:] for row in rows))
        for ms, value in values.items():
            baseline = [
                prior_value
                for prior_ms, prior_value in values.items()
                if ms - lookback_ms <= prior_ms < ms
            ]
            if len(set(baseline)) > 1:
                mean, stddev = fmean(baseline), stdev(baseline)
                if round(z_score := (value - mean) / stddev, 6):
                    yield *series_key, (START_MS + ms) * 1000, value, len(
                        baseline
                    ), mean, stddev, z_score


def test_dense_series_is_shuffled_once_and_split_across_tasks(spark):
    samples = [("host", "c", "m", ms, ms % 7) for ms in range(0, 8 * DAY, MINUTE)]
    with recorded_tasks(spark) as tasks:
        assert find_rolling_outliers(make_flat_samples(spark, samples)).collect() == []
    assert sum(task.sent for task in tasks) < 1.6 * len(samples)
    assert max(task.received for task in tasks) < len(samples) / 3


def test_unskewed_series_need_one_shuffle_write_and_read(spark):
    samples = [
        (f"host{host}", "c", "m", ms, ms % 7)
        for host in range(20)
        for ms in range(0, 21 * DAY, HOUR)
    ]
    with recorded_tasks(spark) as tasks:
        assert find_rolling_outliers(make_flat_samples(spark, samples)).collect() == []
    assert (
        sum(task.sent for task in tasks)
        == sum(task.received for task in tasks)
        < 1.2 * len(samples)
    )


def test_duplicate_timestamps_do_not_cause_task_skew(spark):
    samples = [
        (f"host{host}", "c", "m", step * HOUR, float(step * step))
        for host in range(10)
        for step in range(30)
    ]
    # Simulate a sensor with a stuck clock.
    samples += [("host0", "c", "m", 5 * HOUR, float(value)) for value in range(5000)]
    with recorded_tasks(spark) as tasks:
        scored_df = find_rolling_outliers(
            make_flat_samples(spark, samples),
            min_samples=2,
            max_z_score=0,
            max_task_rows=1000,
        )
        assert_same_rows(scored_df, compute_expected_scores(samples, DAY))
    assert max(task.received for task in tasks) < 300


def test_all_series_are_scored_when_hot_key_limit_is_exceeded(spark):
    samples = [
        (f"host{host}", "c", "m", step * HOUR, float(step))
        for host, step in product(range(1100), range(3))
    ]
    scored_df = find_rolling_outliers(
        make_flat_samples(spark, samples * 50),
        min_samples=2,
        max_z_score=0,
        max_task_rows=590,
    )
    assert_same_rows(scored_df, compute_expected_scores(samples, DAY))


def test_unskewed_series_baselines_span_weeks_and_ignore_incomplete_rows(spark):
    rng = random.Random(5)
    times = [
        ms + offset
        for ms in range(-DAY, 15 * DAY, 8 * HOUR)
        for offset in (-1, 0, 0, 1)
    ]
    valid_samples = [
        (f"host{host}", "c", "m", ms, rng.gauss(20, 2))
        for host in range(5)
        for ms in times
    ]
    df = make_flat_samples(spark, valid_samples)
    # Add synthetic invalid rows, each with a null in one required column.
    for column_name in ("remote_addr", "time_ms", "metric_value"):
        df = df.unionByName(
            make_flat_samples(spark, valid_samples).drop(column_name),
            allowMissingColumns=True,
        )
    assert_same_rows(
        find_rolling_outliers(df, min_samples=2, max_z_score=0),
        compute_expected_scores(valid_samples, DAY),
    )


@pytest.mark.parametrize(("hours", "blocks"), [(24, 4), (7, 2), (9, 3)])
def test_baselines_span_block_boundaries_and_gaps(spark, hours, blocks):
    rng = random.Random(3)
    times_by_host = {
        "edges": [
            ms + offset for ms in range(0, 5 * DAY, 3 * HOUR) for offset in (-1, 0, 1)
        ],
        "gaps": [rng.randrange(12 * 48) * 30 * MINUTE for _ in range(80)],
        "repeats": list(range(0, 4 * DAY, HOUR)) * 3,
    }
    samples = [
        (host, "c", "m", ms, rng.gauss(20, 2))
        for host, times in times_by_host.items()
        for ms in times
    ]
    scored_df = find_rolling_outliers(
        make_flat_samples(spark, samples),
        timedelta(hours=hours),
        2,
        max_z_score=0,
        blocks=blocks,
    )
    assert_same_rows(scored_df, compute_expected_scores(samples, hours * HOUR))


def test_ignores_null_keys_non_finite_values_and_out_of_range_timestamps(spark):
    valid_samples = [
        ("", "c", "m", step * HOUR, float(step * step)) for step in range(30)
    ]
    # Synthetic invalid rows: null series keys, non-finite values, and timestamps at zero or the int64 limits.
    invalid_samples = [
        *(
            (*key, *row[3:])
            for key in [(None, "c", "m"), ("", None, "m"), ("", "c", None)]
            for row in valid_samples
        ),
        *(("", "c", "m", HOUR, value) for value in (math.nan, math.inf, -math.inf)),
        *(("", "c", "m", ms - START_MS, 1.0) for ms in (-(2**63), 0, 2**63 - 1)),
    ]
    scored_df = find_rolling_outliers(
        make_flat_samples(spark, valid_samples * 2 + invalid_samples),
        min_samples=2,
        max_z_score=0,
    )
    assert_same_rows(scored_df, compute_expected_scores(valid_samples, DAY))
    assert find_rolling_outliers(make_flat_samples(spark, [])).collect() == []
