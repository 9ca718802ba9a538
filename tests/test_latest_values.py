"""Tests that the latest value per series is computed without sorting its samples, with exact tie-breaking."""

import math
import sys

from millrace.analytics.fleet import get_latest_values
from millrace.functions.numbers import pair_sort_key
from millrace.functions.times import LAST_PLAUSIBLE_MS
from millrace.schemas import FLAT_METRIC_SCHEMA
from tests.support import (
    START,
    START_MS,
    get_final_plan,
    make_flat_samples,
    collect_tuples,
)


def test_samples_are_hash_aggregated_before_any_sort(spark):
    samples_df = make_flat_samples(
        spark, [("host", "c", "m", ms, -ms) for ms in range(100)]
    )
    pre_shuffle_plan = get_final_plan(get_latest_values(samples_df, START)).rpartition(
        "Exchange"
    )[2]
    assert "HashAggregate" in pre_shuffle_plan and "Sort" not in pre_shuffle_plan


def test_pair_sort_key_orders_adjacent_doubles_of_every_magnitude(spark):
    powers = [math.ldexp(1, exponent) for exponent in range(-1074, 1024)]
    magnitudes = {
        sys.float_info.max,
        *powers,
        *(
            math.nextafter(power, direction)
            for power in powers
            for direction in (0, math.inf)
        ),
    }
    values = [None, *sorted(magnitudes | {-magnitude for magnitude in magnitudes})]
    pairs = [
        (ms, value)
        for ms in (-1, 0, LAST_PLAUSIBLE_MS - 1, LAST_PLAUSIBLE_MS)
        for value in values
    ]
    sort_keys = collect_tuples(
        spark.createDataFrame(pairs, "ms BIGINT, value DOUBLE").selectExpr(
            pair_sort_key("ms", "value")
        )
    )
    assert len(sort_keys) == len(pairs) and all(
        lower < higher for lower, higher in zip(sort_keys, sort_keys[1:])
    )


def test_ties_are_broken_by_max_numeric_value_then_max_text(spark):
    ranked_samples_by_host = {
        "newer": [(1, -1e308, None), (0, 1e308, None), (0, 1e308, "z")],
        "newer text": [(1, None, "a"), (0, 5.0, "a"), (2, math.nan, None)],
        "last bit": [(0, math.nextafter(0.1, 1), None), (0, 0.1, None)],
        "negative": [(0, -1e-300, None), (0, -2e-300, None)],
        "number": [(0, -1.0, "a"), (0, None, "a"), (0, math.inf, "z")],
        "text": [(0, 0.0, "b"), (0, 0.0, "a"), (0, 0.0, None)],
    }
    rows = [
        ("Poll", "Poll", host, START_MS + ms, "m", value, text, "c", None, "rack", None)
        for host, samples in ranked_samples_by_host.items()
        for ms, value, text in samples
    ]
    for input_rows in (rows, rows[::-1]):
        latest_df = get_latest_values(
            spark.createDataFrame(input_rows, FLAT_METRIC_SCHEMA), START
        )
        actual = collect_tuples(
            latest_df.selectExpr(
                "remote_addr", "-age_ms", "metric_value", "non_numeric_value"
            )
        )
        assert sorted(actual) == sorted(
            (host, *samples[0]) for host, samples in ranked_samples_by_host.items()
        )
