"""Rollups and the current state of a fleet's hardware metrics. All functions take flattened samples."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from millrace.functions.numbers import finite_or_null, is_finite, pair_sort_key
from millrace.functions.times import (
    DAY_MS,
    HOUR_MS,
    duration_ms,
    epoch_ms,
    floor_to_interval,
    utc_date,
    utc_hour,
)
from millrace.operators.frames import aggregate, with_columns
from millrace.operators.groups import last_per_key
from millrace.operators.metrics import (
    COMPONENT_KEY,
    OUTPUT_WATTS,
    SERIES_KEY,
    filter_numeric_rows,
    get_numeric_samples,
    filter_series_rows,
)
from millrace.operators.ordered import BY_TIME, with_previous
from millrace.operators.ranks import percentiles

# Accuracy for `approx_percentile`: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def compute_hourly_rollup(flat_df: DataFrame) -> DataFrame:
    """Compute summary statistics per numeric series for each UTC hour that has samples."""
    return aggregate(
        get_numeric_samples(flat_df),
        [*SERIES_KEY, f"{utc_hour('time_ms')} AS hour_start"],
        sample_count="count(*)",
        min_value="min(metric_value)",
        max_value="max(metric_value)",
        mean_value="avg(metric_value)",
        first_value="min_by(metric_value, time_ms)",
        last_value="max_by(metric_value, time_ms)",
    )


def get_latest_values(flat_df: DataFrame, now: datetime) -> DataFrame:
    """Return the latest numeric or text value of each series, and its age as of `now`.

    Comparing whole rows makes Spark sort each task's input, so rows are first pre-aggregated to the latest sample
    per series and text value. That step needs only fixed-width numeric buffers, so it can use hash aggregation.
    """
    values_df = filter_series_rows(flat_df).selectExpr(
        *SERIES_KEY,
        "time_ms",
        f"{finite_or_null('metric_value')} AS metric_value",
        "non_numeric_value",
    )
    non_null_df = values_df.filter(
        "metric_value IS NOT NULL OR non_numeric_value IS NOT NULL"
    )
    candidates_df = aggregate(
        non_null_df,
        [*SERIES_KEY, "non_numeric_value"],
        time_ms="max(time_ms)",
        metric_value=f"max_by(metric_value, {pair_sort_key('time_ms', 'metric_value')})",
    )
    return last_per_key(
        candidates_df, SERIES_KEY, ["time_ms", "metric_value", "non_numeric_value"]
    ).selectExpr(
        *SERIES_KEY,
        "timestamp_millis(time_ms) AS sample_ts",
        "metric_value",
        "non_numeric_value",
        f"{epoch_ms(now)} - time_ms AS age_ms",
    )


def compute_exact_daily_percentiles(flat_df: DataFrame) -> DataFrame:
    """Compute the exact p50, p95 and p99 of each metric per UTC day, across all hosts."""
    samples_df = with_columns(
        get_numeric_samples(flat_df), sample_day=utc_date("time_ms")
    )
    stats_df = percentiles(
        samples_df, ["metric_id", "sample_day"], "metric_value", p50=50, p95=95, p99=99
    )
    return stats_df.withColumnRenamed("n", "sample_count")


def estimate_rack_quantiles(flat_df: DataFrame) -> DataFrame:
    """Compute approximate quantiles per rack and metric over all rows, using mergeable sketches."""
    stats_df = aggregate(
        flat_df.filter(f"metric_id IS NOT NULL AND {is_finite('metric_value')}"),
        ["coalesce(rack_label, '') AS rack_label", "metric_id"],
        sample_count="count(*)",
        min_value="min(metric_value)",
        max_value="max(metric_value)",
        quantiles=f"approx_percentile(metric_value, array(0.5, 0.95, 0.99), {_QUANTILE_ACCURACY})",
    )
    return with_columns(
        stats_df, p50="quantiles[0]", p95="quantiles[1]", p99="quantiles[2]"
    ).drop("quantiles")


def resample(
    flat_df: DataFrame,
    step: timedelta = timedelta(minutes=30),
    max_gap: timedelta = timedelta(hours=3),
) -> DataFrame:
    """Resample each series to a regular grid by forward fill and linear interpolation, skipping gaps over `max_gap`.

    Each sample generates the grid timestamps since the previous sample, so no rows are built for skipped gaps.
    """
    step_ms = duration_ms(step)
    lower_bound_expr = f"if(time_ms - previous_time_ms <= {duration_ms(max_gap)}, previous_time_ms, time_ms - 1)"
    intervals_df = with_columns(
        with_previous(get_numeric_samples(flat_df), SERIES_KEY, BY_TIME),
        first_ms=f"{floor_to_interval(lower_bound_expr, step_ms)} + {step_ms}",
    )
    grid_df = with_columns(
        intervals_df.filter("first_ms <= time_ms"),
        grid_ms=f"explode(sequence(first_ms, time_ms, {step_ms}))",
    )
    weight_expr = "((grid_ms - previous_time_ms) / (time_ms - previous_time_ms))"
    interpolation_expr = f"previous_metric_value + (metric_value - previous_metric_value) * {weight_expr}"
    return grid_df.selectExpr(
        *SERIES_KEY,
        "timestamp_millis(grid_ms) AS grid_ts",
        "grid_ms = time_ms AS observed",
        "if(grid_ms = time_ms, metric_value, previous_metric_value) AS carried_value",
        f"if(grid_ms = time_ms, metric_value, {interpolation_expr}) AS interpolated_value",
    )


def compute_daily_rack_energy(
    flat_df: DataFrame, max_gap: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Compute energy per rack and UTC day, forward-filling power supply output and skipping gaps over `max_gap`."""
    samples_df = aggregate(
        filter_numeric_rows(flat_df, [OUTPUT_WATTS]),
        ["time_ms", *COMPONENT_KEY],
        watts="max(metric_value)",
        rack_label="coalesce(max(rack_label), '')",
    )
    intervals_df = with_previous(samples_df, COMPONENT_KEY, BY_TIME).selectExpr(
        "remote_addr",
        "previous_rack_label AS rack_label",
        "previous_watts AS watts",
        "previous_time_ms AS from_ms",
        "time_ms AS until_ms",
    )
    daily_intervals_df = with_columns(
        intervals_df.filter(f"until_ms - from_ms <= {duration_ms(max_gap)}"),
        day_ms=f"explode(sequence({floor_to_interval('from_ms', DAY_MS)}, until_ms - 1, {DAY_MS}))",
    )
    return aggregate(
        with_columns(
            daily_intervals_df,
            covered_ms=f"least(until_ms, day_ms + {DAY_MS}) - greatest(from_ms, day_ms)",
        ),
        ["rack_label", f"{utc_date('day_ms')} AS energy_day"],
        energy_kwh=f"sum(watts * covered_ms) / {HOUR_MS} / 1000",
        supply_hours=f"sum(covered_ms) / {HOUR_MS}",
        host_count="count(DISTINCT remote_addr)",
    )
