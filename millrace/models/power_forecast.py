"""Next-day forecasts of each power supply's hourly output.

Load has daily seasonality. Each hour's forecast is the median of that hour's means on earlier days, which is
robust to spikes and outages, with slight shrinkage toward the supply's overall mean when history is short.
"""

from datetime import date, datetime, time

from pyspark.sql import DataFrame

from millrace.functions.numbers import finite_or_null
from millrace.functions.times import HOUR_MS, epoch_ms, floor_to_interval, hour_of_day
from millrace.operators.frames import aggregate, with_columns
from millrace.operators.metrics import (
    COMPONENT_KEY,
    OUTPUT_WATTS,
    get_component_samples,
)

# Weight of the prior (the overall mean), in days of history.
_PRIOR_DAYS = 0.25


def compute_hourly_power(flat_df: DataFrame) -> DataFrame:
    """Compute each supply's mean output for every UTC hour that has samples."""
    return aggregate(
        get_component_samples(flat_df, OUTPUT_WATTS),
        [*COMPONENT_KEY, f"{floor_to_interval('time_ms', HOUR_MS)} AS hour_ms"],
        watts="avg(metric_value)",
        sample_count="count(*)",
    )


def forecast_day(
    hourly_power: DataFrame, day: date, min_history_hours: int = 24
) -> DataFrame:
    """Forecast the 24 hours of `day` for each supply with enough history.

    Uses only the `compute_hourly_power` rows before `day`. `baseline_watts` is the mean of the same samples
    and serves as the benchmark for the forecast.
    """
    day_start_ms = epoch_ms(datetime.combine(day, time()))
    hour_of_day_stats = aggregate(
        hourly_power.filter(f"hour_ms < {day_start_ms}"),
        [*COMPONENT_KEY, f"{hour_of_day('hour_ms')} AS hour"],
        days="count(*)",
        typical="median(watts)",
        total="sum(watts * sample_count)",
        sample_count="sum(sample_count)",
    )
    supplies = aggregate(
        hour_of_day_stats,
        COMPONENT_KEY,
        history_hours="sum(days)",
        baseline_watts="sum(total) / sum(sample_count)",
        by_hour="map_from_entries(collect_list(struct(hour, struct(days, typical))))",
    ).filter(f"history_hours >= {min_history_hours}")
    grid = with_columns(
        with_columns(supplies, hour="explode(sequence(0, 23))"),
        seen="try_element_at(by_hour, hour)",
    )
    estimate_sql = f"(seen.days * seen.typical + {_PRIOR_DAYS}d * baseline_watts) / (seen.days + {_PRIOR_DAYS}d)"
    # Round to microwatts, because floating-point summation order varies between runs.
    forecast_sql = f"round(greatest({finite_or_null(f'coalesce({estimate_sql}, baseline_watts)')}, 0), 6)"
    return grid.selectExpr(
        *COMPONENT_KEY,
        f"timestamp_millis({day_start_ms} + hour * {HOUR_MS}) AS hour_start",
        "history_hours",
        f"{forecast_sql} AS forecast_watts",
        "baseline_watts",
    )


def compute_forecast_error(forecast: DataFrame, hourly_power: DataFrame) -> DataFrame:
    """Return one row with the mean absolute errors of the forecast and baseline, over the hours with samples."""
    actuals = with_columns(hourly_power, hour_start="timestamp_millis(hour_ms)")
    return aggregate(
        forecast.join(actuals, [*COMPONENT_KEY, "hour_start"]),
        [],
        hour_count="count(*)",
        forecast_error="avg(abs(forecast_watts - watts))",
        baseline_error="avg(abs(baseline_watts - watts))",
    )
