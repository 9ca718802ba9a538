"""Convert flat hardware samples into metric table rows and cleaned time series for analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.functions.numbers import is_finite, shortest_decimal
from millrace.functions.text import is_one_of
from millrace.functions.times import LAST_CALENDAR_MS, is_plausible_time
from millrace.operators.frames import aggregate, with_columns
from millrace.operators.joins import join_as_of
from millrace.schemas import METRIC_VALUE_TYPE

# A component is a part of a host, such as a fan. A series is one metric of a component.
COMPONENT_KEY = ("remote_addr", "context_id")
SERIES_KEY = (*COMPONENT_KEY, "metric_id")

INTAKE_CELSIUS = "IntakeCelsius"
CORE_CELSIUS = "CoreCelsius"
FAN_RPM = "FanRpm"
OUTPUT_WATTS = "OutputWatts"

# Flat collectors send 0 for a missing timestamp.
_HAS_VALID_TIME = f"time_ms > 0 AND time_ms <= {LAST_CALENDAR_MS}"


def split_by_time_validity(flat_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split flat records into (valid, invalid) by whether they have a timestamp the metric table can store."""
    return flat_df.filter(_HAS_VALID_TIME), flat_df.filter(
        f"time_ms IS NULL OR NOT ({_HAS_VALID_TIME})"
    )


def to_metric_rows(samples: DataFrame) -> DataFrame:
    """Convert timestamped samples to metric table rows. `value` is null for text and out-of-range numbers."""
    return samples.selectExpr(
        "timestamp_millis(time_ms) AS time",
        "remote_addr",
        f"{shortest_decimal('metric_value', METRIC_VALUE_TYPE)} AS value",
        "metric_id",
        "rack_label",
        "context_id",
        "report_id AS id",
    )


def with_racks(samples: DataFrame, host_racks: DataFrame | None) -> DataFrame:
    """Add the host's `rack_label` as of each sample's timestamp."""
    if host_racks is None:
        return with_columns(samples, rack_label="string(NULL)")
    timestamped = with_columns(samples, at="timestamp_millis(time_ms)")
    rack_changes = host_racks.selectExpr(
        "remote_addr", "valid_from AS at", "rack_label"
    )
    return join_as_of(
        timestamped, rack_changes, ["remote_addr"], "at", "rack_label"
    ).drop("at")


def filter_series_rows(
    flat_df: DataFrame,
    metrics: Sequence[str] = (),
    required: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Keep rows with a plausible timestamp and non-null `required` columns, optionally limited to `metrics`."""
    conditions = [
        is_plausible_time("time_ms"),
        *(f"{column} IS NOT NULL" for column in required),
    ]
    if metrics:
        conditions.append(is_one_of("metric_id", metrics))
    return flat_df.filter(" AND ".join(conditions))


def filter_numeric_rows(
    flat_df: DataFrame,
    metrics: Sequence[str] = (),
    required: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Apply `filter_series_rows` and keep only rows with a finite `metric_value`."""
    return filter_series_rows(flat_df, metrics, required).filter(
        is_finite("metric_value")
    )


def distinct_samples(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate samples by `keys` and `time_ms`, keeping the maximum `metric_value`."""
    return aggregate(rows, [*keys, "time_ms"], metric_value="max(metric_value)")


def get_numeric_samples(
    flat_df: DataFrame, metrics: Sequence[str] = (), within: Sequence[str] = ()
) -> DataFrame:
    """Return the deduplicated samples of every numeric series, optionally limited to `metrics`.

    `within` lists extra columns to group by and keep. Input already partitioned by them needs no shuffle.
    """
    return distinct_samples(
        filter_numeric_rows(flat_df, metrics), [*SERIES_KEY, *within]
    )


def get_component_samples(flat_df: DataFrame, metric: str) -> DataFrame:
    """Return the deduplicated numeric samples of one metric, without the constant `metric_id` column."""
    return distinct_samples(filter_numeric_rows(flat_df, [metric]), COMPONENT_KEY)
