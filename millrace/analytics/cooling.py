"""Analysis of rack and host temperatures and fan response. All functions take flattened samples."""

from datetime import timedelta

from pyspark.sql import DataFrame

from millrace.functions.text import literal
from millrace.functions.times import (
    MINUTE_MS,
    duration_ms,
    floor_to_interval,
    utc_date,
    utc_hour,
)
from millrace.operators.frames import aggregate, with_columns
from millrace.operators.joins import join_lookup
from millrace.operators.metrics import (
    COMPONENT_KEY,
    CORE_CELSIUS,
    FAN_RPM,
    INTAKE_CELSIUS,
    filter_numeric_rows,
)
from millrace.operators.ranks import percentiles
from millrace.session import reliable_checkpoint

_RACK_HOST_KEY = ("rack_label", "remote_addr")


def get_hottest_hosts_per_rack(flat_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` hosts by peak CPU temperature for each rack and UTC day.

    Ties are broken by the earliest peak. Spark applies the rank limit in each task before the shuffle.
    """
    peaks_df = aggregate(
        filter_numeric_rows(flat_df, [CORE_CELSIUS], required=_RACK_HOST_KEY),
        [*_RACK_HOST_KEY, f"{utc_date('time_ms')} AS sample_day"],
        peak_celsius="max(metric_value)",
        peak_ts="timestamp_millis(max_by(time_ms, struct(metric_value, -time_ms)))",
    )
    window_spec = "PARTITION BY rack_label, sample_day ORDER BY peak_celsius DESC, peak_ts, remote_addr"
    ranked_df = with_columns(
        peaks_df, heat_rank=f"row_number() OVER ({window_spec})"
    ).filter(f"heat_rank <= {top_n}")
    return ranked_df.select(
        "rack_label",
        "sample_day",
        "heat_rank",
        "remote_addr",
        "peak_celsius",
        "peak_ts",
    )


def find_intake_temperature_outliers(
    flat_df: DataFrame, min_excess: float = 5, min_hosts: int = 3
) -> DataFrame:
    """Return hosts whose hourly peak intake temperature exceeds the rack median by at least `min_excess`."""
    rack_hour_key = ["rack_label", "hour_start"]
    peaks_df = aggregate(
        filter_numeric_rows(flat_df, [INTAKE_CELSIUS], required=_RACK_HOST_KEY),
        [*_RACK_HOST_KEY, f"{utc_hour('time_ms')} AS hour_start"],
        peak_celsius="max(metric_value)",
    )
    peaks_df = reliable_checkpoint(peaks_df)
    medians_df = percentiles(
        peaks_df, rack_hour_key, "peak_celsius", rack_median=50
    ).filter(f"n >= {min_hosts}")
    return (
        join_lookup(peaks_df, medians_df, rack_hour_key)
        .filter(f"round(peak_celsius - rack_median, 6) >= {min_excess}")
        .selectExpr(
            *rack_hour_key,
            "remote_addr",
            "peak_celsius",
            "rack_median",
            "n AS host_count",
        )
    )


def align_fans_with_cpu_temperature(
    flat_df: DataFrame, max_age: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """As-of join each fan sample to its host's latest CPU temperature, or null if none is within `max_age`.

    Uses a window over both metrics instead of a physical join. Partitioning by host and short time bucket spreads
    a skewed host across tasks. A temperature is replicated to the next bucket if it is still within `max_age` there.
    """
    max_age_ms = duration_ms(max_age)
    bucket_size_ms = max(3 * max_age_ms, MINUTE_MS)
    samples_df = aggregate(
        filter_numeric_rows(flat_df, [FAN_RPM, CORE_CELSIUS]),
        [
            "remote_addr",
            f"CASE WHEN metric_id = {literal(FAN_RPM)} THEN context_id END AS fan",
            "time_ms",
        ],
        value="max(metric_value)",
    )
    expiry_expr = f"time_ms + if(fan IS NULL, {max_age_ms}, 0)"
    buckets_expr = f"explode(sequence({floor_to_interval('time_ms', bucket_size_ms)}, {expiry_expr}, {bucket_size_ms}))"
    window_spec = "PARTITION BY block_ms, remote_addr ORDER BY time_ms, fan NULLS FIRST ROWS UNBOUNDED PRECEDING"
    aligned_df = with_columns(
        with_columns(samples_df, block_ms=buckets_expr),
        heat_ms=f"last(CASE WHEN fan IS NULL THEN time_ms END, true) OVER ({window_spec})",
        heat=f"last(CASE WHEN fan IS NULL THEN value END, true) OVER ({window_spec})",
    )
    is_fresh = f"time_ms - heat_ms <= {max_age_ms}"
    return aligned_df.filter("fan IS NOT NULL").selectExpr(
        "remote_addr",
        "fan AS context_id",
        "timestamp_millis(time_ms) AS sample_ts",
        "value AS fan_rpm",
        f"CASE WHEN {is_fresh} THEN timestamp_millis(heat_ms) END AS heat_ts",
        f"CASE WHEN {is_fresh} THEN heat END AS core_celsius",
    )


def fit_fan_curves(flat_df: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Fit a least-squares linear regression of fan speed on CPU temperature for each running fan."""
    regr_args = "fan_rpm, core_celsius"
    fits_df = aggregate(
        align_fans_with_cpu_temperature(flat_df).filter(
            "core_celsius IS NOT NULL AND fan_rpm > 0"
        ),
        COMPONENT_KEY,
        pair_count="count(*)",
        slope=f"regr_slope({regr_args})",
        intercept=f"regr_intercept({regr_args})",
        rmse=f"sqrt(greatest(var_pop(fan_rpm) - regr_slope({regr_args}) * covar_pop({regr_args}), 0))",
        varied="min(core_celsius) < max(core_celsius)",
    )
    return fits_df.filter(f"pair_count >= {min_pairs} AND varied").drop("varied")
