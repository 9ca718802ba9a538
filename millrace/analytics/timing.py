"""Event-time quality checks for points: incorrect units, ingestion lag and out-of-order arrival."""

from datetime import timedelta

from pyspark.sql import DataFrame

from millrace.functions.text import literal
from millrace.functions.times import (
    HOUR_MS,
    duration_ms,
    is_plausible_time,
    parse_iso_instant_ms,
    utc_hour,
)
from millrace.operators.frames import aggregate, with_columns
from millrace.operators.ordered import Ordering, max_before, scan
from millrace.operators.points import TIME_KEYS
from millrace.operators.ranks import value_counts, values_at_ranks
from millrace.schemas import POSITION_KEY
from millrace.session import reliable_checkpoint

# `time_ms` converted to milliseconds from each unit that producers send. At most one result is plausible.
_TO_MILLIS_EXPRS = {
    "s": "try_multiply(time_ms, 1000)",
    "ms": "time_ms",
    "us": "time_ms div 1000",
    "ns": "time_ms div 1000000",
}


def repair_timestamps(points_df: DataFrame) -> DataFrame:
    """Infer each point's event time from its epoch value in a plausible unit, else an ISO tag, else ingestion time."""
    tag_time_exprs = {
        f"tag_ms_{index}": parse_iso_instant_ms(f"try_element_at(tags, {literal(key)})")
        for index, key in enumerate(TIME_KEYS)
    }
    candidates = [
        (f"timed AND {is_plausible_time(ms_expr)}", ms_expr, unit)
        for unit, ms_expr in _TO_MILLIS_EXPRS.items()
    ]
    candidates += [
        (is_plausible_time(ms_expr), ms_expr, "text") for ms_expr in tag_time_exprs
    ]
    candidates.append(("true", "unix_millis(ingest_ts)", "ingest"))
    when_clauses = " ".join(
        f"WHEN {condition} THEN struct({ms_expr} AS repaired_ms, '{source}' AS time_source)"
        for condition, ms_expr, source in candidates
    )
    repaired_df = with_columns(
        with_columns(points_df, **tag_time_exprs), repair=f"CASE {when_clauses} END"
    )
    return repaired_df.select(*POSITION_KEY, "time_ms", "repair.*")


def compute_hourly_lag(point_times_df: DataFrame) -> DataFrame:
    """Per ingestion hour, count points by timestamp status and compute exact lag percentiles for valid timestamps."""
    classified_df = with_columns(
        point_times_df,
        hour_start=utc_hour("unix_millis(ingest_ts)"),
        status=f"""CASE WHEN NOT timed THEN 'untimed'
                        WHEN NOT {is_plausible_time("time_ms")} THEN 'implausible'
                        WHEN time_ms > unix_millis(ingest_ts) THEN 'future'
                        ELSE 'timed' END""",
    )
    lags_df = with_columns(
        classified_df,
        lag_ms="if(status = 'timed', unix_millis(ingest_ts) - time_ms, 0)",
    )
    group_cols = ["hour_start", "status"]
    percentiles_df = values_at_ranks(
        value_counts(lags_df, group_cols, "lag_ms"),
        group_cols,
        "lag_ms",
        p50_lag_ms="(n - 1) div 2",
        p99_lag_ms="(99 * n - 1) div 100",
        max_lag_ms="n - 1",
    )
    count_exprs = {
        f"{status}_count": f"sum(if(status = '{status}', n, 0))"
        for status in ("untimed", "implausible", "future", "timed")
    }
    lag_exprs = {
        column: f"max({column}) FILTER (WHERE status = 'timed')"
        for column in ("p50_lag_ms", "p99_lag_ms", "max_lag_ms")
    }
    return aggregate(
        percentiles_df, ["hour_start"], point_count="sum(n)", **count_exprs, **lag_exprs
    )


def find_out_of_order_points(
    point_times_df: DataFrame, tolerance: timedelta = timedelta(seconds=1)
) -> DataFrame:
    """Return points that are more than `tolerance` older than a preceding point in the same segment.

    Timestamps over an hour ahead of ingestion time are excluded, since one would make all later points appear late.
    """
    valid_df = point_times_df.filter(
        f"timed AND {is_plausible_time('time_ms')} AND time_ms <= unix_millis(ingest_ts) + {HOUR_MS}"
    )
    running_max_df = scan(
        reliable_checkpoint(valid_df.select(*POSITION_KEY, "time_ms")),
        ["segment_id"],
        Ordering("event_offset"),
        newest_before_ms=max_before("time_ms"),
    )
    return with_columns(running_max_df, behind_ms="newest_before_ms - time_ms").filter(
        f"behind_ms > {duration_ms(tolerance)}"
    )
