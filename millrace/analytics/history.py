"""Health status history and inventory versions, built from text samples."""

from pyspark.sql import DataFrame

from millrace.functions.text import literal
from millrace.operators.frames import aggregate
from millrace.operators.metrics import COMPONENT_KEY, filter_series_rows
from millrace.operators.ordered import (
    BY_TIME,
    next_value,
    last_before,
    find_consecutive_runs,
    scan,
    sum_before,
)
from millrace.session import reliable_checkpoint

# Maps each tracked inventory column to its source metric ID.
_INVENTORY_METRICS = {
    "serial_number": "Serial",
    "model_name": "ModelName",
    "firmware": "Firmware",
}


def build_health_history(flat_df: DataFrame) -> DataFrame:
    """Return one row per component and period of unchanged health status. The current period has a null `end_ts`."""
    samples_df = aggregate(
        filter_series_rows(flat_df, ["Health"]).filter("non_numeric_value IS NOT NULL"),
        ["time_ms", *COMPONENT_KEY],
        health="min(non_numeric_value)",
    )
    return find_consecutive_runs(
        samples_df, COMPONENT_KEY, BY_TIME, "health"
    ).selectExpr(
        *COMPONENT_KEY,
        "timestamp_millis(run_start) AS start_ts",
        "timestamp_millis(next_start) AS end_ts",
        "health",
        "previous_value AS previous_health",
        "row_count AS sample_count",
    )


def build_inventory_versions(flat_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 inventory history for each hardware slot, forward-filling unreported metrics."""
    pivoted_df = aggregate(
        filter_series_rows(flat_df, list(_INVENTORY_METRICS.values())).filter(
            "non_numeric_value IS NOT NULL"
        ),
        ["time_ms", *COMPONENT_KEY],
        **{
            column: f"max(non_numeric_value) FILTER (WHERE metric_id = {literal(metric)})"
            for column, metric in _INVENTORY_METRICS.items()
        },
    )
    lagged_df = scan(
        pivoted_df,
        COMPONENT_KEY,
        BY_TIME,
        **{f"old_{column}": last_before(column) for column in _INVENTORY_METRICS},
    )
    has_changed = " OR ".join(
        f"coalesce({column}, old_{column}) IS DISTINCT FROM old_{column}"
        for column in _INVENTORY_METRICS
    )
    changes_df = lagged_df.filter(has_changed).selectExpr(
        *COMPONENT_KEY,
        "time_ms",
        *(
            f"coalesce({column}, old_{column}) AS {column}"
            for column in _INVENTORY_METRICS
        ),
    )
    versions_df = scan(
        reliable_checkpoint(changes_df),
        COMPONENT_KEY,
        BY_TIME,
        earlier=sum_before("1"),
        until_ms=next_value("time_ms"),
    )
    return versions_df.selectExpr(
        *COMPONENT_KEY,
        "int(earlier + 1) AS version_number",
        "timestamp_millis(time_ms) AS valid_from",
        "timestamp_millis(until_ms) AS valid_to",
        *_INVENTORY_METRICS,
    )
