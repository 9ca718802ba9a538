"""Counter increases, stuck value detection and identity resolution for typed device readings."""

from pyspark.sql import DataFrame

from millrace.functions.times import HOUR_MS, is_plausible_time, utc_date
from millrace.operators.components import connected_components
from millrace.operators.frames import aggregate
from millrace.operators.joins import join_lookup
from millrace.operators.ordered import BY_TIME, find_consecutive_runs, with_previous
from millrace.session import reliable_checkpoint

_SIGNAL_KEY = ("device_id", "tag_name")


def compute_daily_counter_increase(readings_df: DataFrame) -> DataFrame:
    """Compute the daily increase and hourly rate of each counter (a tag whose name ends in `_total`).

    A decrease from the previous reading is treated as a counter reset to zero. Sums use decimal
    arithmetic to stay exact; `total_increase` is null if it overflows 64 bits.
    """
    lagged_df = with_previous(
        _deduplicate_successful_readings(
            readings_df.filter("endswith(tag_name, '_total')")
        ),
        _SIGNAL_KEY,
        BY_TIME,
    )
    increase_expr = "sum(CAST(reading AS DECIMAL(27, 0)) - if(reading < previous_reading, 0, previous_reading))"
    return aggregate(
        lagged_df.filter("previous_time_ms IS NOT NULL"),
        [*_SIGNAL_KEY, f"{utc_date('time_ms')} AS reading_day"],
        step_count="count(*)",
        reset_count="count_if(reading < previous_reading)",
        total_increase=f"try_cast({increase_expr} AS BIGINT)",
        rate_per_hour=f"double({increase_expr}) / (sum(time_ms - previous_time_ms) / {HOUR_MS})",
    )


def find_stuck_runs(readings_df: DataFrame, min_readings: int = 10) -> DataFrame:
    """Return runs of at least `min_readings` consecutive identical readings per device and tag."""
    stuck_runs_df = find_consecutive_runs(
        _deduplicate_successful_readings(readings_df), _SIGNAL_KEY, BY_TIME, "reading"
    ).filter(f"row_count >= {min_readings}")
    return stuck_runs_df.selectExpr(
        *_SIGNAL_KEY,
        "timestamp_millis(run_start) AS start_ts",
        "timestamp_millis(run_end) AS end_ts",
        "reading",
        "row_count AS reading_count",
        "next_start IS NULL AS ongoing",
    )


def resolve_machine_identities(readings_df: DataFrame) -> DataFrame:
    """Map each device ID to a machine ID, grouping IDs that are transitively linked by shared device names.

    IDs and names form a bipartite graph. Prefixes prevent collisions and sort every ID before every name,
    so the minimum node of a connected component is its minimum device ID.
    """
    edges_df = aggregate(
        readings_df.filter("device_id != ''"),
        [
            "concat('i', device_id) AS node",
            "concat('n', nullif(device_name, '')) AS peer",
        ],
        row_count="count(*)",
    )
    edges_df = reliable_checkpoint(edges_df)
    components_df = connected_components(edges_df.filter("peer IS NOT NULL"))
    members_df = join_lookup(edges_df, components_df, ["node"], "left").selectExpr(
        "substr(node, 2) AS device_id",
        "substr(coalesce(root, node), 2) AS machine_id",
        "peer",
        "row_count",
    )
    members_df = reliable_checkpoint(members_df)
    machines_df = aggregate(
        members_df,
        ["machine_id"],
        id_count="count(DISTINCT device_id)",
        name_count="count(DISTINCT peer)",
        row_count="sum(row_count)",
    )
    return join_lookup(
        members_df.select("device_id", "machine_id").distinct(),
        machines_df,
        ["machine_id"],
    ).select("device_id", "machine_id", "id_count", "name_count", "row_count")


def _deduplicate_successful_readings(readings_df: DataFrame) -> DataFrame:
    """Keep the maximum successful `reading` per device, tag and timestamp, dropping implausible timestamps."""
    valid_df = readings_df.filter(
        f"success AND device_id IS NOT NULL AND tag_name IS NOT NULL AND {is_plausible_time('time_ms')}"
    )
    return aggregate(valid_df, [*_SIGNAL_KEY, "time_ms"], reading="max(reading)")
