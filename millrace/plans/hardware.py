"""Plans that store and analyse the flat hardware metrics table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.analytics import (
    baselines,
    cooling,
    fleet,
    history,
    levels,
    rolling,
    thinning,
)
from millrace.operators.frames import repartition_small_input
from millrace.operators.metrics import (
    COMPONENT_KEY,
    INTAKE_CELSIUS,
    get_component_samples,
    split_by_time_validity,
    to_metric_rows,
)
from millrace.plans.dataset import FLAT_METRICS, Dataset
from millrace.plans.workspace import FULL_LOAD_ID, Workspace
from millrace.storage.metric_table import MetricTable


def metric_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert samples to the seven-column metric schema, quarantining those without a valid timestamp."""
    return to_metric_rows(
        _quarantine_untimed(Workspace(spark, "metric_rows"), data_dir)
    )


def time_partitioned_table(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 3, 29, 12),
    end: datetime = datetime(2025, 3, 31),
) -> DataFrame:
    """Write all metric rows partitioned by day, and read a time range back using partition pruning."""
    workspace = Workspace(spark, "time_partitioned_table")
    table = MetricTable(spark, workspace.table_name("metrics"))
    table.create()
    valid_df = repartition_small_input(
        _quarantine_untimed(workspace, data_dir), min_tasks_per_core=0.5
    )
    table.append(to_metric_rows(valid_df), FULL_LOAD_ID)
    return table.read_range(start, end)


def hourly_metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly statistics for each numeric series, for charts and long-term storage."""
    return fleet.compute_hourly_rollup(_read_flat_metrics(spark, data_dir))


def latest_metrics(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2025, 4, 2)
) -> DataFrame:
    """Return the latest value of each series in the fleet, with its age as of `now`."""
    return fleet.get_latest_values(_read_flat_metrics(spark, data_dir), now)


def fill_metric_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each numeric series to 30-minute intervals, leaving gaps of over three hours unfilled."""
    return fleet.resample(_read_flat_metrics(spark, data_dir))


def rack_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily energy output of each rack's power supplies."""
    return fleet.compute_daily_rack_energy(_read_flat_metrics(spark, data_dir))


def daily_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact fleet-wide daily percentiles for each numeric metric."""
    return fleet.compute_exact_daily_percentiles(_read_flat_metrics(spark, data_dir))


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each metric per rack, over the full history."""
    return fleet.estimate_rack_quantiles(_read_flat_metrics(spark, data_dir))


def hottest_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three hosts by CPU temperature for each rack and day."""
    return cooling.get_hottest_hosts_per_rack(_read_flat_metrics(spark, data_dir))


def rack_peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts whose intake temperature is five degrees above their rack's, which suggests blocked airflow."""
    return cooling.find_intake_temperature_outliers(_read_flat_metrics(spark, data_dir))


def align_fans_with_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each fan reading to its host's latest CPU temperature within the preceding five minutes."""
    return cooling.align_fans_with_cpu_temperature(_read_flat_metrics(spark, data_dir))


def fan_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of each fan's speed on CPU temperature, to compare cooling across the fleet."""
    return cooling.fit_fan_curves(_read_flat_metrics(spark, data_dir))


def health_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each component's health state intervals and their durations."""
    return history.build_health_history(_read_flat_metrics(spark, data_dir))


def inventory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the change history of the power supply, model and firmware in each slot."""
    return history.build_inventory_versions(_read_flat_metrics(spark, data_dir))


def rolling_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples more than four deviations from their series' trailing 24-hour baseline."""
    return rolling.find_rolling_outliers(_read_flat_metrics(spark, data_dir))


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' sigma-clipped baseline and spread, for setting alert thresholds."""
    return baselines.compute_sigma_clipped_baselines(
        _read_flat_metrics(spark, data_dir)
    )


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each intake temperature series at its level shifts, to date cooling failures and blocked vents."""
    segments_df = levels.find_steady_segments(
        _read_flat_metrics(spark, data_dir), INTAKE_CELSIUS
    )
    return segments_df.withColumnRenamed("mean_value", "mean_celsius")


def compress_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a subset of intake temperature samples from which the rest can be reconstructed within one degree."""
    thinned_df = thinning.thin_samples(
        get_component_samples(_read_flat_metrics(spark, data_dir), INTAKE_CELSIUS)
    )
    output_df = thinned_df.selectExpr(
        *COMPONENT_KEY, "timestamp_millis(time_ms) AS sample_ts", "metric_value"
    )
    return Workspace(spark, "compress_series").save("thinned", output_df)


def _read_flat_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table(FLAT_METRICS)


def _quarantine_untimed(workspace: Workspace, data_dir: str) -> DataFrame:
    valid_df, invalid_df = split_by_time_validity(
        _read_flat_metrics(workspace.spark, data_dir)
    )
    workspace.save("quarantine", invalid_df)
    return valid_df
