"""Plans that train, save and apply models on the flat hardware metrics table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millrace.models.fan_wear import train_fan_wear_model
from millrace.models.host_anomalies import HostModel, compute_hourly_host_metrics
from millrace.models.load_profiles import ProfileClusters, compute_daily_profiles
from millrace.models.power_forecast import (
    forecast_day,
    compute_forecast_error,
    compute_hourly_power,
)
from millrace.plans.dataset import FAN_INSPECTIONS, FLAT_METRICS, Dataset
from millrace.plans.workspace import Workspace
from millrace.session import reliable_checkpoint


def forecast_power(
    spark: SparkSession, data_dir: str, day: date = date(2025, 4, 1)
) -> DataFrame:
    """Forecast each power supply's hourly output on `day` from earlier samples, and report the holdout error."""
    workspace = Workspace(spark, "forecast_power")
    hourly_df = reliable_checkpoint(
        compute_hourly_power(Dataset(spark, data_dir).table(FLAT_METRICS))
    )
    forecast_df = workspace.save("forecast", forecast_day(hourly_df, day))
    workspace.report(
        "held_out_error",
        compute_forecast_error(forecast_df, hourly_df).first().asDict(),
    )
    return forecast_df.drop("baseline_watts")


def cluster_load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hosts into four workload types by daily power profile, and save the centroids."""
    profiles_df = reliable_checkpoint(
        compute_daily_profiles(Dataset(spark, data_dir).table(FLAT_METRICS))
    )
    clusters = ProfileClusters.fit(profiles_df)
    clusters.save(
        spark, Workspace(spark, "cluster_load_profiles").path("clusters.json")
    )
    return clusters.assign(profiles_df)


def predict_fan_wear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each fan for wear with its host's labels held out; save a model for new fans and its evaluation metrics."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "predict_fan_wear")
    training_result = train_fan_wear_model(
        dataset.table(FLAT_METRICS), dataset.table(FAN_INSPECTIONS)
    )
    training_result.model.save(spark, workspace.path("model.json"))
    workspace.report("quality", training_result.quality())
    return training_result.scores


def host_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a multivariate anomaly model of temperature, fan speed and power, and score each host per hour."""
    hourly_df = reliable_checkpoint(
        compute_hourly_host_metrics(Dataset(spark, data_dir).table(FLAT_METRICS))
    )
    model = HostModel.fit(hourly_df)
    model.save(spark, Workspace(spark, "host_anomaly_scores").path("model.json"))
    return model.score(hourly_df)
